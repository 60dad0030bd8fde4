"""Where jobs keep state they write themselves (checkpoints, stored tables).

On a cluster this must be a shared, fault-tolerant folder. The session's
`spark.checkpoint.dir` names it; jobs never fall back to a machine-local
temporary folder.
"""

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Raises when it is unset: the caller (a deployment or a test) decides where
    shared state lives.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs that keep state"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` write under the configured shared folder."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


# Folder under the shared folder that holds this library's job state; bump the
# suffix when the layout of stored state changes incompatibly.
STATE_FOLDER = "simsight-state-v6"


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder that no earlier run has used."""
    return f"{job_path(spark, *parts)}-{uuid.uuid4().hex}"


def job_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder for one job's state or output."""
    return "/".join([work_root(spark), STATE_FOLDER, *parts])
