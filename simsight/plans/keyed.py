"""Keyed state tables maintained by upsert rather than rewrite.

The input rows of a keyed table are kept de-duplicated in a store folder
partitioned by a hash bucket of the key. Applying a batch touches only the
buckets its keys fall in: the stored rows of those buckets are merged with
the batch, de-duplicated, checkpointed (so the write does not read the
folder it replaces), written back with dynamic partition overwrite, and the
derived state of just those buckets is recomputed and replaced the same way.
Because the store is a set of distinct rows, applying batches in any order,
or the same batch twice, leaves the same tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.settings import ensure_checkpoint_dir
from simsight.sources.tables import overwrite_partitions, path_exists

BUCKET = "_bucket"


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_by_bucket(
    batch: DataFrame,
    key: str,
    store_path: str,
    state_path: str,
    derive: Callable[[DataFrame], DataFrame],
    buckets: int = 64,
) -> DataFrame:
    """Merge `batch` into the keyed store and refresh the derived state of the
    touched buckets; return the whole state table."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = batch.withColumn(BUCKET, bucket_of(key, buckets))
    # the touched buckets are at most `buckets` small integers
    touched = [r[0] for r in tagged.select(BUCKET).distinct().collect()]
    if not touched:
        return (spark.read.parquet(state_path) if path_exists(spark, state_path) else derive(tagged)).drop(BUCKET)
    merged = tagged
    if path_exists(spark, store_path):
        stored = spark.read.parquet(store_path).where(F.col(BUCKET).isin(touched))
        merged = stored.unionByName(tagged.select(*stored.columns))
    merged = merged.dropDuplicates().checkpoint()
    overwrite_partitions(merged, store_path, [BUCKET])
    state = derive(merged)
    overwrite_partitions(state, state_path, [BUCKET])
    return spark.read.parquet(state_path).drop(BUCKET)
