"""Stored tables: whole-table replacement, partition replacement and previews.

A whole-table replace writes the new rows to a fresh version folder and only
then points the catalog table at it, so a reader sees either the old or the
new rows of a table, never a mix, and a failed write leaves the old version
in place. Earlier versions stay on storage for the retention policy of the
deployment to remove.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, warehouse: str | None = None) -> None:
    """CREATE DATABASE IF NOT EXISTS, optionally placed under `warehouse`."""
    location = f" LOCATION '{warehouse.rstrip('/')}/{database}.db'" if warehouse else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{location}")


def database_location(spark: SparkSession, database: str) -> str:
    rows = spark.sql(f"DESCRIBE DATABASE {_quote(database)}").collect()
    info = {r[0]: r[1] for r in rows}
    return info.get("Location", info.get("location")).rstrip("/")


def _new_version() -> str:
    """Version folder names sort in write order (nanosecond clock first)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_root: str, format: str = "parquet", **options: str) -> str:
    """Write `df` as a new version folder `<table_root>/v=<version>`; return it.
    A version is complete once Spark's commit has written it; readers use
    `read_latest`, which only looks at committed versions."""
    location = f"{table_root.rstrip('/')}/v={_new_version()}"
    df.write.format(format).options(**options).mode("errorifexists").save(location)
    return location


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its (Hadoop-compatible) file system."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """The newest committed version folder under `table_root`, if any."""
    root, fs = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return f"{table_root.rstrip('/')}/{max(names)}" if names else None


def read_latest(spark: SparkSession, table_root: str, format: str = "parquet") -> DataFrame:
    """The newest committed version of a versioned table folder."""
    location = latest_version(spark, table_root)
    if location is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.format(format).load(location)


def overwrite_table(
    df: DataFrame,
    table: str,
    database: str,
    warehouse: str | None = None,
    format: str = "parquet",
    **options: str,
) -> str:
    """Replace table `database.table` with the rows of `df`; return its new location.

    The database is created if it does not exist. The rows are written to a new
    version folder under the database location; the catalog entry is then
    switched to that folder in one metadata operation.
    """
    spark = df.sparkSession
    ensure_database(spark, database, warehouse)
    location = write_version(df, f"{database_location(spark, database)}/{table}", format, **options)
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name) and _same_schema(spark.table(name), df):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.sql(f"CREATE TABLE {_quote(name)} USING {format} LOCATION '{location}'")
    return location


def _same_schema(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema.fields] == [
        (f.name, f.dataType) for f in b.schema.fields
    ]


def read_table(spark: SparkSession, name_or_path: str, format: str = "parquet") -> DataFrame:
    """A stored KPI table by catalog name, or by storage path."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(format).load(name_or_path)
    return spark.table(name_or_path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Replace only the partitions of the folder table at `path` that `df`
    holds rows for; other partitions keep their files untouched.

    Rows are first rebalanced on the partition columns (an AQE hint that
    clusters equal values but splits oversized ones), so each partition is
    written as a few files of reasonable size rather than one file per task.
    Pass `rebalance=False` when `df` is already clustered by those columns,
    such as the output of an aggregate grouped by them.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` rows of an already ordered DataFrame (what the job logs)."""
    return df.limit(n)


def show_preview(df: DataFrame, title: str, n: int = 5) -> None:
    print(f"--- {title} ---")
    df.show(n, truncate=False)


def row_count_table(counts: dict[str, DataFrame]) -> DataFrame:
    """One row per name with the row count of its DataFrame, as a lazy union."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"
        )
        for name, df in counts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
