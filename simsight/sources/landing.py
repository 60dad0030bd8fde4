"""Landing large CSV feeds: every line gets an outcome, and none is lost.

Spark's text reader deals one large file out to many tasks. A line with as many
fields as the header and readable values is loaded into the feed's typed table;
any other line goes to the quarantine table as it was received.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

LOADED, SHORT, LONG, BAD_VALUE = "loaded", "short_record", "long_record", "bad_value"

# A quoted field, with the separator before it; quotes inside are doubled. A quote that is never closed reaches to the end.
QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"?'


def field_count(line: str) -> Column:
    """Number of comma-separated fields of a CSV line."""
    plain = F.regexp_replace(line, QUOTED_FIELD, "$1")
    return F.length(plain) - F.length(F.translate(plain, ",", "")) + 1


def read_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Each line of a headed CSV file, or folder of such files, with its outcome and its fields as declared.

    Columns are found by the header's names. Lines equal to the header are
    headers too, as in files that were joined. An empty field is NULL.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    first = lines.first()
    names = [name.strip().strip('"') for name in first.line.split(",")] if first else schema.fieldNames()
    missing = set(schema.fieldNames()) - set(names)
    if missing:
        raise ValueError(f"{path}: required column(s) missing: {', '.join(sorted(missing))}")
    fields = F.from_csv("line", ", ".join(f"`{name}` STRING" for name in names), {"escape": '"'})
    records = lines.where(F.col("line") != (first.line if first else "")).select("line", fields.alias("raw"), field_count("line").alias("n"))
    typed = {f.name: F.col("raw")[f.name].try_cast(f.dataType) for f in schema}
    unreadable = [
        (F.col("raw")[f.name] != "") & typed[f.name].isNull() for f in schema if f.dataType != StringType()
    ]
    bad = F.coalesce(F.greatest(*unreadable, F.lit(False)), F.lit(False)) if unreadable else F.lit(False)
    outcome = F.when(F.col("n") < len(names), SHORT).when(F.col("n") > len(names), LONG).when(bad, BAD_VALUE).otherwise(LOADED)
    return records.select(outcome.alias("outcome"), "line", *(value.alias(name) for name, value in typed.items()))


def land_feed(spark: SparkSession, path: str, schema: StructType, table: str, quarantine: str) -> DataFrame:
    """Replace the Parquet tables at `table` and `quarantine` by the feed's records and by its other lines.

    Returns outcome and records: how many lines each stored table holds, by outcome.
    """
    lines = read_lines(spark, path, schema)
    # Both tables come from one reading of the feed, kept on disk meanwhile; a loaded line itself is needed no more.
    lines = lines.withColumn("line", F.when(F.col("outcome") != LOADED, F.col("line"))).persist(StorageLevel.DISK_ONLY)
    try:
        lines.where(F.col("outcome") == LOADED).select(*schema.fieldNames()).write.mode("overwrite").parquet(table)
        lines.where(F.col("outcome") != LOADED).select("outcome", "line").write.mode("overwrite").parquet(quarantine)
    finally:
        lines.unpersist()
    loaded = spark.read.parquet(table).select(F.lit(LOADED).alias("outcome"))
    return loaded.unionAll(spark.read.parquet(quarantine).select("outcome")).groupBy("outcome").agg(F.count("*").alias("records"))
