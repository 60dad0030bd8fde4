"""Distinct customers over any range of dates, from stored daily summaries.

A summary is a HyperLogLog sketch of the customers active on a date. Its size
has a fixed limit, and sketches of several dates can be merged without counting
anyone twice. So sessions are read once, when they arrive.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight.settings import fresh_path
from simsight.sources.raw import read_raw
from simsight.sources.tables import latest_version, read_latest, write_version

# 2**13 registers: 8 KB at most, with a standard error of 1.2%.
LOG_REGISTERS = 13
RANGE_DAYS = (7, 30, 90)


def add_sessions(usage: DataFrame, path: str) -> None:
    """Add sessions to the summaries at `path`, of which there is one per date.

    Sessions added before may come again without any effect.
    """
    fresh = usage.groupBy(F.to_date("timestamp").alias("date")).agg(F.hll_sketch_agg("customer_id", LOG_REGISTERS).alias("customers"))
    if latest_version(usage.sparkSession, path):
        stored = read_latest(usage.sparkSession, path).withColumnRenamed("customers", "before")
        merged = F.coalesce(F.hll_union("before", "customers"), "before", "customers")
        fresh = fresh.join(stored, "date", "full").select("date", merged.alias("customers"))
    write_version(fresh, path)


def active_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct customers of each range (start_date, end_date, both included).

    Each date gets the merged summaries of the 1, 2, 4, 8, ... dates from it on.
    Two such stretches, which may overlap, cover any range. These tables have one
    row per calendar date, however many customers there are.
    """
    longest = ranges.agg(F.max(F.datediff("end_date", "start_date"))).first()[0] or 0
    span = ranges.agg(F.min("start_date").alias("first"), F.max("end_date").alias("last"))
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    merged = dates.join(summaries, "date", "left").withColumnRenamed("customers", "upto_0")
    ahead = Window.orderBy("date")
    levels = (longest + 1).bit_length()
    for k in range(1, levels):
        merged = merged.withColumn("next", F.lead(f"upto_{k - 1}", 1 << (k - 1)).over(ahead))
        merged = merged.withColumn(f"upto_{k}", F.coalesce(F.hll_union(f"upto_{k - 1}", "next"), f"upto_{k - 1}", "next"))
    merged = merged.select("date", F.array(*(f"upto_{k}" for k in range(levels))).alias("upto"))
    days = F.datediff("end_date", "start_date") + 1
    asked = ranges.withColumn("k", F.floor(F.log2(days)).cast("int"))
    head = merged.select(F.col("date").alias("start_date"), F.col("upto").alias("head"))
    tail = merged.select(F.col("date").alias("tail_date"), F.col("upto").alias("tail"))
    asked = asked.withColumn("tail_date", F.expr("date_sub(end_date, shiftleft(1, k) - 1)")).join(head, "start_date").join(tail, "tail_date")
    one, two = F.get("head", "k"), F.get("tail", "k")
    estimate = F.hll_sketch_estimate(F.coalesce(F.hll_union(one, two), one, two))
    return asked.select("start_date", "end_date", F.coalesce(estimate, F.lit(0)).cast("bigint").alias("active_customers_estimate"))


def active_customers_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Customers active in the 7, 30 and 90 days that end on each date with sessions."""
    path = fresh_path(spark, "tables", "active_customers")
    add_sessions(read_raw(spark, root, "esim_usage"), path)
    summaries = read_latest(spark, path)
    days = F.explode(F.array(*map(F.lit, RANGE_DAYS)))
    ranges = summaries.select(F.col("date").alias("end_date"), days.alias("days"))
    return active_in_ranges(summaries, ranges.select(F.expr("date_sub(end_date, days - 1)").alias("start_date"), "end_date"))


# The exact numbers that the estimates approach (view esim_usage).
ACTIVE_CUSTOMERS_EXACT_SQL = """
WITH d AS (SELECT DISTINCT CAST(timestamp AS DATE) AS date, customer_id FROM esim_usage),
r AS (SELECT date - CAST(n - 1 AS INTEGER) AS start_date, date AS end_date
      FROM (SELECT DISTINCT date FROM d), (VALUES (7), (30), (90)) v(n))
SELECT start_date, end_date, COUNT(DISTINCT customer_id) AS active_customers
FROM r JOIN d ON d.date BETWEEN r.start_date AND r.end_date GROUP BY ALL
"""
