"""Approximate and sampled estimates with stated error.

- percentiles: Spark's `percentile_approx` (Greenwald-Khanna summaries that
  merge across partitions), relative rank error 1/accuracy;
- distinct customers: `approx_count_distinct` (HyperLogLog++), fixed memory
  per group whatever the number of sessions;
- heavy hitters: mergeable Misra-Gries summaries, one per partition, of at
  most k counters each; only the summaries are shuffled;
- sampling: a seeded Bernoulli sample keyed by each row's position in the
  input files, so the same input and seed give the same sample.
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from simsight.functions import is_success
from simsight.operators.enrich import enrich
from simsight.operators.usage import distinct_sessions
from simsight.sources.raw import parse_activations, parse_orders, read_raw


def approx_provisioning_quantiles(
    spark: SparkSession, root: str, accuracy: int = 10000
) -> DataFrame:
    """Per device model: exact attempt count and approximate p50, p90, p99 of
    provisioning time (rank error at most n / accuracy)."""
    from simsight.operators.enrich import enrich_orders

    d = F.col("provisioning_duration_sec")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (
        enrich_orders(spark, root)
        .where(d.isNotNull())
        .groupBy("device_model")
        .agg(F.count(F.lit(1)).alias("attempts"), q.alias("q"))
        .select(
            "device_model",
            "attempts",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_daily_active_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per date: exact distinct sessions and an HLL++ estimate of distinct
    customers (relative standard deviation `rsd`)."""
    sessions = distinct_sessions(read_raw(spark, root, "esim_usage"))
    # copies of a session repeat the whole row, so distinct rows are distinct sessions
    return sessions.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("customer_id", rsd).alias("active_customers_estimate"),
    )


SUMMARY_SCHEMA = StructType(
    [StructField("customer_id", StringType()), StructField("n", LongType())]
)


def misra_gries_partition(k: int):
    """Per partition: a Misra-Gries summary of at most k counters, plus one
    row with a NULL key holding the partition's item count."""

    def summarize(batches):
        counts = None
        total = 0
        for pdf in batches:
            total += len(pdf)
            vc = pdf["customer_id"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > k:  # never more than k counters are kept from one batch to the next
                counts = counts.sort_values(ascending=False)
                counts = counts.iloc[:k] - counts.iloc[k]
                counts = counts[counts > 0]
        if counts is not None and len(counts) > 0:
            yield pd.DataFrame({"customer_id": counts.index.astype(object), "n": counts.values.astype("int64")})
        yield pd.DataFrame({"customer_id": [None], "n": [total]})

    return summarize


def approx_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Customers holding more than `share` of all distinct sessions.

    Each partition reduces its sessions to a Misra-Gries summary with
    k = ceil(1/error) - 1 counters, which under-counts any customer by at most
    n_p/(k+1). Summing the summaries per customer under-counts by at most
    N/(k+1) <= error * N, so every customer above share * N has an estimate
    above (share - error) * N, and every reported one truly holds more than
    (share - error) * N sessions. A task keeps at most k
    counters between batches; only summaries cross the shuffle.
    """
    import math

    k = max(1, math.ceil(1.0 / error) - 1)
    sessions = distinct_sessions(read_raw(spark, root, "esim_usage")).select("customer_id")
    summaries = sessions.mapInPandas(misra_gries_partition(k), SUMMARY_SCHEMA)
    # one aggregate gives both the per-customer sums and, under the NULL key,
    # the session total; the two branches below share its shuffle
    # (the marker flag is an aggregate output, so the filters stay above the
    # shared aggregate instead of being pushed into two separate scans)
    merged = summaries.groupBy("customer_id").agg(
        F.sum("n").alias("sessions_estimate"), F.max(F.col("customer_id").isNull()).alias("is_total")
    )
    total = merged.where(F.col("is_total")).select(F.col("sessions_estimate").alias("total"))
    estimates = merged.where(~F.col("is_total"))
    return (
        estimates.join(F.broadcast(total), how="cross")
        .where(F.col("sessions_estimate") > (share * F.col("total") - F.col("total") / F.lit(k + 1)))
        .select("customer_id", "sessions_estimate")
    )


def sampled_success_rate(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per-model success rates estimated from a seeded 1% sample of enriched rows.

    Identical enriched rows are counted and numbered. A row is kept when a
    seeded hash of its content and its number falls below `fraction`. So draws
    are independent, copies included, and the same rows and seed always give
    the same sample, however the input is stored or split.
    """
    orders = parse_orders(read_raw(spark, root, "esim_orders"))
    acts = parse_activations(read_raw(spark, root, "esim_activations"))
    rows = enrich(orders, acts).where(F.col("order_id").isNotNull())
    e = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    e = e.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    # absent values are marked, as a hash passes over them
    content = F.concat_ws("\x01", *(F.coalesce(F.col(c).cast("string"), F.lit("\x02")) for c in rows.columns))
    h = F.xxhash64(F.lit(seed), content, F.col("_copy"))
    u = F.pmod(h, F.lit(1 << 40)) / float(1 << 40)
    sample = e.where(u < fraction)
    scale = round(1.0 / fraction)
    return sample.groupBy("device_model").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.count(F.lit(1)) * scale).alias("estimated_total"),
        (F.count_if(is_success()) / F.count(F.lit(1)) * 100).alias("estimated_success_rate"),
    )
