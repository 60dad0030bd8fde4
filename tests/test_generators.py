"""Generators: bounds, shares, key integrity and repeatability."""

from pyspark.sql import functions as F

from simsight.operators import generators
from simsight.operators.enrich import enrich_raw


def test_generated_activations_shares(spark):
    n = 200_000
    orders = spark.range(n).select(
        F.col("id").cast("string").alias("order_id"), *(F.lit("x").alias(c) for c in ("customer_id", "device_model", "country")),
        F.lit("2025-03-04T05:06:07").alias("order_timestamp"),
    )
    acts = generators.generate_activations_of(orders, seed=7)
    stats = acts.agg(
        F.count("*").alias("n"),
        F.count_distinct("order_id").alias("keys"),
        F.avg((F.col("status") == "SUCCESS").cast("double")).alias("ok"),
        F.avg("provisioning_duration_sec").alias("mean_d"),
        F.count_if((F.col("status") == "SUCCESS") & F.col("failure_reason").isNotNull()).alias("bad_reason"),
        F.count_if((F.col("status") == "FAILED") & F.col("failure_reason").isNull()).alias("missing_reason"),
        F.count_if(~F.col("iccid").rlike("^893301[1-9][0-9]{12}$")).alias("bad_iccid"),
        F.min(F.when(F.col("status") == "SUCCESS", F.col("provisioning_duration_sec"))).alias("ok_min"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("provisioning_duration_sec"))).alias("ok_max"),
        F.min(F.when(F.col("status") == "FAILED", F.col("provisioning_duration_sec"))).alias("f_min"),
        F.max(F.when(F.col("status") == "FAILED", F.col("provisioning_duration_sec"))).alias("f_max"),
    ).first()
    assert stats["n"] == n and stats["keys"] == n
    assert abs(stats["ok"] - 0.9) < 0.003 * 2
    assert abs(stats["mean_d"] - 77.25) < 0.5
    assert stats["bad_reason"] == 0 and stats["missing_reason"] == 0 and stats["bad_iccid"] == 0
    assert (stats["ok_min"], stats["ok_max"], stats["f_min"], stats["f_max"]) == (5, 120, 120, 300)
    delays = enrich_raw(orders, acts.withColumn("activation_timestamp", F.col("activation_timestamp").cast("string")))
    lag = delays.select(F.timestamp_diff("SECOND", "order_ts", "activation_ts").alias("s")).agg(F.min("s"), F.max("s")).first()
    assert (lag[0], lag[1]) == (10, 600)
    shares = {r["failure_reason"]: r["count"] for r in acts.where("status = 'FAILED'").groupBy("failure_reason").count().collect()}
    total = sum(shares.values())
    assert set(shares) == set(generators.FAILURE_REASONS)
    assert all(abs(v / total - 0.25) < 0.02 for v in shares.values())


def test_same_seed_same_rows_any_partitioning(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/esim_orders.parquet")
    a, b, c = (generators.generate_activations_of(o, seed=seed) for o, seed in ((orders, 11), (orders.repartition(7), 11), (orders, 12)))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and not a.exceptAll(c).isEmpty()
