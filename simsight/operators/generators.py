"""Seeded synthetic activation attempts for an orders table.

Every random draw is a column expression: u = the first 13 hex digits of
md5("<seed>:<column>:<row key>") / 2^52, a uniform value in [0, 1) that does
not depend on partitioning, so the same seed gives the same rows at any
parallelism. Nothing is shuffled and nothing passes through the driver.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.functions import parse_event_time

# Failure reasons of synthetic failed attempts, drawn uniformly.
FAILURE_REASONS = ["TIMEOUT", "USER_CANCELLED", "SMDP_ERROR", "NETWORK_ERROR"]
# Placeholder provisioning host of synthetic attempts.
SMDP_HOST = "smdp.example.com"
# ICCID prefix of synthetic profiles (followed by 13 digits, first non-zero).
ICCID_PREFIX = "893301"


def uniform(seed: int, column: str, key: Column) -> Column:
    """Uniform [0, 1) draw for (seed, column, row key)."""
    h = F.md5(F.concat(F.lit(f"{seed}:{column}:"), key.cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("long") / float(1 << 52)


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    """Whole number uniform in [lo, hi], inclusive."""
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("long")


def pick(u: Column, values: list[str]) -> Column:
    """Uniform choice from `values`."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def generate_activations_of(orders: DataFrame, success_probability: float = 0.9, seed: int = 42) -> DataFrame:
    """Exactly one synthetic attempt per distinct order with a parseable time.

    Outcome, reason, duration, delay and ICCID are draws keyed by order_id;
    SUCCESS with probability `success_probability` whatever the model; reason
    NULL exactly on success; duration 5-120 s on success, 120-300 s on
    failure; attempt 10-600 s after the order.
    """
    base = (
        orders.select("order_id", parse_event_time("order_timestamp").alias("order_ts"))
        .where(F.col("order_id").isNotNull() & F.col("order_ts").isNotNull())
        .dropDuplicates(["order_id"])
    )
    key = F.col("order_id")
    ok = uniform(seed, "status", key) < success_probability
    duration = F.when(ok, uniform_int(uniform(seed, "duration", key), 5, 120)).otherwise(
        uniform_int(uniform(seed, "duration", key), 120, 300)
    )
    iccid_digits = uniform_int(uniform(seed, "iccid", key), 10**12, 10**13 - 1)
    return base.select(
        "order_id",
        F.concat(F.lit(ICCID_PREFIX), iccid_digits.cast("string")).alias("iccid"),
        F.lit(SMDP_HOST).alias("smdp_address"),
        F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(~ok, pick(uniform(seed, "reason", key), FAILURE_REASONS)).alias("failure_reason"),
        duration.cast("double").alias("provisioning_duration_sec"),
        F.timestamp_add("SECOND", uniform_int(uniform(seed, "delay", key), 10, 600), F.col("order_ts")).alias(
            "activation_timestamp"
        ),
    )


def generate_activations(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One synthetic attempt per order of the raw orders under `root`."""
    from simsight.sources.raw import read_raw

    return generate_activations_of(read_raw(spark, root, "esim_orders"), seed=seed)


def _u_sql(seed: int, column: str, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:{column}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"


def _int_sql(u: str, lo: int, hi: int) -> str:
    return f"({lo} + CAST(floor({u} * {hi - lo + 1}) AS BIGINT))"


def _activations_sql(seed: int = 42, success_probability: float = 0.9) -> str:
    from simsight.functions import event_time_sql

    ok = f"({_u_sql(seed, 'status', 'order_id')} < {success_probability})"
    reasons = ", ".join(f"'{r}'" for r in FAILURE_REASONS)
    return f"""
WITH o AS (SELECT DISTINCT order_id, {event_time_sql('order_timestamp')} AS order_ts FROM esim_orders),
b AS (SELECT * FROM o WHERE order_id IS NOT NULL AND order_ts IS NOT NULL)
SELECT order_id,
       '{ICCID_PREFIX}' || CAST({_int_sql(_u_sql(seed, 'iccid', 'order_id'), 10**12, 10**13 - 1)} AS VARCHAR) AS iccid,
       '{SMDP_HOST}' AS smdp_address,
       CASE WHEN {ok} THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN NOT {ok} THEN [{reasons}][CAST(floor({_u_sql(seed, 'reason', 'order_id')} * 4) AS INTEGER) + 1] END
           AS failure_reason,
       CAST(CASE WHEN {ok} THEN {_int_sql(_u_sql(seed, 'duration', 'order_id'), 5, 120)}
                 ELSE {_int_sql(_u_sql(seed, 'duration', 'order_id'), 120, 300)} END AS DOUBLE)
           AS provisioning_duration_sec,
       order_ts + to_seconds({_int_sql(_u_sql(seed, 'delay', 'order_id'), 10, 600)}) AS activation_timestamp
FROM b
"""


# DuckDB statement of `generate_activations` over the view esim_orders (seed 42).
GENERATE_ACTIVATIONS_SQL = _activations_sql()
