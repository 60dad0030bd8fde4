"""Outcome KPIs without materialising the order-attempt join.

The enriched table repeats each order row once per attempt, so its KPI sums
can be taken from two pre-aggregated sides instead:

- attempts reduced to one row per order_id: attempt rows, 'SUCCESS' rows,
  sum and count of non-NULL durations;
- orders reduced to one row per (order_id, grouping keys) with the number of
  copies of that order row.

An order row with k attempts stands for k joined rows (1 when it has none),
so per group: total_orders = sum(copies * max(1, attempts)) over non-NULL
order_ids, successful_activations = sum(copies * successes), and the mean
duration = sum(copies * duration_sum) / sum(copies * duration_count). The
join then sees one row per key on each side: repeated copies of one order
and many attempts of one order collapse on the map side before any shuffle,
and nothing is exploded only to be counted again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simsight.functions import is_success


def attempt_totals(activations: DataFrame) -> DataFrame:
    """order_id -> a_rows, a_ok, a_dsum, a_dn over attempts with a non-NULL order_id."""
    d = F.col("provisioning_duration_sec")
    return (
        activations.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("a_rows"),
            F.count_if(is_success()).alias("a_ok"),
            F.sum(d).alias("a_dsum"),
            F.count(d).alias("a_dn"),
        )
    )


def outcome_parts(orders: DataFrame, activations: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Per group of order-side `keys`: total_orders, successful_activations,
    duration_sum and duration_n of the enriched rows of the group.

    `orders` are parsed orders (order_ts), `activations` raw or parsed attempts.
    """
    names = list(keys)
    copies = orders.select("order_id", *[c.alias(n) for n, c in keys.items()]).groupBy("order_id", *names).agg(
        F.count(F.lit(1)).alias("copies")
    )
    joined = copies.join(attempt_totals(activations), "order_id", "left")
    per_copy = F.when(F.col("order_id").isNull(), F.lit(0)).otherwise(F.coalesce(F.col("a_rows"), F.lit(1)))
    c = F.col("copies")
    return joined.groupBy(*names).agg(
        F.sum(c * per_copy).alias("total_orders"),
        F.sum(c * F.coalesce(F.col("a_ok"), F.lit(0))).alias("successful_activations"),
        F.sum(c * F.col("a_dsum")).alias("duration_sum"),
        F.sum(c * F.col("a_dn")).alias("duration_n"),
    )


def mean_duration(sum_col: str = "duration_sum", n_col: str = "duration_n") -> Column:
    return F.try_divide(F.col(sum_col), F.col(n_col)).alias("avg_provisioning_time_sec")


def regroup(parts: DataFrame, names: list[str]) -> DataFrame:
    """Add up parts to a coarser grouping (the parts are additive)."""
    return parts.groupBy(*names).agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("successful_activations").alias("successful_activations"),
        F.sum("duration_sum").alias("duration_sum"),
        F.sum("duration_n").alias("duration_n"),
    )
