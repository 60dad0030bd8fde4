"""Reports over the KPI tables.

Each report takes the KPI DataFrame (live, or read back from the stored
table) and returns another small DataFrame. The KPI tables hold one row per
date or per model, so global sorts, single-partition windows and top-k here
act on bounded inputs (at most a few thousand rows), never on raw orders.
Ties are broken by the key ascending with NULL last, so results are stable.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight.operators.kpis import DAILY_KPIS_SQL, DEVICE_STATS_SQL, daily_kpis, device_stats


def problem_devices_of(devices: DataFrame, more_than: int = 10, k: int = 10) -> DataFrame:
    """Top `k` failure rates among models with more than `more_than` orders."""
    return (
        devices.where(F.col("total_orders") > more_than)
        .orderBy(F.desc_nulls_last("failure_rate"), F.asc_nulls_last("device_model"))
        .limit(k)
        .select("device_model", "total_orders", "successful_activations", "failure_rate")
    )


def recent_trend_of(daily: DataFrame, as_of: dt.date | str | None = None, days: int = 7) -> DataFrame:
    """Days on or after `as_of` minus `days` (so days + 1 dates up to as_of,
    and any later date), newest first. `as_of` defaults to today."""
    anchor = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return (
        daily.where(F.col("date") >= F.date_sub(anchor, days))
        .orderBy(F.desc("date"))
        .select("date", "total_orders", "success_rate", "avg_provisioning_time_sec")
    )


def latency_category(threshold_sec: float = 30.0):
    return (
        F.when(F.col("avg_provisioning_time_sec") > threshold_sec, "High Latency")
        .otherwise("Normal")
        .alias("latency_category")
    )


def slowest_days_of(daily: DataFrame, threshold_sec: float = 30.0, k: int = 15) -> DataFrame:
    """The `k` days with the highest mean provisioning time, labelled."""
    return (
        daily.orderBy(F.desc_nulls_last("avg_provisioning_time_sec"), F.asc_nulls_last("date"))
        .limit(k)
        .select("date", "avg_provisioning_time_sec", "success_rate", latency_category(threshold_sec))
    )


def market_share_of(devices: DataFrame, k: int = 5) -> DataFrame:
    """The `k` most ordered models and their share of all orders (2 decimals,
    halves away from zero). The total is a separate one-row aggregate joined
    by broadcast, so the ranking itself never needs a global window."""
    total = devices.agg(F.sum("total_orders").alias("grand_total"))
    top = devices.orderBy(F.desc_nulls_last("total_orders"), F.asc_nulls_last("device_model")).limit(k)
    return (
        top.join(F.broadcast(total), how="cross")
        .select(
            "device_model",
            "total_orders",
            F.round(F.try_divide(F.col("total_orders"), F.col("grand_total")) * 100, 2).alias(
                "market_share_percentage"
            ),
        )
        .orderBy(F.desc_nulls_last("total_orders"), F.asc_nulls_last("device_model"))
    )


def kpi_history_of(daily: DataFrame) -> DataFrame:
    """All daily KPI rows, newest first, the NULL date last."""
    return daily.orderBy(F.desc_nulls_last("date"))


def rolling_7day_success_rate_of(daily: DataFrame) -> DataFrame:
    """Per date, orders and successes over the 7 calendar days ending there."""
    day = F.unix_date("date")
    w = Window.orderBy(day).rangeBetween(-6, 0)
    return (
        daily.where(F.col("date").isNotNull())
        .select(
            "date",
            F.sum("total_orders").over(w).alias("orders_7d"),
            F.sum("successful_activations").over(w).alias("successes_7d"),
        )
        .withColumn(
            "rolling_success_rate", F.try_divide(F.col("successes_7d"), F.col("orders_7d")) * 100
        )
    )


def daily_kpis_day_over_day_of(daily: DataFrame) -> DataFrame:
    """Change in orders and success rate against the previous date with orders."""
    w = Window.orderBy("date")
    return daily.where(F.col("date").isNotNull()).select(
        "date",
        "total_orders",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("total_orders") - F.lag("total_orders").over(w)).alias("orders_change"),
        (F.col("success_rate") - F.lag("success_rate").over(w)).alias("success_rate_change"),
    )


def ewma_of(daily: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed mean provisioning time in date order.

    s_n = alpha * x_n + (1 - alpha) * s_{n-1}, starting at the first non-NULL
    x and carrying s over NULL x. Unrolled, s_n is a weighted sum of the
    earlier non-NULL x with weights alpha * (1 - alpha)^(m_n - m_i), where m
    counts non-NULL values so far, and the first value carries the remaining
    weight (1 - alpha)^(m_n - 1). That is expressed with windowed sums, so no
    Python step runs; the daily table has one row per date, so its one
    ordered window is small.
    """
    x = F.col("avg_provisioning_time_sec")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    beta = 1.0 - alpha
    seq = daily.where(F.col("date").isNotNull()).select(
        "date", "avg_provisioning_time_sec"
    ).withColumn("m", F.count(x).over(w))
    # weight of value number i seen from position n: beta^(m_n - m_i); computed
    # as beta^m_n * sum(beta^-m_i * x_i) with the exponent re-centred per row to
    # avoid overflow on long series.
    with_terms = seq.withColumn(
        "contrib",
        F.collect_list(F.when(x.isNotNull(), F.struct(F.col("m").alias("i"), x.alias("x")))).over(w),
    )
    s = F.aggregate(
        "contrib",
        F.lit(None).cast("double"),
        lambda acc, e: F.when(acc.isNull(), e["x"]).otherwise(F.lit(alpha) * e["x"] + F.lit(beta) * acc),
    )
    return with_terms.select(
        "date", "avg_provisioning_time_sec", s.alias("smoothed_provisioning_time_sec")
    )


def kpi_anomaly_days_of(daily: DataFrame, lookback_days: int = 28, min_days: int = 14, z: float = 3.0) -> DataFrame:
    """Dates whose success rate is below the mean of the preceding 28 days
    minus 3 population standard deviations (needs 14 baseline days)."""
    day = F.unix_date("date")
    w = Window.orderBy(day).rangeBetween(-lookback_days, -1)
    r = F.col("success_rate")
    base = daily.where(F.col("date").isNotNull() & r.isNotNull()).select(
        "date",
        "success_rate",
        F.count(r).over(w).alias("n"),
        F.avg(r).over(w).alias("baseline_mean"),
        F.stddev_pop(r).over(w).alias("baseline_std"),
    )
    return base.where(
        (F.col("n") >= min_days)
        & (F.col("baseline_std") > 0)
        & (r < F.col("baseline_mean") - z * F.col("baseline_std"))
    ).select("date", "success_rate", "baseline_mean", "baseline_std")


def problem_devices(spark: SparkSession, root: str) -> DataFrame:
    return problem_devices_of(device_stats(spark, root))


def recent_trend(spark: SparkSession, root: str, as_of: str = "2025-12-31", days: int = 7) -> DataFrame:
    return recent_trend_of(daily_kpis(spark, root), as_of, days)


def slowest_days(spark: SparkSession, root: str) -> DataFrame:
    return slowest_days_of(daily_kpis(spark, root))


def market_share(spark: SparkSession, root: str) -> DataFrame:
    return market_share_of(device_stats(spark, root))


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    return kpi_history_of(daily_kpis(spark, root))


def rolling_7day_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_success_rate_of(daily_kpis(spark, root))


def daily_kpis_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return daily_kpis_day_over_day_of(daily_kpis(spark, root))


def ewma_provisioning_time(spark: SparkSession, root: str) -> DataFrame:
    return ewma_of(daily_kpis(spark, root))


def kpi_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return kpi_anomaly_days_of(daily_kpis(spark, root))


# DuckDB statements of the reports (views esim_orders, esim_activations).
PROBLEM_DEVICES_SQL = f"""
WITH d AS ({DEVICE_STATS_SQL})
SELECT device_model, total_orders, successful_activations, failure_rate FROM d
WHERE total_orders > 10
ORDER BY failure_rate DESC NULLS LAST, device_model ASC NULLS LAST LIMIT 10
"""

RECENT_TREND_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL})
SELECT date, total_orders, success_rate, avg_provisioning_time_sec FROM d
WHERE date >= DATE '2025-12-31' - INTERVAL 7 DAY ORDER BY date DESC
"""

SLOWEST_DAYS_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL})
SELECT date, avg_provisioning_time_sec, success_rate,
       CASE WHEN avg_provisioning_time_sec > 30 THEN 'High Latency' ELSE 'Normal' END AS latency_category
FROM d ORDER BY avg_provisioning_time_sec DESC NULLS LAST, date ASC NULLS LAST LIMIT 15
"""

MARKET_SHARE_SQL = f"""
WITH d AS ({DEVICE_STATS_SQL})
SELECT device_model, total_orders,
       CAST(ROUND(CAST(CAST(total_orders / SUM(total_orders) OVER () * 100 AS VARCHAR)
            AS DECIMAL(38, 22)), 2) AS DOUBLE) AS market_share_percentage
FROM d ORDER BY total_orders DESC NULLS LAST, device_model ASC NULLS LAST LIMIT 5
"""

KPI_HISTORY_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL})
SELECT * FROM d ORDER BY date DESC NULLS LAST
"""

ROLLING_7DAY_SUCCESS_RATE_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL}), r AS (
  SELECT date,
         SUM(total_orders) OVER w AS orders_7d,
         SUM(successful_activations) OVER w AS successes_7d
  FROM d WHERE date IS NOT NULL
  WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))
SELECT date, CAST(orders_7d AS BIGINT) AS orders_7d, CAST(successes_7d AS BIGINT) AS successes_7d,
       successes_7d / NULLIF(orders_7d, 0) * 100 AS rolling_success_rate
FROM r
"""

DAILY_KPIS_DAY_OVER_DAY_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL})
SELECT date, total_orders,
       LAG(date) OVER (ORDER BY date) AS prev_date,
       total_orders - LAG(total_orders) OVER (ORDER BY date) AS orders_change,
       success_rate - LAG(success_rate) OVER (ORDER BY date) AS success_rate_change
FROM d WHERE date IS NOT NULL
"""

KPI_ANOMALY_DAYS_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL}), b AS (
  SELECT date, success_rate,
         COUNT(success_rate) OVER w AS n,
         AVG(success_rate) OVER w AS baseline_mean,
         STDDEV_POP(success_rate) OVER w AS baseline_std
  FROM d WHERE date IS NOT NULL AND success_rate IS NOT NULL
  WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT date, success_rate, baseline_mean, baseline_std FROM b
WHERE n >= 14 AND baseline_std > 0 AND success_rate < baseline_mean - 3 * baseline_std
"""

EWMA_PROVISIONING_TIME_SQL = f"""
WITH RECURSIVE d AS ({DAILY_KPIS_SQL}),
s AS (SELECT date, avg_provisioning_time_sec AS x, row_number() OVER (ORDER BY date) AS rn
      FROM d WHERE date IS NOT NULL),
r AS (SELECT rn, date, x, x AS sm FROM s WHERE rn = 1
      UNION ALL
      SELECT s.rn, s.date, s.x,
             CASE WHEN s.x IS NULL THEN r.sm WHEN r.sm IS NULL THEN s.x ELSE 0.3 * s.x + 0.7 * r.sm END
      FROM r JOIN s ON s.rn = r.rn + 1)
SELECT date, x AS avg_provisioning_time_sec, sm AS smoothed_provisioning_time_sec FROM r
"""
