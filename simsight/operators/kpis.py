"""Grouped outcome KPIs of the enriched order-attempt rows.

All KPI tables share one set of measures. The `*_of(enriched)` forms
aggregate an enriched DataFrame directly; the `(spark, root)` jobs take the
same sums from pre-aggregated orders and attempts (see `outcomes`), so the
order-attempt join is never materialised:

- total_orders: joined rows with a non-NULL order_id (an order with two
  attempts counts twice; repeated order rows count again),
- successful_activations: joined rows whose status is exactly 'SUCCESS',
- avg_provisioning_time_sec: mean of non-NULL durations, failures included,
- success_rate / failure_rate: unrounded percentages, NULL for no orders.

The grouping key decides the table: order date, device model, market,
server, month, hour of day, or several of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.functions import event_time_sql, is_failed, is_success, percent, smdp_host
from simsight.operators.enrich import ENRICHED_SQL
from simsight.operators.outcomes import mean_duration, outcome_parts
from simsight.sources.raw import load_activations, load_orders, read_raw


def outcome_measures(with_duration: bool = True) -> list[Column]:
    measures = [
        F.count("order_id").alias("total_orders"),
        F.count_if(is_success()).alias("successful_activations"),
    ]
    if with_duration:
        measures.append(F.avg("provisioning_duration_sec").alias("avg_provisioning_time_sec"))
    return measures


def success_rate() -> Column:
    return percent("successful_activations", "total_orders").alias("success_rate")


def failure_rate() -> Column:
    return percent(
        F.col("total_orders") - F.col("successful_activations"), "total_orders"
    ).alias("failure_rate")


def daily_kpis_of(enriched: DataFrame) -> DataFrame:
    """Per calendar date of the order time (NULL date its own row)."""
    return (
        enriched.groupBy(F.to_date("order_ts").alias("date"))
        .agg(*outcome_measures())
        .select(
            "date",
            "total_orders",
            "successful_activations",
            "avg_provisioning_time_sec",
            success_rate(),
        )
    )


def device_stats_of(enriched: DataFrame) -> DataFrame:
    """Per device_model as stored (NULL its own row)."""
    return (
        enriched.groupBy("device_model")
        .agg(*outcome_measures(with_duration=False))
        .select("device_model", "total_orders", "successful_activations", failure_rate())
    )


def _parts(spark: SparkSession, root: str, keys: dict, orders_filter=None) -> DataFrame:
    orders = load_orders(spark, root)
    if orders_filter is not None:
        orders = orders.where(orders_filter)
    return outcome_parts(orders, read_raw(spark, root, "esim_activations"), keys)


def daily_kpis_from_parts(parts: DataFrame) -> DataFrame:
    return parts.select(
        "date", "total_orders", "successful_activations", mean_duration(), success_rate()
    )


def device_stats_from_parts(parts: DataFrame) -> DataFrame:
    return parts.select("device_model", "total_orders", "successful_activations", failure_rate())


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar date of the order time (NULL date its own row)."""
    return daily_kpis_from_parts(_parts(spark, root, {"date": F.to_date("order_ts")}))


def device_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per device_model as stored (NULL its own row)."""
    return device_stats_from_parts(_parts(spark, root, {"device_model": F.col("device_model")}))


def country_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per market as stored ('fr' and 'FR' are different rows)."""
    return _parts(spark, root, {"country": F.col("country")}).select(
        "country", "total_orders", "successful_activations", success_rate(), mean_duration()
    )


def daily_device_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per (order date, device model) pair that occurs."""
    keys = {"date": F.to_date("order_ts"), "device_model": F.col("device_model")}
    return _parts(spark, root, keys).select(
        "date", "device_model", "total_orders", "successful_activations", mean_duration(), success_rate()
    )


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures rolled up to the first day of the order month; the mean
    is over the month's rows, not a mean of daily means."""
    keys = {"month": F.trunc(F.to_date("order_ts"), "month")}
    return _parts(spark, root, keys).select(
        "month", "total_orders", "successful_activations", mean_duration(), success_rate()
    )


def success_rate_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of day (0-23) of the order time, across all dates."""
    parts = _parts(spark, root, {"hour_of_day": F.hour("order_ts")}, F.col("order_ts").isNotNull())
    return parts.select("hour_of_day", "total_orders", "successful_activations", success_rate(), mean_duration())


def device_country_rollup(spark: SparkSession, root: str) -> DataFrame:
    """(device, country) pairs, device subtotals and a grand total: a ROLLUP
    over the per-pair parts; the level column tells subtotals from NULLs."""
    parts = _parts(spark, root, {"device_model": F.col("device_model"), "country": F.col("country")})
    gid = F.grouping_id("device_model", "country")
    return (
        parts.rollup("device_model", "country")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("successful_activations").alias("successful_activations"),
            gid.alias("gid"),
        )
        .select(
            F.when(F.col("gid") == 0, "device_country")
            .when(F.col("gid") == 1, "device")
            .otherwise("total")
            .alias("level"),
            "device_model",
            "country",
            "total_orders",
            "successful_activations",
            success_rate(),
        )
    )


def smdp_server_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per provisioning host (case and surrounding blanks ignored), over all
    attempts including repeats and orphans."""
    return (
        read_raw(spark, root, "esim_activations")
        .groupBy(smdp_host().alias("smdp_host"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(is_success()).alias("successes"),
            F.avg("provisioning_duration_sec").alias("avg_provisioning_time_sec"),
        )
        .select(
            "smdp_host",
            "attempts",
            "successes",
            percent("successes", "attempts").alias("success_rate"),
            "avg_provisioning_time_sec",
        )
    )


def hourly_activation_load(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, successes and failures per clock hour of the attempt time."""
    return (
        load_activations(spark, root)
        .where(F.col("activation_ts").isNotNull())
        .groupBy(F.window("activation_ts", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(is_success()).alias("successes"),
            F.count_if(is_failed()).alias("failures"),
        )
    )


def provisioning_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Attempts per 10-second duration bucket, split by outcome."""
    d = F.col("provisioning_duration_sec")
    return (
        read_raw(spark, root, "esim_activations")
        .where(d.isNotNull())
        .groupBy((F.floor(d / 10) * 10).cast("double").alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(is_success()).alias("successes"),
            F.count_if(is_failed()).alias("failures"),
        )
    )


def device_stats_normalized(spark: SparkSession, root: str) -> DataFrame:
    """device_stats with model names folded (NFC, trimmed, blanks collapsed,
    lower case). Counts are first taken per raw spelling, so the Unicode
    folding runs once per distinct spelling, not once per row; the partial
    counts then add up per folded key."""
    from simsight.functions import model_key

    per_spelling = _parts(spark, root, {"device_model": F.col("device_model")})
    return (
        per_spelling.groupBy(model_key("device_model").alias("model_key"))
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("successful_activations").alias("successful_activations"),
        )
        .select("model_key", "total_orders", "successful_activations", failure_rate())
    )


# DuckDB statements of the same KPIs over the views esim_orders and
# esim_activations; the tests compare each Spark job with its statement.
DAILY_KPIS_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT CAST(order_ts AS DATE) AS date,
       COUNT(order_id) AS total_orders,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_activations,
       AVG(provisioning_duration_sec) AS avg_provisioning_time_sec,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') / NULLIF(COUNT(order_id), 0) * 100 AS success_rate
FROM e GROUP BY 1
"""

DEVICE_STATS_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT device_model,
       COUNT(order_id) AS total_orders,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_activations,
       (COUNT(order_id) - COUNT(*) FILTER (WHERE status = 'SUCCESS'))
           / NULLIF(COUNT(order_id), 0) * 100 AS failure_rate
FROM e GROUP BY 1
"""

COUNTRY_KPIS_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT country,
       COUNT(order_id) AS total_orders,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_activations,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') / NULLIF(COUNT(order_id), 0) * 100 AS success_rate,
       AVG(provisioning_duration_sec) AS avg_provisioning_time_sec
FROM e GROUP BY 1
"""

DAILY_DEVICE_KPIS_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT CAST(order_ts AS DATE) AS date, device_model,
       COUNT(order_id) AS total_orders,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_activations,
       AVG(provisioning_duration_sec) AS avg_provisioning_time_sec,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') / NULLIF(COUNT(order_id), 0) * 100 AS success_rate
FROM e GROUP BY 1, 2
"""

MONTHLY_KPIS_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month,
       COUNT(order_id) AS total_orders,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_activations,
       AVG(provisioning_duration_sec) AS avg_provisioning_time_sec,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') / NULLIF(COUNT(order_id), 0) * 100 AS success_rate
FROM e GROUP BY 1
"""

SUCCESS_RATE_BY_HOUR_OF_DAY_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT CAST(hour(order_ts) AS INTEGER) AS hour_of_day,
       COUNT(order_id) AS total_orders,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_activations,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') / NULLIF(COUNT(order_id), 0) * 100 AS success_rate,
       AVG(provisioning_duration_sec) AS avg_provisioning_time_sec
FROM e WHERE order_ts IS NOT NULL GROUP BY 1
"""

DEVICE_COUNTRY_ROLLUP_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT CASE grouping(device_model, country) WHEN 0 THEN 'device_country'
            WHEN 1 THEN 'device' ELSE 'total' END AS level,
       device_model, country,
       COUNT(order_id) AS total_orders,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_activations,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') / NULLIF(COUNT(order_id), 0) * 100 AS success_rate
FROM e GROUP BY ROLLUP (device_model, country)
"""

SMDP_SERVER_KPIS_SQL = """
SELECT lower(trim(smdp_address)) AS smdp_host,
       COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') / COUNT(*) * 100 AS success_rate,
       AVG(provisioning_duration_sec) AS avg_provisioning_time_sec
FROM esim_activations GROUP BY 1
"""

HOURLY_ACTIVATION_LOAD_SQL = f"""
WITH e AS (
  SELECT status, {event_time_sql('activation_timestamp')} AS ts
  FROM esim_activations)
SELECT date_trunc('hour', ts) AS window_start,
       COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failures
FROM e WHERE ts IS NOT NULL GROUP BY 1
"""

PROVISIONING_TIME_HISTOGRAM_SQL = """
SELECT CAST(floor(provisioning_duration_sec / 10) * 10 AS DOUBLE) AS bucket_start,
       COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failures
FROM esim_activations WHERE provisioning_duration_sec IS NOT NULL GROUP BY 1
"""

DEVICE_STATS_NORMALIZED_SQL = f"""
WITH d AS ({DEVICE_STATS_SQL}),
k AS (SELECT NULLIF(lower(trim(regexp_replace(nfc_normalize(device_model), '\\s+', ' ', 'g'))), '') AS model_key,
             total_orders, successful_activations FROM d)
SELECT model_key, CAST(SUM(total_orders) AS BIGINT) AS total_orders,
       CAST(SUM(successful_activations) AS BIGINT) AS successful_activations,
       (SUM(total_orders) - SUM(successful_activations)) / NULLIF(SUM(total_orders), 0) * 100 AS failure_rate
FROM k GROUP BY 1
"""
