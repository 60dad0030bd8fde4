"""Order-grain views: one row per order, per attempt count, or per model.

Orders arrive repeated as exact copies, and the same attempt row may be
delivered twice, so these jobs work on distinct orders and distinct
attempts. Attempts are first reduced to one row per order_id (hash
aggregates that combine on the map side), and only then joined to the
orders, so the join sees one small row per order on each side. The key side
of every semi or anti join is de-duplicated first for the same reason.
NULL order_ids never join and are dropped up front.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight.functions import event_time_sql, is_failed, is_success, parse_event_time
from simsight.operators.enrich import ENRICHED_SQL, enrich_orders
from simsight.operators.kpis import DAILY_KPIS_SQL, DEVICE_STATS_SQL, failure_rate
from simsight.operators.outcomes import outcome_parts
from simsight.sources.raw import load_orders, parse_orders, read_raw


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One parsed row per non-NULL order_id (copies of an order are identical)."""
    return parse_orders(orders.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"]))


def distinct_attempts(activations: DataFrame) -> DataFrame:
    """Distinct attempt rows with a non-NULL order_id.

    De-duplication is a hash aggregate on all columns, which drops copies on
    the map side before the shuffle, so even a group of copies holding a large
    share of all rows never lands whole in one task.
    """
    return (
        activations.where(F.col("order_id").isNotNull())
        .dropDuplicates()
        .withColumn("activation_ts", parse_event_time("activation_timestamp"))
    )


def attempts_per_order(activations: DataFrame) -> DataFrame:
    """order_id -> attempts, successful_attempts, first_success_ts,
    first_attempt_ok (status of the earliest parsed attempt), any_parsed."""
    ts = F.col("activation_ts")
    ok = is_success()
    return distinct_attempts(activations).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("successful_attempts"),
        F.min(F.when(ok, ts)).alias("first_success_ts"),
        # earliest parsed attempt; on a tie in time a success sorts first
        F.min(F.when(ts.isNotNull(), F.struct(ts.alias("ts"), (~ok).alias("not_ok")))).alias("first"),
    )


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def order_outcomes_of(orders: DataFrame, activations: DataFrame) -> DataFrame:
    per_order = attempts_per_order(activations)
    return distinct_orders(orders).join(per_order, "order_id", "left").select(
        "order_id",
        "device_model",
        "order_ts",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("successful_attempts", F.lit(0)).alias("successful_attempts"),
        "first_success_ts",
        _seconds_between(F.col("order_ts"), F.col("first_success_ts")).alias("seconds_to_success"),
    )


def order_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per order: attempts, successes, first success time, seconds to success."""
    return order_outcomes_of(read_raw(spark, root, "esim_orders"), read_raw(spark, root, "esim_activations"))


def retry_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders by number of distinct attempts (0 included), with how many succeeded."""
    out = order_outcomes(spark, root)
    return out.groupBy("attempts").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("successful_attempts") > 0).alias("succeeded_orders"),
    )


def first_attempt_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per model: how often the earliest attempt succeeds vs eventual success."""
    orders = distinct_orders(read_raw(spark, root, "esim_orders"))
    per_order = attempts_per_order(read_raw(spark, root, "esim_activations")).where(
        F.col("first").isNotNull()
    )
    joined = orders.join(per_order, "order_id", "inner")
    return (
        joined.groupBy("device_model")
        .agg(
            F.count(F.lit(1)).alias("attempted_orders"),
            F.count_if(~F.col("first.not_ok")).alias("first_attempt_successes"),
            F.count_if(F.col("successful_attempts") > 0).alias("eventual_successes"),
        )
        .withColumn("first_attempt_rate", F.col("first_attempt_successes") / F.col("attempted_orders") * 100)
        .withColumn("eventual_rate", F.col("eventual_successes") / F.col("attempted_orders") * 100)
    )


def daily_order_success(spark: SparkSession, root: str) -> DataFrame:
    """Per order date: distinct orders and the share activated at least once."""
    out = order_outcomes(spark, root)
    return (
        out.groupBy(F.to_date("order_ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("successful_attempts") > 0).alias("activated_orders"),
        )
        .withColumn("activation_rate", F.try_divide(F.col("activated_orders"), F.col("orders")) * 100)
    )


def unactivated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders that no attempt names, whatever its status."""
    attempts = (
        read_raw(spark, root, "esim_activations").select("order_id").where(F.col("order_id").isNotNull()).distinct()
    )
    return distinct_orders(read_raw(spark, root, "esim_orders")).join(attempts, "order_id", "left_anti")


def orphan_activations(spark: SparkSession, root: str) -> DataFrame:
    """Raw attempts the KPI join drops: NULL order_id or no matching order."""
    orders = read_raw(spark, root, "esim_orders").select("order_id").distinct()
    return read_raw(spark, root, "esim_activations").join(orders, "order_id", "left_anti")


def iccid_reuse_check(spark: SparkSession, root: str) -> DataFrame:
    """Profile numbers seen on two or more distinct orders."""
    a = read_raw(spark, root, "esim_activations").where(
        F.col("iccid").isNotNull() & F.col("order_id").isNotNull()
    )
    return (
        a.groupBy("iccid")
        .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("attempts"))
        .where(F.col("orders") >= 2)
    )


def cross_midnight_activations(spark: SparkSession, root: str) -> DataFrame:
    """Per order date, attempts whose activation fell on a later calendar date."""
    e = enrich_orders(spark, root).where(F.col("order_ts").isNotNull() & F.col("activation_ts").isNotNull())
    d = F.to_date("order_ts")
    return (
        e.groupBy(d.alias("date"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.to_date("activation_ts") > d).alias("later_day_attempts"),
        )
        .withColumn("later_day_share", F.col("later_day_attempts") / F.col("attempts") * 100)
    )


def failure_reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts per (model, reason) and the reason's share of the model."""
    counts = (
        enrich_orders(spark, root)
        .where(is_failed())
        .groupBy("device_model", "failure_reason")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    per_model = Window.partitionBy("device_model")
    return counts.withColumn(
        "share_of_model", F.col("failures") / F.sum("failures").over(per_model) * 100
    )


# Reason codes the provisioning servers report, one count column each.
KNOWN_FAILURE_REASONS = [
    "PROFILE_DOWNLOAD_TIMEOUT",
    "USER_ABORTED",
    "SERVER_REJECTED",
    "NO_NETWORK",
    "ELIGIBILITY_FAILED",
]


def device_failure_reason_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per model, one failure count per known reason, plus other and none."""
    r = F.col("failure_reason")
    counts = [F.count_if(r == code).alias(code) for code in KNOWN_FAILURE_REASONS]
    return (
        enrich_orders(spark, root)
        .where(is_failed())
        .groupBy("device_model")
        .agg(
            *counts,
            F.count_if(r.isNotNull() & ~r.isin(KNOWN_FAILURE_REASONS)).alias("other_reason"),
            F.count_if(r.isNull()).alias("no_reason"),
            F.count(F.lit(1)).alias("total_failures"),
        )
    )


def kpi_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """One row comparing totals of the enriched table with both published KPI
    tables, which are computed by a different path (pre-aggregated orders
    and attempts), so the check compares two independent computations."""
    from simsight.operators.kpis import daily_kpis, device_stats

    e = enrich_orders(spark, root).agg(F.count("order_id").alias("enriched_rows"))
    d = daily_kpis(spark, root).agg(
        F.sum("total_orders").alias("daily_total"), F.sum("successful_activations").alias("daily_successes")
    )
    m = device_stats(spark, root).agg(
        F.sum("total_orders").alias("device_total"), F.sum("successful_activations").alias("device_successes")
    )
    row = e.crossJoin(d).crossJoin(m)
    return row.select(
        "enriched_rows",
        F.coalesce("daily_total", F.lit(0)).alias("daily_total"),
        F.coalesce("device_total", F.lit(0)).alias("device_total"),
        F.coalesce("daily_successes", F.lit(0)).alias("daily_successes"),
        F.coalesce("device_successes", F.lit(0)).alias("device_successes"),
    ).withColumn(
        "consistent",
        (F.col("enriched_rows") == F.col("daily_total"))
        & (F.col("daily_total") == F.col("device_total"))
        & (F.col("daily_successes") == F.col("device_successes")),
    )


def top_failure_devices_per_country(spark: SparkSession, root: str, more_than: int = 10, k: int = 3) -> DataFrame:
    """Per market, the k models with the highest failure rate (> 10 orders)."""
    keys = {"country": F.col("country"), "device_model": F.col("device_model")}
    pairs = (
        outcome_parts(load_orders(spark, root), read_raw(spark, root, "esim_activations"), keys)
        .where(F.col("total_orders") > more_than)
        .select("country", "device_model", "total_orders", failure_rate())
    )
    w = Window.partitionBy("country").orderBy(F.desc_nulls_last("failure_rate"), F.asc_nulls_last("device_model"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", "rank", "device_model", "total_orders", "failure_rate")
    )


def device_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each model's share of the month's joined orders (2 decimals)."""
    orders = load_orders(spark, root).where(F.col("order_id").isNotNull() & F.col("order_ts").isNotNull())
    keys = {"month": F.trunc(F.to_date("order_ts"), "month"), "device_model": F.col("device_model")}
    counts = outcome_parts(orders, read_raw(spark, root, "esim_activations"), keys).select(
        "month", "device_model", "total_orders"
    )
    return counts.withColumn("month_total", F.sum("total_orders").over(Window.partitionBy("month"))).withColumn(
        "share_pct", F.round(F.col("total_orders") / F.col("month_total") * 100, 2)
    )


# DuckDB statements of the order-grain views (views esim_orders, esim_activations).
ORDER_OUTCOMES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, device_model, {event_time_sql('order_timestamp')} AS order_ts
           FROM esim_orders WHERE order_id IS NOT NULL),
a AS (SELECT DISTINCT * FROM esim_activations WHERE order_id IS NOT NULL),
p AS (SELECT order_id, COUNT(*) AS attempts,
             COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_attempts,
             MIN(CASE WHEN status = 'SUCCESS' THEN {event_time_sql('activation_timestamp')} END) AS first_success_ts
      FROM a GROUP BY order_id)
SELECT o.order_id, o.device_model, o.order_ts,
       COALESCE(p.attempts, 0) AS attempts, COALESCE(p.successful_attempts, 0) AS successful_attempts,
       p.first_success_ts,
       CAST(trunc(date_diff('microsecond', o.order_ts, p.first_success_ts) / 1000000) AS BIGINT) AS seconds_to_success
FROM o LEFT JOIN p USING (order_id)
"""

RETRY_DISTRIBUTION_SQL = f"""
WITH x AS ({ORDER_OUTCOMES_SQL})
SELECT attempts, COUNT(*) AS orders, COUNT(*) FILTER (WHERE successful_attempts > 0) AS succeeded_orders
FROM x GROUP BY attempts
"""

DAILY_ORDER_SUCCESS_SQL = f"""
WITH x AS ({ORDER_OUTCOMES_SQL})
SELECT CAST(order_ts AS DATE) AS date, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE successful_attempts > 0) AS activated_orders,
       COUNT(*) FILTER (WHERE successful_attempts > 0) / COUNT(*) * 100 AS activation_rate
FROM x GROUP BY 1
"""

FIRST_ATTEMPT_SUCCESS_RATE_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, device_model FROM esim_orders WHERE order_id IS NOT NULL),
a AS (SELECT order_id, status, {event_time_sql('activation_timestamp')} AS ts
      FROM esim_activations WHERE order_id IS NOT NULL),
f AS (SELECT order_id, MIN(ts) AS first_ts, bool_or(status = 'SUCCESS') AS eventual
      FROM a GROUP BY order_id HAVING MIN(ts) IS NOT NULL),
ff AS (SELECT f.order_id, f.eventual,
              bool_or(a.status = 'SUCCESS' AND a.ts = f.first_ts) AS first_ok
       FROM f JOIN a USING (order_id) GROUP BY f.order_id, f.eventual)
SELECT o.device_model, COUNT(*) AS attempted_orders,
       COUNT(*) FILTER (WHERE first_ok) AS first_attempt_successes,
       COUNT(*) FILTER (WHERE eventual) AS eventual_successes,
       COUNT(*) FILTER (WHERE first_ok) / COUNT(*) * 100 AS first_attempt_rate,
       COUNT(*) FILTER (WHERE eventual) / COUNT(*) * 100 AS eventual_rate
FROM ff JOIN o USING (order_id) GROUP BY o.device_model
"""

UNACTIVATED_ORDERS_SQL = f"""
SELECT DISTINCT order_id, customer_id, device_model, country, {event_time_sql('order_timestamp')} AS order_ts
FROM esim_orders o
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM esim_activations a WHERE a.order_id = o.order_id)
"""

ORPHAN_ACTIVATIONS_SQL = """
SELECT * FROM esim_activations a
WHERE a.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM esim_orders o WHERE o.order_id = a.order_id)
"""

ICCID_REUSE_CHECK_SQL = """
SELECT iccid, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS attempts
FROM esim_activations WHERE iccid IS NOT NULL AND order_id IS NOT NULL
GROUP BY iccid HAVING COUNT(DISTINCT order_id) >= 2
"""

CROSS_MIDNIGHT_ACTIVATIONS_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT CAST(order_ts AS DATE) AS date, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE CAST(activation_ts AS DATE) > CAST(order_ts AS DATE)) AS later_day_attempts,
       COUNT(*) FILTER (WHERE CAST(activation_ts AS DATE) > CAST(order_ts AS DATE)) / COUNT(*) * 100
           AS later_day_share
FROM e WHERE order_ts IS NOT NULL AND activation_ts IS NOT NULL GROUP BY 1
"""

FAILURE_REASON_BREAKDOWN_SQL = f"""
WITH e AS ({ENRICHED_SQL}), c AS (
  SELECT device_model, failure_reason, COUNT(*) AS failures FROM e WHERE status = 'FAILED' GROUP BY 1, 2)
SELECT device_model, failure_reason, failures,
       failures / SUM(failures) OVER (PARTITION BY device_model) * 100 AS share_of_model
FROM c
"""

DEVICE_FAILURE_REASON_PIVOT_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT device_model,
       COUNT(*) FILTER (WHERE failure_reason = 'PROFILE_DOWNLOAD_TIMEOUT') AS PROFILE_DOWNLOAD_TIMEOUT,
       COUNT(*) FILTER (WHERE failure_reason = 'USER_ABORTED') AS USER_ABORTED,
       COUNT(*) FILTER (WHERE failure_reason = 'SERVER_REJECTED') AS SERVER_REJECTED,
       COUNT(*) FILTER (WHERE failure_reason = 'NO_NETWORK') AS NO_NETWORK,
       COUNT(*) FILTER (WHERE failure_reason = 'ELIGIBILITY_FAILED') AS ELIGIBILITY_FAILED,
       COUNT(*) FILTER (WHERE failure_reason IS NOT NULL AND failure_reason NOT IN
           ('PROFILE_DOWNLOAD_TIMEOUT', 'USER_ABORTED', 'SERVER_REJECTED', 'NO_NETWORK', 'ELIGIBILITY_FAILED'))
           AS other_reason,
       COUNT(*) FILTER (WHERE failure_reason IS NULL) AS no_reason,
       COUNT(*) AS total_failures
FROM e WHERE status = 'FAILED' GROUP BY 1
"""

KPI_CONSISTENCY_CHECK_SQL = f"""
WITH e AS ({ENRICHED_SQL}), d AS ({DAILY_KPIS_SQL}), m AS ({DEVICE_STATS_SQL})
SELECT (SELECT COUNT(order_id) FROM e) AS enriched_rows,
       (SELECT CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) FROM d) AS daily_total,
       (SELECT CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) FROM m) AS device_total,
       (SELECT CAST(COALESCE(SUM(successful_activations), 0) AS BIGINT) FROM d) AS daily_successes,
       (SELECT CAST(COALESCE(SUM(successful_activations), 0) AS BIGINT) FROM m) AS device_successes,
       (SELECT COUNT(order_id) FROM e) = (SELECT SUM(total_orders) FROM d)
         AND (SELECT SUM(total_orders) FROM d) = (SELECT SUM(total_orders) FROM m)
         AND (SELECT SUM(successful_activations) FROM d) = (SELECT SUM(successful_activations) FROM m)
         AS consistent
"""

TOP_FAILURE_DEVICES_PER_COUNTRY_SQL = f"""
WITH e AS ({ENRICHED_SQL}), p AS (
  SELECT country, device_model, COUNT(order_id) AS total_orders,
         (COUNT(order_id) - COUNT(*) FILTER (WHERE status = 'SUCCESS')) / NULLIF(COUNT(order_id), 0) * 100
             AS failure_rate
  FROM e GROUP BY 1, 2 HAVING COUNT(order_id) > 10),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country
             ORDER BY failure_rate DESC NULLS LAST, device_model ASC NULLS LAST) AS INTEGER) AS rank FROM p)
SELECT country, rank, device_model, total_orders, failure_rate FROM r WHERE rank <= 3
"""

DEVICE_SHARE_BY_MONTH_SQL = f"""
WITH e AS ({ENRICHED_SQL}), c AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, device_model, COUNT(*) AS total_orders
  FROM e WHERE order_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, SUM(total_orders) OVER (PARTITION BY month) AS month_total FROM c)
SELECT month, device_model, total_orders, CAST(month_total AS BIGINT) AS month_total,
       CAST(ROUND(CAST(CAST(total_orders / month_total * 100 AS VARCHAR) AS DECIMAL(38, 22)), 2) AS DOUBLE)
           AS share_pct
FROM t
"""
