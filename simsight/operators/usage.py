"""Data-usage views: daily and per-customer totals, heavy users, visits,
as-of attribution to devices, first use after activation, the activation
funnel, customer profiles, cohorts and per-customer anomalies.

Sessions arrive repeated as exact copies, so every job starts from distinct
sessions. One fleet customer holds about a tenth of all sessions, so no job
here puts all of one customer's sessions into one task: per-customer totals
are hash aggregates with map-side partial combining, and the order-dependent
jobs (visits, as-of lookups) work per (customer, hour) and carry state from
earlier or later hours through a small per-(customer, hour) summary table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight.functions import event_time_sql, is_success
from simsight.operators.enrich import enrich_orders
from simsight.sources.raw import parse_event_time, read_raw


def distinct_sessions(usage: DataFrame) -> DataFrame:
    """One row per distinct delivered session row."""
    return usage.dropDuplicates()


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return distinct_sessions(read_raw(spark, root, "esim_usage"))


def _bucket(ts: str | Column) -> Column:
    """Hour bucket of a zone-less timestamp; monotone in time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, "1 hour").start


def usage_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar date: sessions, active customers, bytes, mean session length.

    Two aggregation levels: (date, customer) first, then date, so the distinct
    customer count needs no separate distinct aggregate.
    """
    per_customer_day = (
        _sessions(spark, root)
        .groupBy(F.to_date("timestamp").alias("date"), "customer_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("bytes_consumed").alias("bytes"),
            F.sum("session_duration_min").alias("minutes"),
            F.count("session_duration_min").alias("timed"),
        )
    )
    return per_customer_day.groupBy("date").agg(
        F.sum("sessions").alias("sessions"),
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.try_divide(F.sum("minutes").cast("double"), F.sum("timed")).alias("avg_session_duration_min"),
    )


def usage_per_customer_of(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("bytes_consumed"), F.lit(0)).alias("total_bytes"),
        F.coalesce(F.sum(F.col("session_duration_min").cast("bigint")), F.lit(0)).alias("total_minutes"),
        F.min("timestamp").alias("first_session"),
        F.max("timestamp").alias("last_session"),
    )


def usage_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: sessions, bytes, minutes, first and last session time."""
    return usage_per_customer_of(_sessions(spark, root))


def heavy_users(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k customers with the most bytes (ties by customer_id), ranked.

    The top-k runs as a per-partition top-k whose k-row results are merged in
    one task (TakeOrderedAndProject); only then are the k rows numbered.
    """
    top = (
        usage_per_customer(spark, root)
        .orderBy(F.desc("total_bytes"), F.asc("customer_id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("total_bytes"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(w).alias("rank"), "customer_id", "total_bytes", "sessions"
    )


def sessionize(sessions: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Group each customer's sessions into visits.

    A session covers [timestamp, timestamp + duration] (NULL duration = 0
    minutes) and joins the current visit when it starts at most `idle_minutes`
    after the greatest end seen so far for the customer; otherwise it opens a
    new visit. "Greatest end so far" is a prefix maximum, so it is computed
    per (customer, hour) with a window, plus a carry-in: the greatest end of
    all earlier hours, taken from a per-(customer, hour) summary with one
    ordered window per customer (at most one row per hour). A visit is then
    named by its first session's start, found the same way, and the visits
    are a plain aggregate.
    """
    idle = F.expr(f"INTERVAL {int(idle_minutes)} MINUTES")
    s = sessions.select(
        "customer_id",
        "session_id",
        "timestamp",
        "bytes_consumed",
        (F.col("timestamp") + F.make_dt_interval(mins=F.coalesce("session_duration_min", F.lit(0)))).alias(
            "session_end"
        ),
    ).withColumn("bucket", _bucket("timestamp"))

    by_customer = Window.partitionBy("customer_id").orderBy("bucket")
    earlier_hours = by_customer.rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        s.groupBy("customer_id", "bucket")
        .agg(F.max("session_end").alias("bucket_end"))
        .withColumn("carry_end", F.max("bucket_end").over(earlier_hours))
        .drop("bucket_end")
    )
    in_hour = Window.partitionBy("customer_id", "bucket").orderBy("timestamp", "session_id")
    before = in_hour.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (
        s.join(ends, ["customer_id", "bucket"])
        .withColumn("prev_end", F.greatest(F.col("carry_end"), F.max("session_end").over(before)))
        .withColumn(
            "visit_open",
            F.when(
                F.col("prev_end").isNull() | (F.col("timestamp") > F.col("prev_end") + idle),
                F.col("timestamp"),
            ),
        )
    )
    starts = (
        flagged.groupBy("customer_id", "bucket")
        .agg(F.max("visit_open").alias("bucket_open"))
        .withColumn("carry_open", F.max("bucket_open").over(earlier_hours))
        .drop("bucket_open")
    )
    upto = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    named = flagged.join(starts, ["customer_id", "bucket"]).withColumn(
        "visit_start", F.coalesce(F.max("visit_open").over(upto), F.col("carry_open"))
    )
    return named.groupBy("customer_id", "visit_start").agg(
        F.max("session_end").alias("visit_end"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("bytes_consumed"), F.lit(0)).alias("total_bytes"),
    )


def usage_sessionization(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each customer: sessions separated by more than 30 idle minutes."""
    return sessionize(_sessions(spark, root))


def activation_events(enriched: DataFrame) -> DataFrame:
    """(customer_id, activation_ts, device_model) of distinct successful,
    timed attempts; when several share a customer and time, the smallest
    model wins (NULL only if all are NULL)."""
    return (
        enriched.where(is_success() & F.col("activation_ts").isNotNull())
        .select("customer_id", "device_model", "activation_ts")
        .groupBy("customer_id", "activation_ts")
        .agg(F.min("device_model").alias("device_model"))
    )


def attribute_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Each session with the device_model of its customer's latest event at
    or before the session start (`attributed` false when there is none).

    As-of lookup without a per-customer sort of all sessions: within each
    (customer, hour) a running maximum of (event time, model) over events and
    sessions in time order (events first on equal times), plus the latest
    event of all earlier hours from a per-(customer, hour) summary.
    """
    ev = events.select(
        "customer_id",
        F.col("activation_ts").alias("ts"),
        F.struct(F.col("activation_ts").alias("t"), F.col("device_model").alias("m")).alias("ev"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("string").alias("session_id"),
        F.lit(None).cast("bigint").alias("bytes_consumed"),
    )
    ss = sessions.select(
        "customer_id",
        F.col("timestamp").alias("ts"),
        F.lit(None).cast(ev.schema["ev"].dataType).alias("ev"),
        F.lit(1).alias("kind"),
        "session_id",
        "bytes_consumed",
    )
    both = ev.unionByName(ss).withColumn("bucket", _bucket("ts"))
    by_customer = Window.partitionBy("customer_id").orderBy("bucket")
    carry = (
        both.groupBy("customer_id", "bucket")
        .agg(F.max("ev").alias("bucket_ev"))
        .withColumn("carry_ev", F.max("bucket_ev").over(by_customer.rowsBetween(Window.unboundedPreceding, -1)))
        .drop("bucket_ev")
    )
    in_hour = Window.partitionBy("customer_id", "bucket").orderBy("ts", "kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    looked_up = (
        both.join(carry, ["customer_id", "bucket"])
        .withColumn("latest", F.greatest(F.max("ev").over(in_hour), F.col("carry_ev")))
        .where(F.col("kind") == 1)
    )
    return looked_up.select(
        "customer_id",
        "session_id",
        F.col("ts").alias("timestamp"),
        "bytes_consumed",
        F.col("latest.m").alias("device_model"),
        F.col("latest").isNotNull().alias("attributed"),
    )


def usage_by_device_asof(spark: SparkSession, root: str) -> DataFrame:
    """Usage per device model of the customer's latest successful activation
    at session time; unattributed sessions form one row."""
    events = activation_events(enrich_orders(spark, root))
    attributed = attribute_sessions(_sessions(spark, root), events)
    return attributed.groupBy("device_model", "attributed").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("bytes_consumed"), F.lit(0)).alias("total_bytes"),
    )


def first_success_per_order(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, customer_id, first_success_ts) for distinct orders with a
    successful, timed attempt."""
    orders = read_raw(spark, root, "esim_orders").where(F.col("order_id").isNotNull())
    orders = orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    acts = read_raw(spark, root, "esim_activations").where(F.col("order_id").isNotNull() & is_success())
    first = (
        acts.select("order_id", parse_event_time("activation_timestamp").alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy("order_id")
        .agg(F.min("ts").alias("first_success_ts"))
    )
    return orders.join(first, "order_id")


def next_session_after(points: DataFrame, sessions: DataFrame) -> DataFrame:
    """For each (customer_id, point_ts) row of `points`, the least session
    timestamp of that customer at or after point_ts (`next_session_ts`).

    Forward as-of lookup: within each (customer, hour) a running minimum of
    session times over the rows that follow in time order (points first on
    equal times, so a session at the same instant counts), plus the earliest
    session of all later hours from a per-(customer, hour) summary.
    """
    extra = [c for c in points.columns if c not in ("customer_id", "point_ts")]
    pts = points.select(
        "customer_id",
        F.col("point_ts").alias("ts"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("sess_ts"),
        F.struct(*extra).alias("payload"),
    )
    ss = sessions.select(
        "customer_id",
        F.col("timestamp").alias("ts"),
        F.lit(1).alias("kind"),
        F.col("timestamp").alias("sess_ts"),
        F.lit(None).cast(pts.schema["payload"].dataType).alias("payload"),
    )
    both = pts.unionByName(ss).withColumn("bucket", _bucket("ts"))
    by_customer = Window.partitionBy("customer_id").orderBy("bucket")
    carry = (
        both.groupBy("customer_id", "bucket")
        .agg(F.min("sess_ts").alias("bucket_first"))
        .withColumn("carry_next", F.min("bucket_first").over(by_customer.rowsBetween(1, Window.unboundedFollowing)))
        .drop("bucket_first")
    )
    in_hour = Window.partitionBy("customer_id", "bucket").orderBy("ts", "kind").rowsBetween(
        0, Window.unboundedFollowing
    )
    return (
        both.join(carry, ["customer_id", "bucket"])
        .withColumn("next_session_ts", F.least(F.min("sess_ts").over(in_hour), F.col("carry_next")))
        .where(F.col("kind") == 0)
        .select("customer_id", F.col("ts").alias("point_ts"), "payload.*", "next_session_ts")
    )


def first_usage_after_activation(spark: SparkSession, root: str) -> DataFrame:
    """Per activated order: first success time, the customer's first session
    at or after it, and the seconds in between."""
    firsts = first_success_per_order(spark, root).withColumnRenamed("first_success_ts", "point_ts")
    sessions = read_raw(spark, root, "esim_usage").select("customer_id", "timestamp")
    found = next_session_after(firsts, sessions)
    return found.select(
        "order_id",
        "customer_id",
        F.col("point_ts").alias("first_success_ts"),
        F.col("next_session_ts").alias("first_session_ts"),
        F.timestamp_diff("SECOND", F.col("point_ts"), F.col("next_session_ts")).alias("seconds_to_first_use"),
    )


def activation_funnel(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Per order date: orders, attempted, activated, and used within 7 days of
    the first successful activation."""
    orders = read_raw(spark, root, "esim_orders").where(F.col("order_id").isNotNull())
    orders = orders.dropDuplicates(["order_id"]).select(
        "order_id", F.to_date(parse_event_time("order_timestamp")).alias("date")
    )
    acts = read_raw(spark, root, "esim_activations").where(F.col("order_id").isNotNull())
    per_order = acts.groupBy("order_id").agg(F.count_if(is_success()).alias("successes"))
    firsts = first_usage_after_activation(spark, root).select(
        "order_id",
        (
            F.col("first_session_ts").isNotNull()
            & (F.col("first_session_ts") <= F.col("first_success_ts") + F.make_dt_interval(days=F.lit(window_days)))
        ).alias("used"),
    )
    staged = orders.join(per_order, "order_id", "left").join(firsts, "order_id", "left")
    return staged.groupBy("date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("successes").alias("attempted"),
        F.count_if(F.col("successes") > 0).alias("activated"),
        F.count_if(F.coalesce(F.col("used"), F.lit(False))).alias("used_within_7d"),
    )


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer seen in orders or usage."""
    orders = read_raw(spark, root, "esim_orders").where(F.col("order_id").isNotNull())
    orders = orders.dropDuplicates(["order_id"]).withColumn("order_ts", parse_event_time("order_timestamp"))
    acts = read_raw(spark, root, "esim_activations").where(F.col("order_id").isNotNull())
    ok = acts.where(is_success()).select("order_id").distinct().withColumn("ok", F.lit(True))
    order_side = (
        orders.join(ok, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.coalesce("ok", F.lit(False))).alias("activated_orders"),
            F.count_distinct("device_model").alias("device_models"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )
    usage_side = usage_per_customer_of(_sessions(spark, root)).select(
        "customer_id", "sessions", "total_bytes", F.col("last_session").alias("last_session_ts")
    )
    both = order_side.join(usage_side, "customer_id", "full")
    return both.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("activated_orders", F.lit(0)).alias("activated_orders"),
        F.coalesce("device_models", F.lit(0)).alias("device_models"),
        "last_order_ts",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.coalesce("total_bytes", F.lit(0)).alias("total_bytes"),
        "last_session_ts",
    )


def cohort_retention(spark: SparkSession, root: str, last_month: str = "2025-12-01") -> DataFrame:
    """Monthly cohorts by first order and the share using data in each month
    from the cohort month up to `last_month`."""
    orders = read_raw(spark, root, "esim_orders")
    cohorts = (
        orders.select("customer_id", parse_event_time("order_timestamp").alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy("customer_id")
        .agg(F.trunc(F.to_date(F.min("ts")), "month").alias("cohort_month"))
    )
    active = (
        read_raw(spark, root, "esim_usage")
        .select("customer_id", F.trunc(F.to_date("timestamp"), "month").alias("month"))
        .distinct()
    )
    end = F.lit(last_month).cast("date")
    months_since = F.months_between("month", "cohort_month").cast("int")
    counts = (
        cohorts.join(active, "customer_id")
        .where((F.col("month") >= F.col("cohort_month")) & (F.col("month") <= end))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.where(F.col("cohort_month") <= end).select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(end, "cohort_month").cast("int"))).alias("months_since"),
    )
    return (
        grid.join(counts, ["cohort_month", "months_since"], "left")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        )
        .withColumn("retention_pct", F.col("active_customers") / F.col("cohort_size") * 100)
    )


def usage_anomaly_days(spark: SparkSession, root: str, min_days: int = 7, z: float = 3.0) -> DataFrame:
    """Customer-days whose bytes exceed the customer's mean + 3 population
    standard deviations (customers with at least 7 active days)."""
    daily = (
        _sessions(spark, root)
        .groupBy("customer_id", F.to_date("timestamp").alias("date"))
        .agg(F.coalesce(F.sum("bytes_consumed"), F.lit(0)).alias("daily_bytes"))
    )
    w = Window.partitionBy("customer_id")
    stats = daily.select(
        "customer_id",
        "date",
        "daily_bytes",
        F.count(F.lit(1)).over(w).alias("days"),
        F.avg("daily_bytes").over(w).alias("mean_bytes"),
        F.stddev_pop("daily_bytes").over(w).alias("std_bytes"),
    )
    return stats.where(
        (F.col("days") >= min_days)
        & (F.col("std_bytes") > 0)
        & (F.col("daily_bytes") > F.col("mean_bytes") + z * F.col("std_bytes"))
    ).drop("days")


# DuckDB statements of the usage jobs (views esim_orders, esim_activations, esim_usage).
USAGE_DAILY_KPIS_SQL = """
WITH s AS (SELECT DISTINCT * FROM esim_usage)
SELECT CAST(timestamp AS DATE) AS date, COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT customer_id) AS active_customers,
       CAST(COALESCE(SUM(bytes_consumed), 0) AS BIGINT) AS total_bytes,
       AVG(session_duration_min) AS avg_session_duration_min
FROM s GROUP BY 1
"""

USAGE_PER_CUSTOMER_SQL = """
WITH s AS (SELECT DISTINCT * FROM esim_usage)
SELECT customer_id, COUNT(DISTINCT session_id) AS sessions,
       CAST(COALESCE(SUM(bytes_consumed), 0) AS BIGINT) AS total_bytes,
       CAST(COALESCE(SUM(session_duration_min), 0) AS BIGINT) AS total_minutes,
       MIN(timestamp) AS first_session, MAX(timestamp) AS last_session
FROM s GROUP BY 1
"""

HEAVY_USERS_SQL = f"""
WITH c AS ({USAGE_PER_CUSTOMER_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_bytes, sessions
FROM c ORDER BY total_bytes DESC, customer_id LIMIT 100
"""

USAGE_SESSIONIZATION_SQL = """
WITH s AS (SELECT DISTINCT * FROM esim_usage),
e AS (SELECT customer_id, session_id, timestamp, bytes_consumed,
             timestamp + to_minutes(COALESCE(session_duration_min, 0)) AS session_end FROM s),
p AS (SELECT *, MAX(session_end) OVER (PARTITION BY customer_id ORDER BY timestamp, session_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM e),
f AS (SELECT *, CASE WHEN prev_end IS NULL OR timestamp > prev_end + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS is_start FROM p),
g AS (SELECT *, SUM(is_start) OVER (PARTITION BY customer_id ORDER BY timestamp, session_id
                 ROWS UNBOUNDED PRECEDING) AS visit_no FROM f)
SELECT customer_id, MIN(timestamp) AS visit_start, MAX(session_end) AS visit_end,
       COUNT(*) AS sessions, CAST(COALESCE(SUM(bytes_consumed), 0) AS BIGINT) AS total_bytes
FROM g GROUP BY customer_id, visit_no
"""

USAGE_BY_DEVICE_ASOF_SQL = f"""
WITH a AS (SELECT o.customer_id, o.device_model, {event_time_sql('a.activation_timestamp')} AS ts
           FROM esim_orders o JOIN esim_activations a ON o.order_id = a.order_id
           WHERE a.status = 'SUCCESS'),
ev AS (SELECT customer_id, ts, MIN(device_model) AS device_model FROM a WHERE ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT DISTINCT * FROM esim_usage),
j AS (SELECT s.customer_id, s.bytes_consumed, ev.device_model, ev.ts IS NOT NULL AS attributed
      FROM s ASOF LEFT JOIN ev ON s.customer_id = ev.customer_id AND s.timestamp >= ev.ts)
SELECT device_model, attributed, COUNT(*) AS sessions, COUNT(DISTINCT customer_id) AS customers,
       CAST(COALESCE(SUM(bytes_consumed), 0) AS BIGINT) AS total_bytes
FROM j GROUP BY 1, 2
"""

FIRST_SUCCESS_SQL = f"""
SELECT o.order_id, o.customer_id, f.first_success_ts
FROM (SELECT DISTINCT order_id, customer_id FROM esim_orders WHERE order_id IS NOT NULL) o
JOIN (SELECT order_id, MIN({event_time_sql('activation_timestamp')}) AS first_success_ts
      FROM esim_activations WHERE status = 'SUCCESS' AND order_id IS NOT NULL GROUP BY 1) f
  USING (order_id)
WHERE f.first_success_ts IS NOT NULL
"""

FIRST_USAGE_AFTER_ACTIVATION_SQL = f"""
WITH f AS ({FIRST_SUCCESS_SQL}),
n AS (SELECT f.*, (SELECT MIN(u.timestamp) FROM esim_usage u
                   WHERE u.customer_id = f.customer_id AND u.timestamp >= f.first_success_ts)
                  AS first_session_ts FROM f)
SELECT order_id, customer_id, first_success_ts, first_session_ts,
       CAST(trunc(date_diff('microsecond', first_success_ts, first_session_ts) / 1000000) AS BIGINT)
           AS seconds_to_first_use
FROM n
"""

ACTIVATION_FUNNEL_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, CAST({event_time_sql('order_timestamp')} AS DATE) AS date
           FROM esim_orders WHERE order_id IS NOT NULL),
a AS (SELECT order_id, COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successes
      FROM esim_activations WHERE order_id IS NOT NULL GROUP BY 1),
u AS ({FIRST_USAGE_AFTER_ACTIVATION_SQL})
SELECT o.date, COUNT(*) AS orders, COUNT(a.order_id) AS attempted,
       COUNT(*) FILTER (WHERE a.successes > 0) AS activated,
       COUNT(*) FILTER (WHERE u.first_session_ts IS NOT NULL
                        AND u.first_session_ts <= u.first_success_ts + INTERVAL 7 DAY) AS used_within_7d
FROM o LEFT JOIN a USING (order_id) LEFT JOIN u USING (order_id)
GROUP BY 1
"""

CUSTOMER_360_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id, device_model,
                  {event_time_sql('order_timestamp')} AS order_ts
           FROM esim_orders WHERE order_id IS NOT NULL),
ok AS (SELECT DISTINCT order_id FROM esim_activations WHERE status = 'SUCCESS'),
os AS (SELECT customer_id, COUNT(*) AS orders, COUNT(ok.order_id) AS activated_orders,
              COUNT(DISTINCT device_model) AS device_models, MAX(order_ts) AS last_order_ts
       FROM o LEFT JOIN ok USING (order_id) GROUP BY 1),
us AS (SELECT customer_id, COUNT(DISTINCT session_id) AS sessions,
              CAST(COALESCE(SUM(bytes_consumed), 0) AS BIGINT) AS total_bytes, MAX(timestamp) AS last_session_ts
       FROM (SELECT DISTINCT * FROM esim_usage) GROUP BY 1)
SELECT customer_id, COALESCE(orders, 0) AS orders, COALESCE(activated_orders, 0) AS activated_orders,
       COALESCE(device_models, 0) AS device_models, last_order_ts,
       COALESCE(sessions, 0) AS sessions, COALESCE(total_bytes, 0) AS total_bytes, last_session_ts
FROM os FULL JOIN us USING (customer_id)
"""

COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, CAST(date_trunc('month', MIN(ts)) AS DATE) AS cohort_month
           FROM (SELECT customer_id, {event_time_sql('order_timestamp')} AS ts FROM esim_orders)
           WHERE ts IS NOT NULL GROUP BY 1),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_month, cohort_size,
             CAST(unnest(range(0, datediff('month', cohort_month, DATE '2025-12-01') + 1)) AS INTEGER)
                 AS months_since
      FROM sz WHERE cohort_month <= DATE '2025-12-01'),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', timestamp) AS DATE) AS month FROM esim_usage),
n AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
             COUNT(*) AS active
      FROM c JOIN a USING (customer_id)
      WHERE month >= cohort_month AND month <= DATE '2025-12-01' GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.cohort_size, COALESCE(n.active, 0) AS active_customers,
       COALESCE(n.active, 0) / g.cohort_size * 100 AS retention_pct
FROM g LEFT JOIN n USING (cohort_month, months_since)
"""

USAGE_ANOMALY_DAYS_SQL = """
WITH d AS (SELECT customer_id, CAST(timestamp AS DATE) AS date,
                  CAST(COALESCE(SUM(bytes_consumed), 0) AS BIGINT) AS daily_bytes
           FROM (SELECT DISTINCT * FROM esim_usage) GROUP BY 1, 2),
s AS (SELECT *, COUNT(*) OVER w AS days, AVG(daily_bytes) OVER w AS mean_bytes,
             STDDEV_POP(daily_bytes) OVER w AS std_bytes
      FROM d WINDOW w AS (PARTITION BY customer_id))
SELECT customer_id, date, daily_bytes, mean_bytes, std_bytes FROM s
WHERE days >= 7 AND std_bytes > 0 AND daily_bytes > mean_bytes + 3 * std_bytes
"""
