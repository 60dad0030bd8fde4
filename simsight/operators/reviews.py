"""Traffic and capacity reviews: data use per market, sessions open at once,
exact latency percentiles per server, and each server's worst outage.

Rows are counted per hour, instant or duration before any ordered window runs,
so a window holds at most one row per hour of the calendar, per distinct
instant of one hour, or per distinct duration, however many raw rows there are.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight.functions import event_time_sql, is_failed, smdp_host
from simsight.operators.usage import distinct_sessions, usage_per_customer_of
from simsight.sources.raw import parse_activations, parse_orders, read_raw


def usage_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, sessions and bytes per market.

    A customer belongs to the market of their latest order (ties: greatest
    order_id; unreadable times come first). Customers without an order form the
    row with has_order false.
    """
    orders = parse_orders(read_raw(spark, root, "esim_orders"))
    markets = orders.groupBy("customer_id").agg(F.max(F.struct("order_ts", "order_id", "country")).alias("latest"))
    ordered = orders.select("country", "order_id").distinct().groupBy("country").agg(F.count("*").alias("orders"))
    none = F.lit(0).cast("bigint")
    unused = [none.alias(c) for c in ("customers", "sessions", "total_bytes")]
    ordered = ordered.select("country", F.lit(True).alias("has_order"), "orders", *unused)
    used = usage_per_customer_of(distinct_sessions(read_raw(spark, root, "esim_usage"))).join(markets, "customer_id", "left")
    used = used.select(
        "latest.country", F.col("latest").isNotNull().alias("has_order"), none.alias("orders"),
        F.lit(1).cast("bigint").alias("customers"), "sessions", "total_bytes",
    )
    sums = [F.sum(c).alias(c) for c in ("orders", "customers", "sessions", "total_bytes")]
    return ordered.unionByName(used).groupBy("country", "has_order").agg(*sums)


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the most sessions open at one moment, and the first such moment.

    A session adds 1 at its start and takes 1 away at its end. The number open
    is the running total within an hour plus the balance of all earlier hours.
    Every midnight is a moment too, for sessions carried over from the day before.
    """
    sessions = distinct_sessions(read_raw(spark, root, "esim_usage")).where("session_duration_min > 0")
    end = F.col("timestamp") + F.make_dt_interval(mins="session_duration_min")
    spans = sessions.select(F.col("timestamp").alias("start"), end.alias("end"))
    changes = spans.select(F.explode(F.create_map(F.lit(1), "start", F.lit(-1), "end")).alias("change", "at"))
    days = spans.agg(F.min(F.to_date("start")).alias("first"), F.max(F.to_date("end")).alias("last"))
    midnights = days.select(F.explode(F.sequence("first", "last")).alias("date"))
    midnights = midnights.select(F.col("date").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    moments = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("hour", F.window("at", "1 hour").start)

    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("change").alias("balance"))
    hours = hours.select("hour", F.coalesce(F.sum("balance").over(earlier), F.lit(0)).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    opened = moments.join(hours, "hour").select("at", (F.col("carried") + running).alias("open")).where("open > 0")
    return opened.groupBy(F.to_date("at").alias("date")).agg(
        F.max("open").alias("peak_sessions"), F.min_by("at", F.struct(F.negate("open"), "at")).alias("peak_start")
    )


def activation_latency_percentiles_by_server(spark: SparkSession, root: str) -> DataFrame:
    """Per date and provisioning host, the durations that 50, 90 and 99 percent of attempts don't exceed."""
    return latency_percentiles_of(parse_activations(read_raw(spark, root, "esim_activations")))


def latency_percentiles_of(attempts: DataFrame) -> DataFrame:
    """`activation_latency_percentiles_by_server` of attempts with parsed times."""
    timed = attempts.where("provisioning_duration_sec IS NOT NULL")
    group = [F.to_date("activation_ts").alias("date"), smdp_host().alias("smdp_host")]
    counts = timed.groupBy(*group, F.col("provisioning_duration_sec").cast("double").alias("seconds")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy("date", "smdp_host")
    counts = counts.withColumns({"upto": F.sum("n").over(whole.orderBy("seconds")), "attempts": F.sum("n").over(whole)})
    reached = {p: F.when(F.col("upto") * 100 >= F.col("attempts") * p, F.col("seconds")) for p in (50, 90, 99)}
    return counts.groupBy("date", "smdp_host").agg(
        F.sum("n").alias("attempts"), *(F.min(seconds).alias(f"p{p}") for p, seconds in reached.items())
    )


def server_worst_outage(spark: SparkSession, root: str) -> DataFrame:
    """Per provisioning host, the stretch of hours whose failures most exceed twice the host's usual share.

    An hour's excess is its failures minus 2 * (host failures / host attempts) * its
    attempts. The worst stretch that ends at an hour starts after the least running
    total before it. Totals are kept times the host's attempts, as whole numbers, so
    that ties are exact; they go to the shorter stretch, then to the earlier one.
    """
    attempts = parse_activations(read_raw(spark, root, "esim_activations")).where("activation_ts IS NOT NULL")
    hours = attempts.groupBy(smdp_host().alias("smdp_host"), F.window("activation_ts", "1 hour").start.alias("hour")).agg(
        F.count("*").alias("n"), F.count_if(is_failed()).alias("bad")
    )
    host = Window.partitionBy("smdp_host")
    upto = host.orderBy("hour")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("n", "bad", "host_n", "host_bad")}
    hours = hours.withColumns({"host_n": F.sum("n").over(host), "host_bad": F.sum("bad").over(host)})
    hours = hours.withColumn("excess", (exact["bad"] * exact["host_n"] - 2 * exact["host_bad"] * exact["n"]).cast("decimal(28,0)"))
    measures = ("n", "bad", "excess")
    hours = hours.withColumns({f"own_{c}": F.col(c) for c in measures} | {c: F.sum(c).over(upto) for c in measures})
    earlier = {c: F.col(c) - F.col(f"own_{c}") for c in measures}
    before = F.struct(F.negate(earlier["excess"]).alias("excess"), "hour", earlier["n"].alias("n"), earlier["bad"].alias("bad"))
    stretches = hours.withColumn("before", F.max(before).over(upto)).select(
        "smdp_host",
        "host_n",
        (F.col("excess") + F.col("before.excess")).alias("excess"),
        F.col("before.hour").alias("period_start"),
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("period_end"),
        (F.col("n") - F.col("before.n")).alias("attempts"),
        (F.col("bad") - F.col("before.bad")).alias("failures"),
    )
    rank = F.struct(F.negate("excess"), F.col("period_end") - F.col("period_start"), "period_start")
    worst = stretches.where("excess > 0").groupBy("smdp_host").agg(F.min_by(F.struct(*stretches.columns[1:]), rank).alias("worst"))
    return worst.select(
        "smdp_host", "worst.period_start", "worst.period_end", "worst.attempts", "worst.failures",
        (F.col("worst.excess").cast("double") / F.col("worst.host_n")).alias("excess_failures"),
    )


# DuckDB statements of the reviews (views esim_orders, esim_activations, esim_usage).
USAGE_BY_COUNTRY_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id, country, {event_time_sql('order_timestamp')} AS ts FROM esim_orders),
m AS (SELECT customer_id, country FROM o
      QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ts DESC NULLS LAST, order_id DESC) = 1),
u AS (SELECT m.country, m.customer_id IS NOT NULL AS has_order, u.*
      FROM (SELECT DISTINCT * FROM esim_usage) u LEFT JOIN m USING (customer_id)),
k AS (SELECT DISTINCT country, TRUE AS has_order FROM o UNION SELECT DISTINCT country, has_order FROM u)
SELECT k.country, k.has_order,
       (SELECT COUNT(DISTINCT order_id) FROM o WHERE k.has_order AND o.country IS NOT DISTINCT FROM k.country) AS orders,
       COUNT(DISTINCT u.customer_id) AS customers, COUNT(u.session_id) AS sessions,
       CAST(COALESCE(SUM(u.bytes_consumed), 0) AS BIGINT) AS total_bytes
FROM k LEFT JOIN u ON u.country IS NOT DISTINCT FROM k.country AND u.has_order = k.has_order
GROUP BY k.country, k.has_order
"""

PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (SELECT timestamp AS a, timestamp + to_minutes(CAST(session_duration_min AS BIGINT)) AS b
           FROM (SELECT DISTINCT * FROM esim_usage) WHERE session_duration_min > 0),
m AS (SELECT a AS moment FROM s
      UNION SELECT UNNEST(generate_series(date_trunc('day', MIN(a)), MAX(b), INTERVAL 1 DAY)) FROM s),
c AS (SELECT moment, COUNT(*) AS n FROM m JOIN s ON s.a <= m.moment AND s.b > m.moment GROUP BY moment)
SELECT CAST(moment AS DATE) AS date, n AS peak_sessions, moment AS peak_start FROM c
QUALIFY ROW_NUMBER() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""

ACTIVATION_LATENCY_PERCENTILES_BY_SERVER_SQL = f"""
WITH a AS (SELECT CAST({event_time_sql('activation_timestamp')} AS DATE) AS date, lower(trim(smdp_address)) AS smdp_host,
                  CAST(provisioning_duration_sec AS DOUBLE) AS d
           FROM esim_activations WHERE provisioning_duration_sec IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY date, smdp_host ORDER BY d) AS i,
             COUNT(*) OVER (PARTITION BY date, smdp_host) AS n FROM a)
SELECT date, smdp_host, COUNT(*) AS attempts, MIN(d) FILTER (WHERE 100 * i >= 50 * n) AS p50,
       MIN(d) FILTER (WHERE 100 * i >= 90 * n) AS p90, MIN(d) FILTER (WHERE 100 * i >= 99 * n) AS p99
FROM r GROUP BY date, smdp_host
"""

SERVER_WORST_OUTAGE_SQL = f"""
WITH a AS (SELECT coalesce(lower(trim(smdp_address)), chr(0)) AS host, status = 'FAILED' AS bad,
                  date_trunc('hour', {event_time_sql('activation_timestamp')}) AS h FROM esim_activations),
t AS (SELECT host, COUNT(*) AS n, COUNT(*) FILTER (WHERE bad) AS bad FROM a WHERE h IS NOT NULL GROUP BY host),
b AS (SELECT host, h, COUNT(*) AS n, COUNT(*) FILTER (WHERE bad) AS bad FROM a WHERE h IS NOT NULL GROUP BY host, h),
p AS (SELECT host, h, n, bad, SUM(n) OVER w AS upto_n, SUM(bad) OVER w AS upto_bad FROM b WINDOW w AS (PARTITION BY host ORDER BY h)),
s AS (SELECT x.host, x.h AS f, y.h + INTERVAL 1 HOUR AS e, y.upto_n - x.upto_n + x.n AS n,
             y.upto_bad - x.upto_bad + x.bad AS bad FROM p x JOIN p y ON x.host = y.host AND x.h <= y.h)
SELECT NULLIF(s.host, chr(0)) AS smdp_host, f AS period_start, e AS period_end, CAST(s.n AS BIGINT) AS attempts,
       CAST(s.bad AS BIGINT) AS failures, CAST(s.bad * t.n - 2 * t.bad * s.n AS DOUBLE) / t.n AS excess_failures
FROM s JOIN t USING (host) WHERE s.bad * t.n > 2 * t.bad * s.n
QUALIFY ROW_NUMBER() OVER (PARTITION BY s.host ORDER BY s.bad * t.n - 2 * t.bad * s.n DESC, e - f, f) = 1
"""
