"""Why activations fail or slow down: failing combinations of model, market,
server and hour, lasting shifts in server latency, what moved the monthly success
rate, and whether slow days succeed less."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight.functions import event_time_sql, is_failed, is_success, smdp_host
from simsight.operators.kpis import DAILY_KPIS_SQL, daily_kpis
from simsight.sources.raw import load_activations, load_orders

ATTRIBUTES = ["device_model", "country", "smdp_host", "attempt_hour"]


def failure_patterns_of(orders: DataFrame, attempts: DataFrame, least_attempts: int = 11, least_share: int = 1, least_lift: float = 1.5) -> DataFrame:
    """Combinations of one to four attribute values that fail unusually often.

    A combination needs `least_attempts` attempts, `least_share` percent of all
    failures, and a failure rate `least_lift` times that of all attempts. Orders
    and attempts are counted per order before they are joined, and the joined ones per full combination before
    all parts of it are.
    """
    copies = orders.groupBy("order_id", "device_model", "country").agg(F.count("*").alias("copies"))
    tried = attempts.groupBy("order_id", smdp_host().alias("smdp_host"), F.hour("activation_ts").alias("attempt_hour")).agg(
        F.count("*").alias("n"), F.count_if(is_failed()).alias("bad")
    )
    sums = {"attempts": F.sum(F.col("n") * F.col("copies")), "failures": F.sum(F.col("bad") * F.col("copies"))}
    full = copies.join(tried, "order_id").groupBy(*ATTRIBUTES).agg(*(total.alias(name) for name, total in sums.items()))
    whole = full.agg(F.sum("attempts").alias("all_attempts"), F.sum("failures").alias("all_failures"))
    chosen = F.expr(" AND ".join(f"({a} IS NOT NULL OR of_any_{a} = 1)" for a in ATTRIBUTES))
    parts = full.cube(*ATTRIBUTES).agg(
        F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"), *(F.grouping(a).alias(f"of_any_{a}") for a in ATTRIBUTES)
    ).where(chosen & F.expr(" + ".join(f"of_any_{a}" for a in ATTRIBUTES) + f" < {len(ATTRIBUTES)}"))
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("attempts", "failures", "all_attempts", "all_failures")}
    lift = F.lit(str(least_lift)).cast("decimal(2,1)")
    often = exact["failures"] * exact["all_attempts"] >= lift * (exact["all_failures"] * exact["attempts"]).cast("decimal(36,0)")
    return (
        parts.crossJoin(F.broadcast(whole))  # one row
        .where((F.col("attempts") >= least_attempts) & (F.col("failures") > 0))
        .where((F.col("failures") * 100 >= F.col("all_failures") * least_share) & often)
        .select(*ATTRIBUTES, "attempts", "failures", (F.col("failures") / F.col("attempts") * 100).alias("failure_rate"))
    )


def failure_patterns(spark: SparkSession, root: str) -> DataFrame:
    return failure_patterns_of(load_orders(spark, root), load_activations(spark, root))


def cut_series(values: list[float], shortest: int = 14) -> list[int]:
    """Where the periods of a series start, so that their levels explain it best.

    The cost of a cut is the sum of squared differences from each period's mean,
    plus, for each period, 3 * v * ln(n), with v half the mean squared difference
    between neighbours. A period has at least `shortest` values; a series too
    short for two is one. Of equally good cuts the one with fewest periods
    counts, then the earliest.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    exact = [Fraction(v) for v in values]
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in exact:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    noise = sum((b - a) ** 2 for a, b in zip(exact, exact[1:])) / (2 * (n - 1))
    penalty = 3 * float(noise) * math.log(n)
    near = 1e-12 * float(squares[n])
    best = {0: (0.0, 0, [])}  # for each length: cost, number of periods, their starts
    for end in range(shortest, n + 1):
        options = []
        for start in range(0, end - shortest + 1):
            if start in best:
                inside = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                cost, periods, starts = best[start]
                options.append((cost + float(inside) + penalty, periods + 1, [*starts, start]))
        least = min(cost for cost, _, _ in options)
        best[end] = min((o for o in options if o[0] <= least + near), key=lambda o: o[1:])
    return best[n][2]


def _periods(table: pa.Table) -> pa.Table:
    """One host's daily medians as periods."""
    ordered = table.sort_by("date")
    values, dates = ordered.column("p50").to_numpy(), ordered.column("date").to_pylist()
    starts = cut_series(values.tolist())
    ends = [*starts[1:], len(values)]
    return pa.table(
        {
            "smdp_host": pa.array([ordered.column("smdp_host")[0].as_py()] * len(starts), pa.string()),
            "period_start": pa.array([dates[a] for a in starts], pa.date32()),
            "period_end": pa.array([dates[b - 1] for b in ends], pa.date32()),
            "days": pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
            "mean_p50": pa.array([float(np.mean(values[a:b])) for a, b in zip(starts, ends)], pa.float64()),
        }
    )


def latency_shifts_of(percentiles: DataFrame) -> DataFrame:
    """Periods of lasting latency per server, from its daily medians (date, smdp_host, p50).

    A task gets one server's series: one value per calendar date.
    """
    daily = percentiles.where("date IS NOT NULL AND p50 IS NOT NULL").select("smdp_host", "date", "p50")
    return daily.groupBy("smdp_host").applyInArrow(_periods, "smdp_host string, period_start date, period_end date, days long, mean_p50 double")


def kpi_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What moved the monthly success rate: per model, market and server, its own change in success and its change in share.

    Both effects of all values of a dimension add up to the month's change.
    """
    orders = load_orders(spark, root).where("order_ts IS NOT NULL")
    copies = orders.groupBy("order_id", F.trunc("order_ts", "month").alias("month"), "device_model", "country").agg(F.count("*").alias("copies"))
    tried = load_activations(spark, root).groupBy("order_id", smdp_host().alias("smdp_host")).agg(
        F.count("*").alias("n"), F.count_if(is_success()).alias("good")
    )
    weight = F.col("copies") * F.coalesce("n", F.lit(1))
    dimensions = ["device_model", "country", "smdp_host"]
    full = copies.join(tried, "order_id", "left").groupBy("month", *dimensions).agg(
        F.sum(weight).alias("n"), F.sum(F.col("copies") * F.coalesce("good", F.lit(0))).alias("good")
    )
    values = F.explode(F.create_map(*(x for d in dimensions for x in (F.lit(d), F.struct(F.col(d).alias("value"))))))
    values = full.select("month", "n", "good", values.alias("dimension", "of")).groupBy("month", "dimension", "of.value").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    months = full.groupBy("month").agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    months = months.withColumn("next", F.lead("month").over(Window.orderBy("month")))
    known = values.join(months, "month")
    parts = [F.sum(F.when(F.col("side") == side, F.col(c))).alias(f"{c}_{side}") for side in (0, 1) for c in ("n", "good")]
    sides = known.select(F.col("next").alias("month"), "dimension", "value", F.lit(0).alias("side"), "n", "good").where("month IS NOT NULL")
    sides = sides.unionAll(known.select("month", "dimension", "value", F.lit(1), "n", "good"))
    pairs = months.select(
        F.col("next").alias("month"), F.col("all_n").alias("all_0"), F.col("all_good").alias("all_good_0")
    ).join(months.select("month", F.col("all_n").alias("all_1"), F.col("all_good").alias("all_good_1")), "month")
    both = sides.groupBy("month", "dimension", "value").agg(*parts).join(pairs, "month")
    both = both.selectExpr(
        "month", "dimension", "value", "coalesce(n_0, 0) / all_0 AS w0", "coalesce(n_1, 0) / all_1 AS w1",
        "coalesce(good_0 / n_0, good_1 / n_1) * 100 AS r0", "coalesce(good_1 / n_1, good_0 / n_0) * 100 AS r1",
        "all_good_0 / all_0 * 100 AS whole_0", "all_good_1 / all_1 * 100 AS whole_1",
    )
    return both.selectExpr(
        "month", "dimension", "value", "(w0 + w1) / 2 * (r1 - r0) AS rate_effect",
        "(w1 - w0) * (r0 + r1 - whole_0 - whole_1) / 2 AS mix_effect",
    )


def latency_success_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of the days' mean provisioning time and success rate; below 0, slower days succeed less."""
    days = daily_kpis(spark, root).where("date IS NOT NULL AND avg_provisioning_time_sec IS NOT NULL AND success_rate IS NOT NULL")

    def rank(measure: str):
        equal = F.count("*").over(Window.partitionBy(measure))
        return F.rank().over(Window.orderBy(measure)) + (equal - 1) / 2

    ranked = days.select(rank("avg_provisioning_time_sec").alias("time"), rank("success_rate").alias("success"))
    varied = (F.min("time") < F.max("time")) & (F.min("success") < F.max("success"))
    return ranked.agg(F.count("*").alias("days"), F.when(varied, F.corr("time", "success")).alias("rank_correlation"))


# DuckDB statements of the same results (views esim_orders, esim_activations).
FAILURE_PATTERNS_SQL = f"""
WITH p AS (SELECT o.device_model, o.country, lower(trim(a.smdp_address)) AS smdp_host,
                  CAST(hour({event_time_sql('a.activation_timestamp')}) AS INTEGER) AS attempt_hour, a.status
           FROM esim_orders o JOIN esim_activations a USING (order_id)),
t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'FAILED') AS bad FROM p),
c AS (SELECT device_model, country, smdp_host, attempt_hour, COUNT(*) AS attempts,
             COUNT(*) FILTER (WHERE status = 'FAILED') AS failures,
             GROUPING(device_model) AS g1, GROUPING(country) AS g2, GROUPING(smdp_host) AS g3, GROUPING(attempt_hour) AS g4
      FROM p GROUP BY CUBE (device_model, country, smdp_host, attempt_hour))
SELECT device_model, country, smdp_host, attempt_hour, attempts, failures, failures / attempts * 100 AS failure_rate
FROM c, t
WHERE g1 + g2 + g3 + g4 < 4 AND (g1 = 1 OR device_model IS NOT NULL) AND (g2 = 1 OR country IS NOT NULL)
  AND (g3 = 1 OR smdp_host IS NOT NULL) AND (g4 = 1 OR attempt_hour IS NOT NULL)
  AND attempts > 10 AND failures > 0 AND 100 * failures >= t.bad AND 2 * failures * t.n >= 3 * t.bad * attempts
"""

KPI_CHANGE_DRIVERS_SQL = f"""
WITH e AS (SELECT CAST(date_trunc('month', {event_time_sql('o.order_timestamp')}) AS DATE) AS month, o.device_model, o.country,
                  lower(trim(a.smdp_address)) AS smdp_host, coalesce(a.status = 'SUCCESS', FALSE) AS good
           FROM esim_orders o LEFT JOIN esim_activations a USING (order_id)),
v AS (SELECT month, 'device_model' AS dimension, device_model AS value, good FROM e WHERE month IS NOT NULL
      UNION ALL SELECT month, 'country', country, good FROM e WHERE month IS NOT NULL
      UNION ALL SELECT month, 'smdp_host', smdp_host, good FROM e WHERE month IS NOT NULL),
m AS (SELECT month, LAG(month) OVER (ORDER BY month) AS before, COUNT(*) AS n, 100 * AVG(CAST(good AS INTEGER)) AS r
      FROM e WHERE month IS NOT NULL GROUP BY month),
s AS (SELECT month, dimension, value, COUNT(*) AS n, 100 * AVG(CAST(good AS INTEGER)) AS r FROM v GROUP BY ALL),
k AS (SELECT m.month, m.before, dimension, value FROM m JOIN s ON s.month IN (m.month, m.before) WHERE m.before IS NOT NULL GROUP BY ALL),
x AS (SELECT k.month, k.dimension, k.value, coalesce(a.n, 0) / m0.n AS w0, coalesce(b.n, 0) / m1.n AS w1,
             coalesce(a.r, b.r) AS r0, coalesce(b.r, a.r) AS r1, m0.r + m1.r AS whole
      FROM k JOIN m m0 ON m0.month = k.before JOIN m m1 ON m1.month = k.month
      LEFT JOIN s a ON a.month = k.before AND a.dimension = k.dimension AND a.value IS NOT DISTINCT FROM k.value
      LEFT JOIN s b ON b.month = k.month AND b.dimension = k.dimension AND b.value IS NOT DISTINCT FROM k.value)
SELECT month, dimension, value, (w0 + w1) / 2 * (r1 - r0) AS rate_effect, (w1 - w0) * (r0 + r1 - whole) / 2 AS mix_effect FROM x
"""

LATENCY_SUCCESS_CORRELATION_SQL = f"""
WITH d AS (SELECT avg_provisioning_time_sec AS t, success_rate AS s FROM ({DAILY_KPIS_SQL})
           WHERE date IS NOT NULL AND avg_provisioning_time_sec IS NOT NULL AND success_rate IS NOT NULL),
r AS (SELECT RANK() OVER (ORDER BY t) + (COUNT(*) OVER (PARTITION BY t) - 1) / 2 AS x,
             RANK() OVER (ORDER BY s) + (COUNT(*) OVER (PARTITION BY s) - 1) / 2 AS y FROM d)
SELECT COUNT(*) AS days, CASE WHEN MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN corr(x, y) END AS rank_correlation FROM r
"""
