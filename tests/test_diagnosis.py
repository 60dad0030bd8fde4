"""Linked customers, churn probabilities and cuts of a series against plain versions or stated bounds."""

import itertools
import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from simsight.operators.churn import active_days, customer_churn_model, fit_churn
from simsight.operators.diagnosis import cut_series, latency_shifts_of
from simsight.operators.links import linked_groups_of
from simsight.sources.raw import read_raw


def plain_groups(used):
    """Groups of customers by merging the customers of each profile, one profile after another."""
    groups = [{c for c, p in used if p == profile} for profile in {p for _, p in used}]
    merged = []
    for group in groups:
        joined = [g for g in merged if g & group]
        merged = [g for g in merged if not g & group] + [group.union(*joined)]
    return {(c, min(g), len(g)) for g in merged if len(g) > 1 for c in g}


def test_linked_groups(spark):
    rng = random.Random(3)
    chain = [(f"chain{i:03}", f"p{i + j}") for i in range(120) for j in (0, 1)]
    hub = [(f"hub{i}", "hub") for i in range(60)]
    used = chain + hub + [(f"c{rng.randrange(80)}", f"q{rng.randrange(60)}") for _ in range(90)]
    orders = [(str(i), customer) for i, (customer, _) in enumerate(used)]
    attempts = [(str(i), profile) for i, (_, profile) in enumerate(used)] + [("0", None), ("none", "p5"), (None, "p7")]
    got = linked_groups_of(
        spark.createDataFrame(orders * 2, "order_id string, customer_id string"),
        spark.createDataFrame(attempts * 2, "order_id string, iccid string"),
    )
    assert {tuple(r) for r in got.collect()} == plain_groups(used)
    assert got.count() == len(plain_groups(used))


def test_nobody_linked(spark):
    orders = spark.createDataFrame([("1", "a"), ("2", "b")], "order_id string, customer_id string")
    attempts = spark.createDataFrame([("1", "x"), ("2", "y")], "order_id string, iccid string")
    assert linked_groups_of(orders, attempts).isEmpty()


def test_churn_probabilities(spark, sf001, scratch_dir):
    scored = customer_churn_model(spark, sf001, model_path=f"{scratch_dir}/model").withColumn("label", F.col("churned").cast("double"))
    rows, churned, expected, low, high = scored.agg(
        F.count("*"), F.avg("churned"), F.avg("churn_probability"), F.min("churn_probability"), F.max("churn_probability")
    ).first()
    assert rows == read_raw(spark, sf001, "esim_usage").where("timestamp < '2025-12-01'").select("customer_id").distinct().count() > 1_000
    assert abs(churned - expected) < 0.05 and 0 <= low <= high <= 1
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(scored) >= 0.66


def test_churn_model_knows_nothing_later(spark, sf0001):
    daily = active_days(read_raw(spark, sf0001, "esim_usage"))
    models = [fit_churn(d, "2025-12-01").stages[-1].coefficients for d in (daily, daily.where("date < '2025-12-01'"))]
    assert all(abs(a - b) < 1e-6 for a, b in zip(*models))


def plain_cut(values, shortest):
    """The best cut by trying all of them."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1))
    options = []
    for number in range(0, n // shortest):
        for starts in itertools.combinations(range(shortest, n - shortest + 1), number):
            bounds = [0, *starts, n]
            parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
            if min(map(len, parts)) >= shortest:
                cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + 3 * noise * math.log(n) * len(parts)
                options.append((round(cost, 6), len(parts), bounds[:-1]))
    return min(options)[2]


def test_cuts_equal_exhaustive_search():
    rng = random.Random(9)
    for _ in range(150):
        size = rng.randint(6, 13)
        level, values = 0, []
        for _ in range(size):
            level += rng.choice([0, 0, 0, 40])
            values.append(float(level + rng.randint(0, 3)))
        assert cut_series(values, 3) == plain_cut(values, 3)
    assert cut_series([5.0] * 60) == [0] and cut_series([1.0] * 27) == [0]
    assert cut_series([1.0, 2.0] * 15 + [90.0, 91.0] * 15) == [0, 30]


def test_latency_shifts_per_server(spark):
    days = spark.range(60).selectExpr("date_add(DATE '2025-01-01', int(id)) AS date", "IF(id < 30, 1, 50) + id % 2 AS p50")
    series = days.selectExpr("'a' AS smdp_host", "date", "double(p50) AS p50").unionAll(days.selectExpr("NULL", "date", "7D"))
    got = sorted((r.smdp_host or "", str(r.period_start), r.days, r.mean_p50) for r in latency_shifts_of(series).collect())
    assert got == [("", "2025-01-01", 60, 7.0), ("a", "2025-01-01", 30, 1.5), ("a", "2025-01-31", 30, 50.5)]
