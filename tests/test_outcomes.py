"""Pre-aggregated outcome sums against aggregating the exploded join, on
made-up rows with repeated orders, repeated attempts, a hot order, NULL keys
and NULL durations."""

import random

from pyspark.sql import functions as F

from simsight import schemas
from simsight.operators.enrich import enrich_raw
from simsight.operators.kpis import daily_kpis_from_parts, daily_kpis_of, device_stats_from_parts, device_stats_of
from simsight.operators.outcomes import outcome_parts
from simsight.sources.raw import parse_orders
from tests.compare import rows


def made_up_tables(spark, seed=5):
    rnd = random.Random(seed)
    orders, attempts = [], []
    models = ["A", "B", None, " a "]
    for i in range(300):
        oid = None if i % 97 == 0 else f"o{i}"
        day = rnd.choice(["2025-01-01T10:00:00", "2025-01-02 23:59:59", "bad", None])
        row = (oid, f"c{i % 7}", rnd.choice(models), "FR", day)
        orders.extend([row] * rnd.choice([1, 1, 2, 3]))
        for _ in range(rnd.choice([0, 1, 1, 2, 3])):
            attempts.append((oid, None, "h", rnd.choice(["SUCCESS", "FAILED", "success", None]), None,
                             rnd.choice([None, 10.0, 12.5, 300.0]), None))
    hot = ("o1", "c1", "A", "FR", "2025-01-03T00:00:00")
    orders.extend([hot] * 40)
    attempts.extend([("o1", None, "h", "SUCCESS", None, 5.0, None)] * 60)
    attempts.append(("missing", None, "h", "SUCCESS", None, 5.0, None))
    return spark.createDataFrame(orders, schemas.ORDERS), spark.createDataFrame(attempts, schemas.ACTIVATIONS)


def test_parts_equal_exploded_join(spark):
    o, a = made_up_tables(spark)
    enriched = enrich_raw(o, a)
    parsed = parse_orders(o)
    by_day = daily_kpis_from_parts(outcome_parts(parsed, a, {"date": F.to_date("order_ts")}))
    by_model = device_stats_from_parts(outcome_parts(parsed, a, {"device_model": F.col("device_model")}))
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(rows(by_day.collect()), key=key) == sorted(rows(daily_kpis_of(enriched).collect()), key=key)
    assert sorted(rows(by_model.collect()), key=key) == sorted(rows(device_stats_of(enriched).collect()), key=key)


def test_split_join_equals_plain_join(spark):
    from simsight.operators.enrich import enrich, enrich_split_hot_keys
    from simsight.sources.raw import parse_activations

    o, a = made_up_tables(spark)
    po, pa = parse_orders(o), parse_activations(a)
    plain = rows(enrich(po, pa).collect())
    for per_task in (1, 2, 7, 1000):
        split = rows(enrich_split_hot_keys(po, pa, rows_per_task=per_task).collect())
        assert sorted(split, key=str) == sorted(plain, key=str), per_task
