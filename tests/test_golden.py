"""Hand-made edge cases: the join and KPI rules, report thresholds, ties and
row order. Rows are small and made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from simsight import schemas
from simsight.operators import reports
from simsight.operators.enrich import enrich_raw
from simsight.operators.kpis import daily_kpis_of, device_stats_of

ORDERS = [
    ("o1", "c1", "Pixel 8", "FR", "2025-03-01T08:00:00"),
    ("o2", "c1", "Pixel 8", "FR", "2025-03-01T23:59:50"),
    ("o3", "c2", "iPhone 14", "US", "2025-03-01T12:00:00"),
    ("o4", "c3", "iPhone 14", "DE", "2025-03-02T09:00:00"),
    ("o5", "c4", None, "JP", "2025-03-03T10:00:00"),
    ("o6", "c5", "Other", "UK", "not-a-time"),
    (None, "c6", "iPad Pro", "FR", "2025-03-05T11:00:00"),
]
ATTEMPTS = [
    ("o1", "8933011000000000001", "smdp.example.com", "SUCCESS", None, 10.0, "2025-03-01T08:01:00"),
    ("o2", "8933011000000000002", "smdp.example.com", "SUCCESS", None, 20.0, "2025-03-02T00:00:30"),
    ("o4", "8933011000000000003", "smdp.example.com", "FAILED", "TIMEOUT", 200.0, "2025-03-02T09:04:00"),
    ("o4", "8933011000000000004", "smdp.example.com", "SUCCESS", None, 40.0, "2025-03-02T09:09:00"),
    ("o5", "8933011000000000005", "smdp.example.com", "success", None, 30.0, "2025-03-03T10:01:00"),
    ("o6", "8933011000000000006", "smdp.example.com", "SUCCESS", None, None, "2025-03-03T11:00:00"),
    (None, "8933011000000000007", "smdp.example.com", "SUCCESS", None, 15.0, "2025-03-05T11:01:00"),
    ("o9", "8933011000000000008", "smdp.example.com", "SUCCESS", None, 15.0, "2025-03-06T11:01:00"),
]


@pytest.fixture(scope="module")
def enriched(spark):
    o = spark.createDataFrame(ORDERS, schemas.ORDERS)
    a = spark.createDataFrame(ATTEMPTS, schemas.ACTIVATIONS)
    return enrich_raw(o, a)


def d(s):
    return dt.date.fromisoformat(s) if s else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_daily_kpis_rules(spark, enriched, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert enriched.count() == 8
        got = [tuple(r) for r in daily_kpis_of(enriched).orderBy(F.asc_nulls_first("date")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == [
        (None, 1, 1, None, 100.0),
        (d("2025-03-01"), 3, 2, 15.0, 66.66666666666666),
        (d("2025-03-02"), 2, 1, 120.0, 50.0),
        (d("2025-03-03"), 1, 0, 30.0, 0.0),
        (d("2025-03-05"), 0, 0, None, None),
    ]


def test_device_stats_rules(spark, enriched):
    got = [
        tuple(r)
        for r in device_stats_of(enriched)
        .orderBy(F.desc("total_orders"), F.asc_nulls_last("device_model"))
        .collect()
    ]
    assert got == [
        ("iPhone 14", 3, 1, 66.66666666666666),
        ("Pixel 8", 2, 2, 0.0),
        ("Other", 1, 1, 0.0),
        (None, 1, 0, 100.0),
        ("iPad Pro", 0, 0, None),
    ]


DEVICES = [
    ("A", 100, 90, 10.0), ("C", 20, 10, 50.0), ("B", 40, 20, 50.0), ("D", 11, 0, 100.0),
    ("F", 10, 10, 0.0), ("E", 10, 0, 100.0), ("G", 9, 9, 0.0),
]
DAILY = [
    ("2025-03-02", 4, 4, 90.0, 100.0), ("2025-03-03", 4, 3, 30.0, 75.0), ("2025-03-07", 2, 1, 30.5, 50.0),
    ("2025-03-10", 1, 0, None, 0.0), ("2025-03-11", 2, 2, 90.0, 100.0),
]


@pytest.fixture(scope="module")
def devices(spark):
    return spark.createDataFrame(DEVICES, schemas.DEVICE_STATS)


@pytest.fixture(scope="module")
def daily(spark):
    rows = [(d(x[0]),) + x[1:] for x in DAILY]
    return spark.createDataFrame(rows, schemas.DAILY_KPIS)


def test_problem_devices_threshold_and_ties(devices):
    got = [tuple(r) for r in reports.problem_devices_of(devices).collect()]
    assert got == [("D", 11, 0, 100.0), ("B", 40, 20, 50.0), ("C", 20, 10, 50.0), ("A", 100, 90, 10.0)]


def test_market_share_denominator_and_ties(devices):
    got = [tuple(r) for r in reports.market_share_of(devices).collect()]
    assert got == [("A", 100, 50.0), ("B", 40, 20.0), ("C", 20, 10.0), ("D", 11, 5.5), ("E", 10, 5.0)]


def test_market_share_rounding(enriched):
    got = [r["market_share_percentage"] for r in reports.market_share_of(device_stats_of(enriched)).collect()]
    assert got == [42.86, 28.57, 14.29, 14.29, 0.0]


def test_recent_trend_bounds(daily):
    got = [tuple(r) for r in reports.recent_trend_of(daily, "2025-03-10").collect()]
    assert got == [
        (d("2025-03-11"), 2, 100.0, 90.0),
        (d("2025-03-10"), 1, 0.0, None),
        (d("2025-03-07"), 2, 50.0, 30.5),
        (d("2025-03-03"), 4, 75.0, 30.0),
    ]


def test_slowest_days_labels(daily):
    got = [tuple(r) for r in reports.slowest_days_of(daily).collect()]
    assert got == [
        (d("2025-03-02"), 90.0, 100.0, "High Latency"),
        (d("2025-03-11"), 90.0, 100.0, "High Latency"),
        (d("2025-03-07"), 30.5, 50.0, "High Latency"),
        (d("2025-03-03"), 30.0, 75.0, "Normal"),
        (d("2025-03-10"), None, 0.0, "Normal"),
    ]


def test_kpi_history_reversed(daily):
    got = [r["date"] for r in reports.kpi_history_of(daily).collect()]
    assert got == [d(x[0]) for x in reversed(DAILY)]


def test_ewma_matches_loop(spark):
    # made-up series with gaps and NULL means
    series = [("2025-01-01", None), ("2025-01-02", 10.0), ("2025-01-04", None), ("2025-01-05", 20.0),
              ("2025-01-06", 5.0), ("2025-01-09", None), ("2025-01-10", 40.0)]
    rows = [(d(x), 1, 1, y, 100.0) for x, y in series]
    daily = spark.createDataFrame(rows, schemas.DAILY_KPIS)
    got = [r["smoothed_provisioning_time_sec"] for r in reports.ewma_of(daily).orderBy("date").collect()]
    want, s = [], None
    for _, x in series:
        if x is not None:
            s = x if s is None else 0.3 * x + 0.7 * s
        want.append(s)
    assert got[0] is None and want[0] is None
    assert got[1:] == pytest.approx(want[1:])


def test_timestamp_forms(spark):
    from simsight.functions import parse_event_time

    texts = ["2025-01-02T03:04:05", "2025-01-02 03:04:05", "2025-01-02T03:04:05.123", "2025-01-02T03:04:05.1234567",
             "2025-02-30 10:00:00", "2025-13-01T00:00:00", "02/01/2025 03:04:05", "2025-01-02", "", None,
             "not-a-time", " 2025-01-02T03:04:05"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got[:3] == [dt.datetime(2025, 1, 2, 3, 4, 5)] * 2 + [dt.datetime(2025, 1, 2, 3, 4, 5, 123000)]
    assert got[3:] == [None] * 9


def test_normalized_models_fold_spellings(spark):
    from simsight.operators.kpis import device_stats_normalized
    import tempfile

    # made-up orders with case, spacing and Unicode-form variants of two names
    folder = tempfile.mkdtemp(prefix="simsight-norm-")
    orders = [("a", "c", "NIMBUS X2", "FR", "2025-01-01T00:00:00"), ("b", "c", " Nimbus  X2 ", "FR", "2025-01-01T00:00:00"),
              ("c", "c", "nimbus x2", "FR", "2025-01-01T00:00:00"), ("d", "c", "Kōra Mini", "FR", "2025-01-01T00:00:00"),
              ("e", "c", "Kōra Mini", "FR", "2025-01-01T00:00:00"), ("f", "c", "   ", "FR", "2025-01-01T00:00:00"),
              ("g", "c", None, "FR", "2025-01-01T00:00:00")]
    attempts = [("a", None, None, "SUCCESS", None, 1.0, None), ("d", None, None, "FAILED", None, 1.0, None)]
    spark.createDataFrame(orders, schemas.ORDERS).write.parquet(f"{folder}/esim_orders.parquet")
    spark.createDataFrame(attempts, schemas.ACTIVATIONS).write.parquet(f"{folder}/esim_activations.parquet")
    got = {r["model_key"]: (r["total_orders"], r["successful_activations"])
           for r in device_stats_normalized(spark, folder).collect()}
    assert got == {"nimbus x2": (3, 1), "kōra mini": (2, 0), None: (2, 0)}
