"""Approximate jobs against exact answers computed with DuckDB, within the
error each job states."""

import math

import pytest

from simsight.operators import approx
from tests.compare import duck

ENRICHED_DURATIONS = """
SELECT o.device_model, a.provisioning_duration_sec AS d
FROM esim_orders o JOIN esim_activations a ON o.order_id = a.order_id
WHERE a.provisioning_duration_sec IS NOT NULL
"""


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["device_model"]: r for r in approx.approx_provisioning_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    groups = {}
    for model, d in con.execute(ENRICHED_DURATIONS).fetchall():
        groups.setdefault(model, []).append(d)
    assert set(got) == set(groups)
    for model, values in groups.items():
        values.sort()
        n = len(values)
        row = got[model]
        assert row["attempts"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            slack = max(1, 0.01 * n)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - slack <= q * n <= hi + slack, (model, name, v)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_daily_active_customers_within_error(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {r["date"]: r for r in approx.approx_daily_active_customers(spark, folder).collect()}
    con = duck(folder)
    exact = con.execute(
        "SELECT CAST(timestamp AS DATE), COUNT(DISTINCT session_id), COUNT(DISTINCT customer_id) "
        "FROM esim_usage GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for date, sessions, customers in exact:
        row = got[date]
        assert row["sessions"] == sessions
        tol = 1 if customers < 20 else 0.05 * customers
        assert abs(row["active_customers_estimate"] - customers) <= tol


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {r["customer_id"]: r["sessions_estimate"] for r in approx.approx_heavy_hitters(spark, folder).collect()}
    con = duck(folder)
    counts = dict(
        con.execute("SELECT customer_id, COUNT(*) FROM (SELECT DISTINCT * FROM esim_usage) GROUP BY 1").fetchall()
    )
    n = sum(counts.values())
    for c, k in counts.items():
        if k > 0.01 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.001 * n
    assert "0f3c9a5e-71d2-4b8e-a6c4-5d19e27b80f1" in got


def test_heavy_hitters_summary_prunes_to_k():
    import pandas as pd

    # made-up keys for the test: one hot key among many rare ones
    data = pd.DataFrame({"customer_id": ["hot"] * 50 + [f"k{i}" for i in range(200)]})
    out = pd.concat(list(approx.misra_gries_partition(10)(iter([data]))))
    keyed = out[out["customer_id"].notna()]
    assert len(keyed) <= 10
    assert int(out[out["customer_id"].isna()]["n"].iloc[0]) == 250
    est = int(keyed.set_index("customer_id")["n"]["hot"])
    assert 50 - 250 / 11 <= est <= 50


def test_sampled_success_rate_error_and_repeatability(spark, sf001):
    first = approx.sampled_success_rate(spark, sf001)
    rows = first.collect()
    again = approx.sampled_success_rate(spark, sf001).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    con = duck(sf001)
    exact = dict(
        (m, (n, s))
        for m, n, s in con.execute(
            "SELECT o.device_model, COUNT(*), COUNT(*) FILTER (WHERE a.status = 'SUCCESS') "
            "FROM esim_orders o LEFT JOIN esim_activations a ON o.order_id = a.order_id GROUP BY 1"
        ).fetchall()
    )
    total = sum(n for n, _ in exact.values())
    sampled = sum(r["sampled_rows"] for r in rows)
    # 5% of the expected sample size, or 4 binomial standard deviations on this small table
    expected = 0.01 * total
    assert abs(sampled - expected) <= max(0.05 * expected, 4 * math.sqrt(expected))
    for r in rows:
        n, s = exact[r["device_model"]]
        p = s / n
        bound = 4 * 100 * math.sqrt(p * (1 - p) / r["sampled_rows"]) + 1
        assert abs(r["estimated_success_rate"] - p * 100) <= bound
        assert r["estimated_total"] == r["sampled_rows"] * 100


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first = approx.sampled_success_rate(spark, sf001).collect()
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        assert sorted(approx.sampled_success_rate(spark, sf001).collect(), key=str) == sorted(first, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
