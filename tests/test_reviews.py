"""The traffic and capacity reviews against their DuckDB statements, and on small rows made up for the test."""

import datetime as dt

import pytest

from simsight.operators import reviews
from tests.compare import assert_same, duck

CASES = [
    (reviews.usage_by_country, reviews.USAGE_BY_COUNTRY_SQL),
    (reviews.peak_concurrent_sessions, reviews.PEAK_CONCURRENT_SESSIONS_SQL),
    (reviews.activation_latency_percentiles_by_server, reviews.ACTIVATION_LATENCY_PERCENTILES_BY_SERVER_SQL),
    (reviews.server_worst_outage, reviews.SERVER_WORST_OUTAGE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_statement(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), duck(folder), sql, ordered=False)


def test_sessions_carried_over_midnight(spark, scratch_dir):
    """One session covers a whole day without another start; touching sessions don't overlap."""
    at = dt.datetime
    rows = [("a", "c", at(2024, 1, 1, 23, 0), 2 * 1440, 1), ("b", "c", at(2024, 1, 1, 22, 0), 60, 1), ("z", "c", at(2024, 1, 5), 0, 1)]
    schema = "session_id string, customer_id string, timestamp timestamp_ntz, session_duration_min int, bytes_consumed bigint"
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{scratch_dir}/esim_usage.parquet")
    found = {tuple(r) for r in reviews.peak_concurrent_sessions(spark, scratch_dir).collect()}
    assert found == {
        (dt.date(2024, 1, 1), 1, at(2024, 1, 1, 22)), (dt.date(2024, 1, 2), 1, at(2024, 1, 2)), (dt.date(2024, 1, 3), 1, at(2024, 1, 3))
    }
