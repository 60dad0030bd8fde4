"""Streaming jobs: results after a stop and restart with more input files
must equal the batch answer over all rows.

Jobs with event-time watermarks read sf0.01, whose rows arrive in the order
the lateness promises describe; the odd tables are shuffled, so they feed
only the job without a watermark."""

import pytest
from pyspark.sql import functions as F

from simsight import schemas
from simsight.operators import kpis
from simsight.operators.enrich import ENRICHED_SQL
from simsight.sources.raw import read_raw
from simsight.streaming import jobs
from tests.compare import assert_same, duck

RAW = ["esim_orders", "esim_activations", "esim_usage"]


def split_into_files(spark, folder, target, part, parts=3):
    """Write part `part` of each raw table as its own file: consecutive rows in
    file order, which is arrival order."""
    from pyspark.sql import Window

    for name in RAW:
        df = read_raw(spark, folder, name).withColumn("_i", F.monotonically_increasing_id())
        n = df.count()
        df = df.withColumn("_p", F.floor((F.row_number().over(Window.orderBy("_i")) - 1) * parts / n))
        (df.where(F.col("_p") == part).drop("_i", "_p").coalesce(1)
           .write.mode("overwrite").parquet(f"{target}/staging/{name}-{part}"))
        import glob
        import shutil

        for i, f in enumerate(sorted(glob.glob(f"{target}/staging/{name}-{part}/*.parquet"))):
            shutil.copy(f, f"{target}/src/{name}-{part}-{i}.parquet")


def run_in_two_steps(spark, folder, scratch_dir, start):
    import os

    os.makedirs(f"{scratch_dir}/src", exist_ok=True)
    split_into_files(spark, folder, scratch_dir, 0)
    split_into_files(spark, folder, scratch_dir, 1)
    start(spark, f"{scratch_dir}/src", f"{scratch_dir}/job", {"availableNow": True}).awaitTermination()
    split_into_files(spark, folder, scratch_dir, 2)
    start(spark, f"{scratch_dir}/src", f"{scratch_dir}/job", {"availableNow": True}).awaitTermination()
    # a third run with no new files must change nothing
    start(spark, f"{scratch_dir}/src", f"{scratch_dir}/job", {"availableNow": True}).awaitTermination()
    return f"{scratch_dir}/job"


def test_usage_dedup_restart(spark, sf001, scratch_dir):
    base = run_in_two_steps(spark, sf001, scratch_dir, jobs.start_usage_dedup)
    got = jobs.read_sessions(spark, f"{base}/out").drop("week", "_batch")
    assert_same(got, duck(sf001), "SELECT DISTINCT * FROM esim_usage")


def test_usage_hourly_restart(spark, sf001, scratch_dir):
    base = run_in_two_steps(spark, sf001, scratch_dir, jobs.start_usage_hourly)
    got = jobs.read_windows(spark, base)
    assert_same(got, duck(sf001), jobs.STREAM_USAGE_HOURLY_SQL)


def test_order_activation_join_restart(spark, sf001, scratch_dir):
    base = run_in_two_steps(spark, sf001, scratch_dir, jobs.start_order_activation_join)
    assert_same(spark.read.parquet(f"{base}/out"), duck(sf001), jobs.STREAM_ORDER_ACTIVATION_JOIN_SQL)


def test_failure_alerts_restart(spark, sf001, scratch_dir):
    base = run_in_two_steps(spark, sf001, scratch_dir, jobs.start_failure_alerts)
    got = jobs.read_failure_alerts(spark, base)
    assert_same(got, duck(sf001), jobs.STREAM_FAILURE_ALERTS_SQL)


def test_enriched_sink_restart(spark, odd, scratch_dir):
    def start(s, src, base, trig):
        return jobs.start_enriched_sink(s, src, base, trig, buckets=8)

    base = run_in_two_steps(spark, odd, scratch_dir, start)
    assert_same(spark.read.parquet(f"{base}/enriched").drop("_bucket"), duck(odd), ENRICHED_SQL)


def test_daily_kpis_restart_any_arrival_order(spark, odd, scratch_dir):
    # the odd tables are shuffled: attempts often arrive before their orders
    base = run_in_two_steps(spark, odd, scratch_dir, jobs.start_daily_kpis)
    assert_same(jobs.read_daily_kpis(spark, base), duck(odd), kpis.DAILY_KPIS_SQL)


@pytest.mark.parametrize("name", ["stream_usage_dedup", "stream_daily_kpis"])
def test_query_functions_run(spark, sf0001, name):
    assert getattr(jobs, name)(spark, sf0001).count() > 0


@pytest.mark.parametrize(
    "name", ["usage_dedup", "usage_hourly", "order_activation_join", "failure_alerts", "enriched_sink", "daily_kpis"]
)
def test_tables_stored_as_folders(spark, sf0001, scratch_dir, name):
    """Each table as a folder of three part files gives the same rows as one file."""
    for table in RAW:
        read_raw(spark, sf0001, table).repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    job = getattr(jobs, f"stream_{name}")
    assert_same(job(spark, scratch_dir), duck(sf0001), getattr(jobs, f"STREAM_{name.upper()}_SQL"))


@pytest.mark.parametrize("first", ["esim_orders", "esim_activations"])
def test_enriched_sink_starts_with_either_table(spark, sf0001, scratch_dir, first):
    second = next(t for t in RAW[:2] if t != first)
    for table in (first, second):
        read_raw(spark, sf0001, table).write.parquet(f"{scratch_dir}/in/{table}.parquet")
        if table == first:
            spark.createDataFrame([], schemas.RAW[second]).write.parquet(f"{scratch_dir}/in/{second}-none.parquet")
        jobs.start_enriched_sink(spark, f"{scratch_dir}/in", f"{scratch_dir}/job", buckets=4).awaitTermination()
    assert_same(spark.read.parquet(f"{scratch_dir}/job/enriched").drop("_bucket"), duck(sf0001), ENRICHED_SQL)


LATE_JOBS = {
    "usage_dedup": ("esim_usage", "timestamp", lambda spark, base: jobs.read_sessions(spark, f"{base}/out").drop("week", "_batch")),
    "usage_hourly": ("esim_usage", "timestamp", jobs.read_windows),
    "failure_alerts": ("esim_activations", "activation_timestamp", jobs.read_failure_alerts),
}


@pytest.mark.parametrize("name", LATE_JOBS)
def test_rows_that_come_months_late_count(spark, sf001, scratch_dir, name):
    """Rows of March come last, in a run of their own, with some rows of December again."""
    table, time, read = LATE_JOBS[name]
    rows = read_raw(spark, sf001, table)
    march = F.coalesce(F.col(time).cast("string").startswith("2025-03"), F.lit(False))
    again = F.col(time).cast("string").startswith("2025-12-1") if table == "esim_usage" else F.lit(False)
    start = getattr(jobs, f"start_{name}")
    published = []
    for part in (rows.where(~march), rows.where(march | again)):
        part.write.mode("append").parquet(f"{scratch_dir}/in/{table}.parquet")
        start(spark, f"{scratch_dir}/in", f"{scratch_dir}/job").awaitTermination()
        counted = jobs.read_windows if name == "failure_alerts" else read
        published.append(set(counted(spark, f"{scratch_dir}/job").collect()))
    assert_same(read(spark, f"{scratch_dir}/job"), duck(sf001), getattr(jobs, f"STREAM_{name.upper()}_SQL"))
    assert published[1] - published[0]
    if name != "usage_dedup":
        closed, opened = spark.read.parquet(f"{scratch_dir}/job/closed"), jobs.read_latest(spark, f"{scratch_dir}/job/open")
        assert closed.agg(F.max("window_start")).first()[0] < opened.agg(F.min("window_start")).first()[0]
