"""Batch job, publishing, incremental maintenance, keyed state and exports."""

import os

import pytest
from pyspark.sql import functions as F

from simsight.operators import kpis
from simsight.plans import batch, exports, incremental
from simsight.sources.raw import read_raw
from tests.compare import assert_same, duck, rows


def test_batch_job_publishes_and_reruns(spark, sf001, scratch_dir):
    db = "job_test_db"
    for _ in range(2):
        daily, devices = batch.run_pipeline(spark, sf001, db, f"{scratch_dir}/wh")
        assert_same(daily, duck(sf001), kpis.DAILY_KPIS_SQL)
        assert_same(devices, duck(sf001), kpis.DEVICE_STATS_SQL)
    assert [f.name for f in spark.table(f"{db}.daily_kpis").schema.fields] == [
        "date", "total_orders", "successful_activations", "avg_provisioning_time_sec", "success_rate"
    ]


def test_batch_job_usage_message(spark, capsys):
    with pytest.raises(SystemExit) as exc:
        batch.run_pipeline(spark, None, "db")
    assert exc.value.code == 1
    assert "usage" in capsys.readouterr().err


def test_batch_job_reads_csv_by_header_name(spark, sf001, scratch_dir):
    # columns written in reverse order must still bind by name
    for name in ["esim_orders", "esim_activations"]:
        df = read_raw(spark, sf001, name)
        (df.select(*reversed(df.columns)).write.option("header", True).option("escape", '"')
           .csv(f"{scratch_dir}/in/{name}.csv"))
    daily, _ = batch.run_pipeline(spark, f"{scratch_dir}/in", "csv_job_db", f"{scratch_dir}/wh", format="csv")
    assert_same(daily, duck(sf001), kpis.DAILY_KPIS_SQL)


def test_publish_reports_rows(spark, sf001):
    got = {r["table_name"]: r["rows_written"] for r in batch.publish_kpi_tables(spark, sf001, "pub_db").collect()}
    con = duck(sf001)
    assert got["daily_kpis"] == con.execute(f"SELECT COUNT(*) FROM ({kpis.DAILY_KPIS_SQL})").fetchone()[0]
    assert got["device_stats"] == con.execute(f"SELECT COUNT(*) FROM ({kpis.DEVICE_STATS_SQL})").fetchone()[0]


def test_kpi_preview_statement(spark, odd):
    assert_same(batch.kpi_preview(spark, odd), duck(odd), batch.KPI_PREVIEW_SQL)


def test_kpi_preview(spark, sf001):
    out = batch.kpi_preview(spark, sf001).collect()
    daily = [r for r in out if r["table_name"] == "daily_kpis"]
    dev = [r for r in out if r["table_name"] == "device_stats"]
    assert [r["position"] for r in daily] == [1, 2, 3, 4, 5]
    assert daily[0]["label"] is None  # the NULL date sorts first
    assert [r["total_orders"] for r in dev] == sorted([r["total_orders"] for r in dev], reverse=True)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_incremental_merge_equals_full(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    merged = incremental.incremental_daily_kpis_merge(spark, folder)
    assert_same(merged, duck(folder), kpis.DAILY_KPIS_SQL)


def test_merge_twice_is_harmless(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/daily"
    o = read_raw(spark, sf001, "esim_orders")
    a = read_raw(spark, sf001, "esim_activations")
    kpis.daily_kpis_of(incremental.enrich_raw(o.limit(0), a.limit(0))).write.partitionBy("date").parquet(path)
    incremental.merge_daily_kpis(path, o, a, o, a)
    incremental.merge_daily_kpis(path, o, a, o, a)
    assert_same(incremental.read_dated(spark, path), duck(sf001), kpis.DAILY_KPIS_SQL)


def test_backfill_rewrites_only_range(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/by_date"
    o = read_raw(spark, sf001, "esim_orders")
    a = read_raw(spark, sf001, "esim_activations")
    kpis.daily_kpis_of(incremental.enrich_raw(o, a)).write.partitionBy("date").parquet(path)
    before = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("date=")}
    incremental.backfill_range(path, o, a, "2025-03-01", "2025-03-31")
    after = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("date=")}
    for d, files in before.items():
        inside = "2025-03-01" <= d[5:] <= "2025-03-31"
        assert (files == after[d]) != inside, d
    assert_same(incremental.read_dated(spark, path), duck(sf001), kpis.DAILY_KPIS_SQL)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_current_state_matches_statement(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = incremental.current_activation_state(spark, folder)
    assert_same(got, duck(folder), incremental.CURRENT_ACTIVATION_STATE_SQL)


def test_current_state_any_batch_order(spark, odd, scratch_dir):
    a = read_raw(spark, odd, "esim_activations")
    first, second = a.where(F.length("iccid") % 2 == 0), a.where(~(F.length("iccid") % 2 == 0) | F.col("iccid").isNull())
    incremental.apply_activation_batch(spark, second, f"{scratch_dir}/x", buckets=8)
    incremental.apply_activation_batch(spark, first, f"{scratch_dir}/x", buckets=8)
    got = incremental.apply_activation_batch(spark, second, f"{scratch_dir}/x", buckets=8)
    assert_same(got, duck(odd), incremental.CURRENT_ACTIVATION_STATE_SQL)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_device_history(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(incremental.customer_device_history(spark, folder), duck(folder), incremental.CUSTOMER_DEVICE_HISTORY_SQL)


def test_export_csv_round_trip(spark, odd, scratch_dir):
    got = {r["table_name"]: r["rows_written"] for r in exports.export_csv_tables(spark, odd, scratch_dir).collect()}
    con = duck(odd)
    for name in exports.RAW_TABLES:
        assert got[name] == con.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
    from simsight import schemas
    from simsight.sources.csv import read_csv

    back = read_csv(spark, f"{scratch_dir}/esim_orders.csv", schemas.ORDERS)
    want = read_raw(spark, odd, "esim_orders").select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in schemas.ORDERS.fieldNames()]
    )
    assert sorted(rows(back.collect()), key=str) == sorted(rows(want.collect()), key=str)
    u_back = read_csv(spark, f"{scratch_dir}/esim_usage.csv", schemas.USAGE)
    assert sorted(rows(u_back.collect()), key=str) == sorted(rows(read_raw(spark, odd, "esim_usage").collect()), key=str)


def test_partitioned_export(spark, sf001):
    out = exports.partitioned_enriched_export(spark, sf001)
    assert_same(out, duck(sf001), exports.PARTITIONED_ENRICHED_EXPORT_SQL)


def test_backfill_leaves_no_date_without_orders(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/by_date"
    o, a = read_raw(spark, sf0001, "esim_orders"), read_raw(spark, sf0001, "esim_activations")
    kpis.daily_kpis_of(incremental.enrich_raw(o, a)).write.partitionBy("date").parquet(path)
    fewer = o.where("NOT coalesce(order_timestamp LIKE '2025-03-1%', false)")
    incremental.backfill_range(path, fewer, a, "2025-03-01", "2025-03-31")
    expected = kpis.daily_kpis_of(incremental.enrich_raw(fewer, a))
    assert incremental.read_dated(spark, path).select("date", "total_orders").exceptAll(expected.select("date", "total_orders")).isEmpty()


def test_state_of_no_attempts_is_empty(spark, sf0001, scratch_dir):
    none = read_raw(spark, sf0001, "esim_activations").limit(0)
    assert incremental.apply_activation_batch(spark, none, scratch_dir).count() == 0
