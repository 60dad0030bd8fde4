"""The table store, CSV landing, deletion requests and stored summaries."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from simsight import schemas
from simsight.operators import active_ranges
from simsight.plans import erasure, warehouse
from simsight.sources import landing
from simsight.sources.landing import land_feed, read_lines
from simsight.sources.raw import read_raw
from simsight.sources.table_store import TableStore
from tests.compare import assert_same, duck


@pytest.fixture()
def target(spark, scratch_dir):
    spark.dataSource.register(TableStore)
    return TableStore.name(), {"table": "kpi_{table}", "location": scratch_dir}


def test_second_publication_changes_nothing(spark, sf001, target):
    for _ in range(2):
        assert_same(warehouse.publish_to_target(spark, sf001, *target), duck(sf001), warehouse.PUBLISH_KPIS_TO_WAREHOUSE_SQL)


def test_replaced_rows_are_gone(spark, target):
    write = lambda n, mode: spark.range(n).write.format(target[0]).options(**warehouse.options_for(target[1], "x")).mode(mode).save()
    read = lambda: sorted(r.id for r in warehouse.read_from_target(spark, "x", *target).collect())
    write(50, "overwrite")
    write(3, "overwrite")
    assert read() == [0, 1, 2]
    write(2, "append")
    assert read() == [0, 0, 1, 1, 2]
    write(0, "overwrite")
    assert read() == []


def test_failed_write_leaves_the_table(spark, target, scratch_dir):
    warehouse.replace_in_target(spark.range(3), "x", *target)
    files = set(glob.glob(f"{scratch_dir}/kpi_x/part-*"))
    with pytest.raises(Exception):
        warehouse.replace_in_target(spark.range(100).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "x", *target)
    assert warehouse.read_from_target(spark, "x", *target).count() == 3
    assert set(glob.glob(f"{scratch_dir}/kpi_x/part-*")) >= files


def test_store_names_missing_options(spark, target):
    with pytest.raises(Exception, match="location"):
        spark.read.format(target[0]).option("table", "x").load()


# Lines made up for the test, each with the outcome it should get.
USAGE_LINES = [
    ("customer_id,session_id,bytes_consumed,session_duration_min,timestamp", None),
    ("c,s1,5,10,2025-01-01T00:00:00", "loaded"),
    ('"c, ""d""",s2,,,', "loaded"),
    ("c,s3,5,10", "short_record"),
    ("", "short_record"),
    ("c,s4,5,10,2025-01-01 00:00:00,x", "long_record"),
    ("c,s5,12.5,10,2025-01-01T00:00:00", "bad_value"),
    ("c,s6,5,ten,2025-01-01T00:00:00", "bad_value"),
    ("c,s7,5,10,yesterday", "bad_value"),
    ('c,"s8,5,10,2025-01-01T00:00:00', "short_record"),
    ('5" c,s9,5,10,2025-01-01T00:00:00', "loaded"),
]


def test_every_line_gets_an_outcome(spark, scratch_dir):
    with open(f"{scratch_dir}/usage.csv", "w") as f:
        f.writelines(f"{line}\n" for line, _ in USAGE_LINES)
    table, quarantine = f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    for _ in range(2):
        got = dict(map(tuple, land_feed(spark, f"{scratch_dir}/usage.csv", schemas.USAGE, table, quarantine).collect()))
        assert got == {"loaded": 3, "short_record": 3, "long_record": 1, "bad_value": 3}
    stored = spark.read.parquet(table)
    assert stored.schema == schemas.USAGE
    assert {(r.customer_id, r.session_id, r.bytes_consumed) for r in stored.collect()} == {("c", "s1", 5), ('c, "d"', "s2", None), ('5" c', "s9", 5)}
    assert {(r.line, r.outcome) for r in spark.read.parquet(quarantine).collect()} == {x for x in USAGE_LINES if x[1] not in (None, "loaded")}


def test_a_feed_is_read_once_for_both_tables(spark, scratch_dir, monkeypatch):
    """Made-up orders, a quarter of them with a field too few; and a feed that has only a header."""
    read, seen = landing.read_lines, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(landing, "read_lines", lambda *of: (lines := read(*of)).mapInArrow(counted, lines.schema))
    for n, want in ((100, {"loaded": 75, "short_record": 25}), (0, {})):
        with open(f"{scratch_dir}/orders.csv", "w") as f:
            f.write("country,order_id,customer_id,device_model,order_timestamp\n")
            f.writelines(f"FR,o{i},c,m{',t' if i % 4 else ''}\n" for i in range(n))
        landed = land_feed(spark, f"{scratch_dir}/orders.csv", schemas.ORDERS, f"{scratch_dir}/table{n}", f"{scratch_dir}/quarantine{n}")
        assert dict(map(tuple, landed.collect())) == want
    assert seen.value == 100


def test_one_large_file_is_read_in_parts(spark, scratch_dir):
    with open(f"{scratch_dir}/orders.csv", "w") as f:
        f.write("country,order_id,customer_id,device_model,order_timestamp\n")
        f.writelines(f"FR,o{i},c,{'m' * 200},t\n" for i in range(20_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        lines = read_lines(spark, f"{scratch_dir}/orders.csv", schemas.ORDERS)
        assert lines.select(F.spark_partition_id()).distinct().count() > 5
        assert lines.where("outcome = 'loaded' AND country = 'FR'").select("order_id").distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_feed_without_a_declared_column(spark, scratch_dir):
    with open(f"{scratch_dir}/orders.csv", "w") as f:
        f.write("order_id,country\n1,FR\n")
    with pytest.raises(ValueError, match="customer_id"):
        read_lines(spark, f"{scratch_dir}/orders.csv", schemas.ORDERS)


def files_by_slice(folder):
    return {os.path.basename(d): sorted(os.listdir(d)) for d in glob.glob(f"{folder}/*/_slice=*")}


def test_erasure_touches_only_slices_with_hits(spark, sf001, scratch_dir):
    erasure.store_tables(spark, sf001, scratch_dir, slices=32)
    usage, orders = read_raw(spark, sf001, "esim_usage"), read_raw(spark, sf001, "esim_orders")
    attempts = read_raw(spark, sf001, "esim_activations")
    one = orders.join(usage, "customer_id", "left_semi").agg(F.min("customer_id").alias("customer_id"))
    name = one.first()[0]
    paths = {d: sorted(os.listdir(d)) for d in glob.glob(f"{scratch_dir}/*/_slice=*")}
    report = {r.table_name: r for r in erasure.carry_out_requests(spark, scratch_dir, one).collect()}
    changed = [d for d, files in paths.items() if sorted(os.listdir(d)) != files]
    assert 1 <= report["esim_orders"].rows_erased and 1 <= report["esim_usage"].rows_erased
    assert 2 <= len(changed) <= 2 + report["esim_activations"].rows_erased
    gone = orders.where(F.col("customer_id") == name).select("order_id")
    kept = {
        "esim_usage": usage.where(F.col("customer_id") != name),
        "esim_orders": orders.where(F.col("customer_id") != name),
        "esim_activations": attempts.join(gone, "order_id", "left_anti").select(*attempts.columns),
    }
    for table, rows in kept.items():
        stored = erasure.read_stored(spark, scratch_dir, table).drop("_slice")
        assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()
        assert report[table].rows_kept == rows.count()
    again = erasure.carry_out_requests(spark, scratch_dir, one)
    assert again.agg(F.sum("rows_erased")).first()[0] == 0


def test_erasure_of_everyone(spark, odd, scratch_dir):
    erasure.store_tables(spark, odd, scratch_dir, slices=4)
    everyone = read_raw(spark, odd, "esim_usage").select("customer_id").unionAll(read_raw(spark, odd, "esim_orders").select("customer_id"))
    report = {r.table_name: r.rows_kept for r in erasure.carry_out_requests(spark, scratch_dir, everyone).collect()}
    assert report["esim_usage"] == report["esim_orders"] == 0 < report["esim_activations"]
    assert erasure.read_stored(spark, scratch_dir, "esim_usage").isEmpty()


def test_active_customers_near_the_exact_numbers(spark, sf001, scratch_dir):
    got = {(r[0], r[1]): r[2] for r in active_ranges.active_customers_by_range(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).execute(active_ranges.ACTIVE_CUSTOMERS_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(0.05 * n, 1 if n < 20 else 0) for k, n in exact.items())


def test_sessions_can_be_added_later_and_again(spark, sf0001, scratch_dir):
    usage = read_raw(spark, sf0001, "esim_usage")
    active_ranges.add_sessions(usage, f"{scratch_dir}/once")
    part = F.pmod(F.xxhash64("session_id"), F.lit(2)) == 0
    for some in (usage.where(part), usage.where(~part), usage.where(part)):
        active_ranges.add_sessions(some, f"{scratch_dir}/parts")
    ranges = spark.sql("SELECT DATE '2024-12-25' AS start_date, DATE '2025-03-31' AS end_date UNION ALL SELECT DATE '2025-02-01', DATE '2025-02-01'")
    answers = [
        sorted(map(tuple, active_ranges.active_in_ranges(active_ranges.read_latest(spark, f"{scratch_dir}/{n}"), ranges).collect()))
        for n in ("once", "parts")
    ]
    assert answers[0] == answers[1] and len(answers[0]) == 2
