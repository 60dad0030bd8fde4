"""Raw readers: binding by name, declared types, clear errors, CSV shapes."""

import pytest
from pyspark.sql import functions as F

from simsight import schemas
from simsight.functions import parse_event_time, smdp_host
from simsight.sources.csv import read_csv, write_csv
from simsight.sources.raw import load_usage, read_raw


def test_missing_column_is_reported(spark, sf001, scratch_dir):
    read_raw(spark, sf001, "esim_usage").drop("bytes_consumed").write.parquet(f"{scratch_dir}/esim_usage.parquet")
    with pytest.raises(ValueError, match="bytes_consumed"):
        load_usage(spark, scratch_dir)


def test_unreadable_type_is_reported(spark, sf001, scratch_dir):
    df = read_raw(spark, sf001, "esim_usage").withColumn("bytes_consumed", F.col("bytes_consumed").cast("string"))
    df.write.parquet(f"{scratch_dir}/esim_usage.parquet")
    with pytest.raises(TypeError, match="bytes_consumed"):
        load_usage(spark, scratch_dir)


def test_narrower_stored_type_widens(spark, sf001, scratch_dir):
    df = read_raw(spark, sf001, "esim_usage").withColumn("bytes_consumed", F.col("bytes_consumed").cast("int"))
    df.where(F.col("bytes_consumed").isNotNull()).limit(10).write.parquet(f"{scratch_dir}/esim_usage.parquet")
    assert dict(load_usage(spark, scratch_dir).dtypes)["bytes_consumed"] == "bigint"


def test_csv_crlf_reordered_and_empty_fields(spark, scratch_dir):
    # made-up rows; CRLF line ends, columns in another order, an empty field
    text = ("status,order_id,iccid,smdp_address,failure_reason,provisioning_duration_sec,activation_timestamp\r\n"
            "SUCCESS,o1,0893301000000000001,h,,12.5,2025-01-01T00:00:00\r\n"
            "FAILED,o2,8933010000000000002,h,\"TIMEOUT, then retry\",,not-a-time\r\n")
    path = f"{scratch_dir}/acts.csv"
    with open(path, "w", newline="") as f:
        f.write(text)
    rows = read_csv(spark, path, schemas.ACTIVATIONS).orderBy("order_id").collect()
    assert [tuple(r) for r in rows] == [
        ("o1", "0893301000000000001", "h", "SUCCESS", None, 12.5, "2025-01-01T00:00:00"),
        ("o2", "8933010000000000002", "h", "FAILED", "TIMEOUT, then retry", None, "not-a-time"),
    ]


def test_csv_header_only(spark, scratch_dir):
    path = f"{scratch_dir}/orders.csv"
    with open(path, "w") as f:
        f.write("order_id,customer_id,device_model,country,order_timestamp\n")
    df = read_csv(spark, path, schemas.ORDERS)
    assert df.count() == 0 and df.columns == schemas.ORDERS.fieldNames()


def test_zoneless_times_survive_csv_in_another_time_zone(spark, scratch_dir):
    """02:30 doesn't exist in New York on the day its clocks change."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("SELECT 'c' customer_id, 's' session_id, 1L bytes_consumed, 2 session_duration_min, TIMESTAMP_NTZ'2025-03-09 02:30:00.5' timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        write_csv(rows, f"{scratch_dir}/usage.csv")
        assert read_csv(spark, f"{scratch_dir}/usage.csv", schemas.USAGE).first().timestamp == rows.first().timestamp
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_times_with_a_line_break_and_hosts_with_a_tab(spark):
    row = spark.sql(r"SELECT '2025-01-01T00:00:00\n' t, '\tHost.example ' h").select(parse_event_time("t"), smdp_host("h")).first()
    assert tuple(row) == (None, "host.example")
