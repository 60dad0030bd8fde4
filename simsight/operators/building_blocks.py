"""Single building blocks of the KPI jobs, each run over whole tables.

These expose one step at a time (a CSV scan, a table write, a predicate, a
window total, a rounding rule) so each can be checked on its own. Each
applies the same expression the composite jobs use, not a copy of it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight import schemas
from simsight.functions import SUCCESS, event_time_sql, parse_event_time
from simsight.operators.kpis import DAILY_KPIS_SQL, DEVICE_STATS_SQL, daily_kpis, device_stats
from simsight.operators.reports import latency_category
from simsight.plans.batch import DEFAULT_DATABASE
from simsight.settings import fresh_path, work_root
from simsight.sources.csv import read_csv, write_csv
from simsight.sources.raw import read_raw
from simsight.sources.tables import overwrite_table, read_table


def _csv_round_trip(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = fresh_path(spark, "csv", f"{name}")
    write_csv(read_raw(spark, root, name), path)
    return read_csv(spark, path, schemas.RAW[name], multi_line=True)


def scan_orders_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders written as headed CSV and scanned back with declared types."""
    return _csv_round_trip(spark, root, "esim_orders")


def scan_activations_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw attempts written as headed CSV and scanned back; empty fields are NULL."""
    return _csv_round_trip(spark, root, "esim_activations")


def _warehouse(spark: SparkSession) -> str:
    return f"{work_root(spark)}/warehouse"


def write_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored daily_kpis table and return what it now holds."""
    overwrite_table(daily_kpis(spark, root), "daily_kpis", DEFAULT_DATABASE, _warehouse(spark))
    return read_table(spark, f"{DEFAULT_DATABASE}.daily_kpis")


def write_device_stats(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored device_stats table and return what it now holds."""
    overwrite_table(device_stats(spark, root), "device_stats", DEFAULT_DATABASE, _warehouse(spark))
    return read_table(spark, f"{DEFAULT_DATABASE}.device_stats")


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily_kpis table of these feeds, published and then read by name."""
    overwrite_table(daily_kpis(spark, root), "daily_kpis", DEFAULT_DATABASE, _warehouse(spark))
    return read_table(spark, f"{DEFAULT_DATABASE}.daily_kpis")


def status_equals(spark: SparkSession, root: str) -> DataFrame:
    """Per stored status value: the raw comparison status = 'SUCCESS' (case
    and spaces count; NULL stays NULL) and how many attempts carry it."""
    a = read_raw(spark, root, "esim_activations")
    return a.groupBy("status").agg(F.count(F.lit(1)).alias("attempts")).select(
        "status", (F.col("status") == F.lit(SUCCESS)).alias("is_success"), "attempts"
    )


def success_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per stored status value: the 0/1 success indicator (NULL gives 0)."""
    a = read_raw(spark, root, "esim_activations")
    return a.groupBy("status").agg(F.count(F.lit(1)).alias("attempts")).select(
        "status", F.when(F.col("status") == F.lit(SUCCESS), 1).otherwise(0).alias("success_flag"), "attempts"
    )


def latency_label(spark: SparkSession, root: str) -> DataFrame:
    """Every daily KPI row with its latency label (> 30 s is high; 30 and NULL normal)."""
    return daily_kpis(spark, root).select("date", "avg_provisioning_time_sec", latency_category())


def grand_total_window(spark: SparkSession, root: str) -> DataFrame:
    """Every device row with the total of all rows beside it. The device table
    has one row per model, so the whole-table window acts on a small input."""
    d = device_stats(spark, root)
    total = F.sum("total_orders").over(Window.partitionBy())
    return d.select("device_model", "total_orders", total.alias("grand_total"))


def round_share(spark: SparkSession, root: str) -> DataFrame:
    """Every model's share of all joined orders, rounded to 2 decimals half up."""
    return grand_total_window(spark, root).select(
        "device_model",
        F.round(F.try_divide(F.col("total_orders"), F.col("grand_total")) * 100, 2).alias("market_share_percentage"),
    )


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw order-time text with its parsed value (NULL if not a time)."""
    texts = read_raw(spark, root, "esim_orders").select("order_timestamp").distinct()
    return texts.select("order_timestamp", parse_event_time("order_timestamp").alias("order_ts"))


# DuckDB statements of the building blocks (views of the raw tables).
SCAN_ORDERS_CSV_SQL = """
SELECT NULLIF(order_id, '') AS order_id, NULLIF(customer_id, '') AS customer_id,
       NULLIF(device_model, '') AS device_model, NULLIF(country, '') AS country,
       NULLIF(order_timestamp, '') AS order_timestamp
FROM esim_orders
"""

SCAN_ACTIVATIONS_CSV_SQL = """
SELECT NULLIF(order_id, '') AS order_id, NULLIF(iccid, '') AS iccid, NULLIF(smdp_address, '') AS smdp_address,
       NULLIF(status, '') AS status, NULLIF(failure_reason, '') AS failure_reason, provisioning_duration_sec,
       NULLIF(activation_timestamp, '') AS activation_timestamp
FROM esim_activations
"""

WRITE_DAILY_KPIS_SQL = DAILY_KPIS_SQL
WRITE_DEVICE_STATS_SQL = DEVICE_STATS_SQL
SCAN_TABLE_SQL = DAILY_KPIS_SQL

STATUS_EQUALS_SQL = """
SELECT status, status = 'SUCCESS' AS is_success, COUNT(*) AS attempts FROM esim_activations GROUP BY status
"""

SUCCESS_FLAG_SQL = """
SELECT status, CASE WHEN status = 'SUCCESS' THEN 1 ELSE 0 END AS success_flag, COUNT(*) AS attempts
FROM esim_activations GROUP BY status
"""

LATENCY_LABEL_SQL = f"""
SELECT date, avg_provisioning_time_sec,
       CASE WHEN avg_provisioning_time_sec > 30 THEN 'High Latency' ELSE 'Normal' END AS latency_category
FROM ({DAILY_KPIS_SQL})
"""

GRAND_TOTAL_WINDOW_SQL = f"""
SELECT device_model, total_orders, CAST(SUM(total_orders) OVER () AS BIGINT) AS grand_total
FROM ({DEVICE_STATS_SQL})
"""

ROUND_SHARE_SQL = f"""
SELECT device_model,
       CAST(ROUND(CAST(CAST(total_orders / SUM(total_orders) OVER () * 100 AS VARCHAR) AS DECIMAL(38, 22)), 2)
            AS DOUBLE) AS market_share_percentage
FROM ({DEVICE_STATS_SQL})
"""

PARSE_TIMESTAMP_SQL = f"""
SELECT DISTINCT order_timestamp, {event_time_sql('order_timestamp')} AS order_ts FROM esim_orders
"""
