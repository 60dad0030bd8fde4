"""The KPI batch job: raw orders and attempts in, two published KPI tables out.

    python -m simsight.plans.batch <input_root> <database> [--format csv|parquet] [--warehouse PATH]

The raw tables are scanned and shuffled once: pre-aggregated orders and
attempts (see `outcomes`) are reduced to one small row per (order date,
device model), which is kept in memory (recomputed from lineage if an
executor is lost), and both KPI tables are derived from it rather than from
one pass per table and action. Each table is then replaced whole (see
`overwrite_table`).
"""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight.functions import percent
from simsight.operators.outcomes import outcome_parts
from simsight.operators.kpis import DAILY_KPIS_SQL, DEVICE_STATS_SQL
from simsight.settings import work_root
from simsight.sources.raw import load_activations, load_orders
from simsight.sources.tables import overwrite_table, read_table, row_count_table, show_preview

DEFAULT_DATABASE = "esim_analytics"
USAGE = "usage: simsight-kpi-job <input_root> <database> [--format csv|parquet] [--warehouse PATH]"


def kpi_rollup(orders: DataFrame, activations: DataFrame) -> DataFrame:
    """Additive KPI parts per (order date, device model)."""
    keys = {"date": F.to_date("order_ts"), "device_model": F.col("device_model")}
    return outcome_parts(orders, activations, keys)


def daily_from_rollup(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy("date")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("successful_activations").alias("successful_activations"),
            F.try_divide(F.sum("duration_sum"), F.sum("duration_n")).alias("avg_provisioning_time_sec"),
        )
        .withColumn("success_rate", percent("successful_activations", "total_orders"))
        .orderBy(F.asc_nulls_first("date"))
    )


def devices_from_rollup(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy("device_model")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("successful_activations").alias("successful_activations"),
        )
        .withColumn(
            "failure_rate",
            percent(F.col("total_orders") - F.col("successful_activations"), "total_orders"),
        )
        .orderBy(F.desc_nulls_last("total_orders"), F.asc_nulls_last("device_model"))
    )


def compute_kpis(orders: DataFrame, activations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(daily_kpis, device_stats, rollup) from parsed orders and attempts; the
    rollup is persisted and should be unpersisted by the caller."""
    rollup = kpi_rollup(orders, activations).persist()
    return daily_from_rollup(rollup), devices_from_rollup(rollup), rollup


def run_pipeline(
    spark: SparkSession,
    input_root: str | None,
    database: str | None,
    warehouse: str | None = None,
    format: str = "parquet",
    preview_rows: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """Read both raw feeds under `input_root`, publish daily_kpis (oldest date
    first) and device_stats (most orders first) into `database`, print the
    first rows of each, and return both stored tables."""
    if not input_root or not database:
        print(USAGE, file=sys.stderr)
        raise SystemExit(1)
    orders = load_orders(spark, input_root, format)
    activations = load_activations(spark, input_root, format)
    daily, devices, rollup = compute_kpis(orders, activations)
    try:
        show_preview(daily, "Daily KPIs", preview_rows)
        show_preview(devices, "Device Stats", preview_rows)
        overwrite_table(daily, "daily_kpis", database, warehouse)
        overwrite_table(devices, "device_stats", database, warehouse)
    finally:
        rollup.unpersist()
    return read_table(spark, f"{database}.daily_kpis"), read_table(spark, f"{database}.device_stats")


def kpi_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job on the raw tables under `root`, publishing into the
    default database under the shared folder; return the published daily rows."""
    daily, _ = run_pipeline(spark, root, DEFAULT_DATABASE, f"{work_root(spark)}/warehouse")
    return daily


def publish_kpi_tables(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replace both KPI tables and report the rows now stored in each."""
    daily, devices, rollup = compute_kpis(load_orders(spark, root), load_activations(spark, root))
    try:
        warehouse = f"{work_root(spark)}/warehouse"
        overwrite_table(daily, "daily_kpis", database, warehouse)
        overwrite_table(devices, "device_stats", database, warehouse)
    finally:
        rollup.unpersist()
    return row_count_table(
        {
            "daily_kpis": read_table(spark, f"{database}.daily_kpis"),
            "device_stats": read_table(spark, f"{database}.device_stats"),
        }
    )


def kpi_preview_of(daily: DataFrame, devices: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of each sorted KPI table, numbered, as one table."""
    day_order = [F.asc_nulls_first("date")]
    dev_order = [F.desc_nulls_last("total_orders"), F.asc_nulls_last("device_model")]
    d = daily.orderBy(*day_order).limit(n).select(
        F.lit("daily_kpis").alias("table_name"),
        F.row_number().over(Window.orderBy(*day_order)).cast("int").alias("position"),
        F.date_format("date", "yyyy-MM-dd").alias("label"),
        "total_orders",
        "successful_activations",
    )
    m = devices.orderBy(*dev_order).limit(n).select(
        F.lit("device_stats").alias("table_name"),
        F.row_number().over(Window.orderBy(*dev_order)).cast("int").alias("position"),
        F.col("device_model").alias("label"),
        "total_orders",
        "successful_activations",
    )
    return d.unionByName(m)


def kpi_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five rows of each sorted KPI table, as the job logs them."""
    from simsight.operators.kpis import daily_kpis, device_stats

    return kpi_preview_of(daily_kpis(spark, root), device_stats(spark, root))


# DuckDB statements of the job results (views esim_orders, esim_activations).
KPI_BATCH_JOB_SQL = DAILY_KPIS_SQL

PUBLISH_KPI_TABLES_SQL = f"""
SELECT 'daily_kpis' AS table_name, COUNT(*) AS rows_written FROM ({DAILY_KPIS_SQL})
UNION ALL SELECT 'device_stats', COUNT(*) FROM ({DEVICE_STATS_SQL})
"""

KPI_PREVIEW_SQL = f"""
(SELECT 'daily_kpis' AS table_name, CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST) AS INTEGER) AS position,
        strftime(date, '%Y-%m-%d') AS label, total_orders, successful_activations
 FROM ({DAILY_KPIS_SQL}) ORDER BY date ASC NULLS FIRST LIMIT 5)
UNION ALL
(SELECT 'device_stats', CAST(row_number() OVER (ORDER BY total_orders DESC, device_model ASC NULLS LAST) AS INTEGER),
        device_model, total_orders, successful_activations
 FROM ({DEVICE_STATS_SQL}) ORDER BY total_orders DESC, device_model ASC NULLS LAST LIMIT 5)
"""


def main(argv: list[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    fmt = "parquet"
    warehouse = None
    if "--format" in args:
        i = args.index("--format")
        fmt = args[i + 1]
        del args[i : i + 2]
    if "--warehouse" in args:
        i = args.index("--warehouse")
        warehouse = args[i + 1]
        del args[i : i + 2]
    if len(args) < 2:
        print(USAGE, file=sys.stderr)
        raise SystemExit(1)
    spark = SparkSession.builder.appName("simsight-kpi-job").getOrCreate()
    run_pipeline(spark, args[0], args[1], warehouse, fmt)
    print("Job completed: daily_kpis and device_stats replaced.")
    spark.stop()


if __name__ == "__main__":
    main()
