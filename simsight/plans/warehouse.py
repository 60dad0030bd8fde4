"""Publishing the KPI tables to a warehouse that Spark reaches by a format and its options.

    python -m simsight.plans.warehouse <input_root> <format> <option>=<value> ...

The options go to the format's own writer and reader as given; `{table}` in a
value stands for the name of the table. For example, a connector that takes a table name and
a staging bucket:

    python -m simsight.plans.warehouse /data/raw some-warehouse table=analytics.{table} stagingBucket=kpi-staging
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.operators.kpis import DAILY_KPIS_SQL, DEVICE_STATS_SQL
from simsight.plans.batch import compute_kpis
from simsight.settings import work_root
from simsight.sources.raw import load_activations, load_orders
from simsight.sources.table_store import TableStore

KPI_TABLES = ("daily_kpis", "device_stats")


def options_for(options: dict[str, str], table: str) -> dict[str, str]:
    return {name: value.replace("{table}", table) for name, value in options.items()}


def replace_in_target(df: DataFrame, table: str, format: str, options: dict[str, str]) -> None:
    """Replace `table` in the target by the rows of `df`."""
    df.write.format(format).options(**options_for(options, table)).mode("overwrite").save()


def read_from_target(spark: SparkSession, table: str, format: str, options: dict[str, str]) -> DataFrame:
    return spark.read.format(format).options(**options_for(options, table)).load()


def publish_to_target(spark: SparkSession, root: str, format: str, options: dict[str, str]) -> DataFrame:
    """Replace daily_kpis and device_stats in the target and return all that it then holds of both.

    The rows come back with the name of their table; measures that the other
    table alone has are NULL.
    """
    daily, devices, rollup = compute_kpis(load_orders(spark, root), load_activations(spark, root))
    try:
        for table, df in zip(KPI_TABLES, (daily, devices)):
            replace_in_target(df, table, format, options)
    finally:
        rollup.unpersist()
    daily, devices = (read_from_target(spark, table, format, options).withColumn("table_name", F.lit(table)) for table in KPI_TABLES)
    return daily.unionByName(devices, allowMissingColumns=True).select(
        "table_name", "date", "device_model", "total_orders", "successful_activations",
        "avg_provisioning_time_sec", "success_rate", "failure_rate",
    )


def publish_kpis_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish both KPI tables to the table store under the shared folder."""
    spark.dataSource.register(TableStore)
    return publish_to_target(spark, root, TableStore.name(), {"table": "{table}", "location": f"{work_root(spark)}/table-store"})


PUBLISH_KPIS_TO_WAREHOUSE_SQL = f"""
SELECT 'daily_kpis' AS table_name, date, NULL AS device_model, total_orders, successful_activations,
       avg_provisioning_time_sec, success_rate, CAST(NULL AS DOUBLE) AS failure_rate FROM ({DAILY_KPIS_SQL})
UNION ALL
SELECT 'device_stats', NULL, device_model, total_orders, successful_activations, NULL, NULL, failure_rate FROM ({DEVICE_STATS_SQL})
"""


def main(argv: list[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2 or not all("=" in option for option in args[2:]):
        print("usage: python -m simsight.plans.warehouse <input_root> <format> <option>=<value> ...", file=sys.stderr)
        raise SystemExit(1)
    spark = SparkSession.builder.appName("simsight-publish").getOrCreate()
    spark.dataSource.register(TableStore)
    publish_to_target(spark, args[0], args[1], dict(option.split("=", 1) for option in args[2:])).groupBy("table_name").count().show()


if __name__ == "__main__":
    main()
