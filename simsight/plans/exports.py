"""Exports: raw feeds as headed CSV folders, and the enriched table as a
folder partitioned by order date for readers that prune by date."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight import schemas
from simsight.operators.enrich import ENRICHED_SQL, enrich_orders
from simsight.settings import fresh_path
from simsight.sources.csv import read_csv, write_csv
from simsight.sources.raw import read_raw

RAW_TABLES = ["esim_orders", "esim_activations", "esim_usage"]


def export_csv_tables(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write each raw feed under `root` to `<target>/<name>.csv` (a folder
    replaced whole) and return the rows each folder holds when read back."""
    counts = []
    for name in RAW_TABLES:
        path = f"{target.rstrip('/')}/{name}.csv"
        write_csv(read_raw(spark, root, name), path)
        back = read_csv(spark, path, schemas.RAW[name], multi_line=True)
        written = back.agg(F.count(F.lit(1)).alias("rows_written"))
        counts.append(written.select(F.lit(name).alias("table_name"), "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def export_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the raw feeds as CSV folders under the shared folder."""
    return export_csv_tables(spark, root, fresh_path(spark, "exports", "raw"))


def write_enriched_by_date(enriched: DataFrame, path: str) -> None:
    """Replace `path` with the enriched rows partitioned by order_date."""
    (
        enriched.withColumn("order_date", F.to_date("order_ts"))
        # cluster by date (splitting oversized dates) so each folder gets few files
        .hint("rebalance", "order_date")
        .write.mode("overwrite")
        .partitionBy("order_date")
        .parquet(path)
    )


def partitioned_enriched_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched table partitioned by order date; return rows per partition."""
    path = fresh_path(spark, "exports", "enriched")
    write_enriched_by_date(enrich_orders(spark, root), path)
    back = spark.read.parquet(path)
    return back.groupBy(F.col("order_date").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("rows_written")
    )


# DuckDB statements of the export summaries (views of the raw tables).
PARTITIONED_ENRICHED_EXPORT_SQL = f"""
SELECT CAST(order_ts AS DATE) AS order_date, COUNT(*) AS rows_written FROM ({ENRICHED_SQL}) GROUP BY 1
"""

EXPORT_RAW_CSV_SQL = """
SELECT 'esim_orders' AS table_name, COUNT(*) AS rows_written FROM esim_orders
UNION ALL SELECT 'esim_activations', COUNT(*) FROM esim_activations
UNION ALL SELECT 'esim_usage', COUNT(*) FROM esim_usage
"""
