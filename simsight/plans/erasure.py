"""Deletion requests: removing every trace of the listed customers from the stored raw tables.

The stored tables are dealt into slices by a hash of the key that requests
follow: the customer for orders and sessions, the order for attempts. So one customer's rows lie in one
slice of a table, and only slices with such rows are written again. Attempts go
first: they are found through the customers' orders, which must still be there
if a run is repeated after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight import schemas
from simsight.settings import ensure_checkpoint_dir
from simsight.sources.raw import read_raw
from simsight.sources.tables import overwrite_partitions

SLICE = "_slice"
KEYS = {"esim_activations": "order_id", "esim_orders": "customer_id", "esim_usage": "customer_id"}


def store_tables(spark: SparkSession, root: str, folder: str, slices: int = 64) -> None:
    """Store the three raw tables under `folder`, ready for deletion requests."""
    for table, key in KEYS.items():
        sliced = read_raw(spark, root, table).withColumn(SLICE, F.pmod(F.xxhash64(key), F.lit(slices)).cast("int"))
        overwrite_partitions(sliced, f"{folder}/{table}", [SLICE])


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored table with its slice; it may have no rows left."""
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.RAW[table]]
    return spark.read.schema(", ".join([*columns, f"{SLICE} int"])).parquet(f"{folder}/{table}")


def erase_rows(stored: DataFrame, path: str, gone: DataFrame) -> int:
    """Remove the rows whose key is in `gone`; returns how many there were."""
    (key,) = gone.columns
    hit = {row[SLICE]: row["count"] for row in stored.join(gone, key, "left_semi").groupBy(SLICE).count().collect()}
    if hit:
        rest = stored.where(F.col(SLICE).isin(list(hit))).join(gone, key, "left_anti").select(*stored.columns).checkpoint()
        overwrite_partitions(rest, path, [SLICE])
        emptied = hit.keys() - {row[0] for row in rest.select(SLICE).distinct().collect()}
        for number in emptied:
            rest.drop(SLICE).limit(0).write.mode("overwrite").parquet(f"{path}/{SLICE}={number}")
    return sum(hit.values())


def carry_out_requests(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """Erase all customers in `requests` (customer_id) from the tables stored under `folder`.

    Returns table_name, rows_before, rows_erased and rows_kept of each table.
    Carrying out the same requests again erases nothing.
    """
    ensure_checkpoint_dir(spark)
    customers = requests.select("customer_id").where("customer_id IS NOT NULL").distinct().checkpoint()
    orders = read_stored(spark, folder, "esim_orders").join(customers, "customer_id", "left_semi")
    orders = orders.select("order_id").where("order_id IS NOT NULL").distinct().checkpoint()
    report = []
    for table, key in KEYS.items():
        stored = read_stored(spark, folder, table)
        before = stored.count()
        erased = erase_rows(stored, f"{folder}/{table}", orders if key == "order_id" else customers)
        report.append((table, before, erased, before - erased))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_kept bigint")
