"""Typed access to the three raw feeds.

`read_raw` reads a feed from a folder of Parquet tables, binding columns by
name and casting them to the declared types, so a file whose columns come in
another order or as wider types still lands correctly. The `load_*` jobs turn
raw time text into timestamps and keep every row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from simsight import schemas
from simsight.functions import event_time_sql, parse_event_time


def conform(df: DataFrame, schema: StructType, source: str = "input", strict: bool = True) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    A missing column is an error with a clear message. With `strict`, a stored
    type that cannot hold the declared one without loss (for example text
    where a 64-bit integer is declared) is an error too; only widening casts
    pass. Without it (text sources such as CSV) values are converted with
    `try_cast`, so an unreadable field becomes NULL and the row is kept.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{source}: required column(s) missing: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        have = present[field.name.lower()]
        c = F.col(f"`{have.name}`")
        if have.dataType != field.dataType:
            if not _castable(have.dataType, field.dataType, strict):
                raise TypeError(
                    f"{source}: column {field.name} is {have.dataType.simpleString()}, "
                    f"which cannot be read as {field.dataType.simpleString()}"
                )
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _castable(src, dst, strict: bool) -> bool:
    if strict:
        return (src.simpleString(), dst.simpleString()) in _WIDENING
    complex_types = (ArrayType, MapType, StructType, BinaryType)
    return not isinstance(src, complex_types) and not isinstance(dst, complex_types)


# Lossless widenings accepted when a stored column is narrower than declared.
_WIDENING = {
    ("tinyint", "smallint"), ("tinyint", "int"), ("tinyint", "bigint"),
    ("smallint", "int"), ("smallint", "bigint"), ("int", "bigint"),
    ("tinyint", "double"), ("smallint", "double"), ("int", "double"),
    ("float", "double"), ("timestamp", "timestamp_ntz"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw feed `name` (esim_orders, esim_activations, esim_usage) from a
    folder holding `<name>.parquet`, conformed to its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), schemas.RAW[name], name)


def parse_orders(orders: DataFrame) -> DataFrame:
    """Raw orders with order_timestamp replaced by the parsed order_ts."""
    return orders.select(
        "order_id",
        "customer_id",
        "device_model",
        "country",
        parse_event_time("order_timestamp").alias("order_ts"),
    )


def parse_activations(activations: DataFrame) -> DataFrame:
    """Raw attempts with activation_timestamp replaced by the parsed activation_ts."""
    return activations.select(
        "order_id",
        "iccid",
        "smdp_address",
        "status",
        "failure_reason",
        "provisioning_duration_sec",
        parse_event_time("activation_timestamp").alias("activation_ts"),
    )


def read_feed(spark: SparkSession, root: str, name: str, format: str = "parquet") -> DataFrame:
    """Raw feed `name` under `root` as Parquet (`<name>.parquet`) or headed CSV
    (`<name>.csv`, one file or a folder of part files), typed by name."""
    if format == "csv":
        from simsight.sources.csv import read_csv

        return read_csv(spark, f"{root.rstrip('/')}/{name}.csv", schemas.RAW[name])
    return read_raw(spark, root, name)


def load_orders(spark: SparkSession, root: str, format: str = "parquet") -> DataFrame:
    """Every raw order row, typed, with the order time parsed (NULL if bad)."""
    return parse_orders(read_feed(spark, root, "esim_orders", format))


def load_activations(spark: SparkSession, root: str, format: str = "parquet") -> DataFrame:
    """Every raw attempt row, typed, with the attempt time parsed (NULL if bad)."""
    return parse_activations(read_feed(spark, root, "esim_activations", format))


def load_usage(spark: SparkSession, root: str, format: str = "parquet") -> DataFrame:
    """Every raw usage session, typed (64-bit bytes, zone-less microsecond times)."""
    return read_feed(spark, root, "esim_usage", format)


# DuckDB statements of the loaders (views esim_orders, esim_activations, esim_usage).
LOAD_ORDERS_SQL = f"""
SELECT order_id, customer_id, device_model, country,
       {event_time_sql('order_timestamp')} AS order_ts
FROM esim_orders
"""

LOAD_ACTIVATIONS_SQL = f"""
SELECT order_id, iccid, smdp_address, status, failure_reason, provisioning_duration_sec,
       {event_time_sql('activation_timestamp')} AS activation_ts
FROM esim_activations
"""

LOAD_USAGE_SQL = "SELECT * FROM esim_usage"
