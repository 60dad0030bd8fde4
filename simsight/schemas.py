"""Declared column types of the raw feeds and of the published KPI tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw orders as delivered by the shop; the order time is still text.
ORDERS = _struct(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("device_model", StringType()),
    ("country", StringType()),
    ("order_timestamp", StringType()),
)

# Raw activation attempts from the provisioning servers.
ACTIVATIONS = _struct(
    ("order_id", StringType()),
    ("iccid", StringType()),
    ("smdp_address", StringType()),
    ("status", StringType()),
    ("failure_reason", StringType()),
    ("provisioning_duration_sec", DoubleType()),
    ("activation_timestamp", StringType()),
)

# Raw data sessions from the network; times carry no zone.
USAGE = _struct(
    ("customer_id", StringType()),
    ("session_id", StringType()),
    ("bytes_consumed", LongType()),
    ("session_duration_min", IntegerType()),
    ("timestamp", TimestampNTZType()),
)

RAW = {"esim_orders": ORDERS, "esim_activations": ACTIVATIONS, "esim_usage": USAGE}

DAILY_KPIS = _struct(
    ("date", DateType()),
    ("total_orders", LongType()),
    ("successful_activations", LongType()),
    ("avg_provisioning_time_sec", DoubleType()),
    ("success_rate", DoubleType()),
)

DEVICE_STATS = _struct(
    ("device_model", StringType()),
    ("total_orders", LongType()),
    ("successful_activations", LongType()),
    ("failure_rate", DoubleType()),
)

ENRICHED = _struct(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("device_model", StringType()),
    ("country", StringType()),
    ("order_ts", TimestampNTZType()),
    ("iccid", StringType()),
    ("smdp_address", StringType()),
    ("status", StringType()),
    ("failure_reason", StringType()),
    ("provisioning_duration_sec", DoubleType()),
    ("activation_ts", TimestampNTZType()),
)
