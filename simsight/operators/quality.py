"""Data-quality jobs over the raw feeds: validation with quarantine,
de-duplication, a duplicate audit and a per-column profile.

Validation tags each row with the first rule it breaks in one projection,
so clean and quarantined rows always add up to the input. Exact duplicate
handling is a hash aggregate on all columns (NULL equal to NULL), which
Spark partially combines on the map side before the shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.functions import FAILED, SUCCESS, event_time_sql, parse_event_time
from simsight.settings import work_root
from simsight.sources.raw import read_raw
from simsight.sources.tables import overwrite_table, read_table

QUALITY_DATABASE = "esim_quality"


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _first_broken(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, NULL if none does."""
    expr = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        expr = F.when(broken, F.lit(name)).otherwise(expr)
    return expr


def order_rules() -> list[tuple[str, Column]]:
    return [
        ("null_order_id", _blank("order_id")),
        ("bad_order_timestamp", parse_event_time("order_timestamp").isNull()),
        ("null_device_model", F.col("device_model").isNull() | F.col("device_model").rlike(r"^\s*$")),
    ]


def tag_orders(orders: DataFrame) -> DataFrame:
    """Raw orders plus `reason`, the first broken rule (NULL for clean rows)."""
    return orders.withColumn("reason", _first_broken(order_rules()))


def tag_activations(activations: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw attempts plus `reason`. Order existence comes from a left join with
    the distinct order ids (an aggregate on order_id first, so the join sees
    each id once)."""
    known = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True)
    )
    joined = activations.join(known, "order_id", "left")
    rules = [
        ("null_order_id", F.col("order_id").isNull()),
        ("orphan_order", F.col("_known").isNull()),
        ("bad_status", ~F.coalesce(F.col("status").isin(SUCCESS, FAILED), F.lit(False))),
        ("bad_activation_timestamp", parse_event_time("activation_timestamp").isNull()),
    ]
    cols = [c for c in activations.columns]
    return joined.select(*cols, _first_broken(rules).alias("reason"))


def _split_and_store(spark: SparkSession, tagged: DataFrame, raw_cols: list[str], name: str) -> DataFrame:
    warehouse = f"{work_root(spark)}/warehouse"
    clean = tagged.where(F.col("reason").isNull()).select(*raw_cols)
    quarantine = tagged.where(F.col("reason").isNotNull())
    overwrite_table(clean, f"{name}_clean", QUALITY_DATABASE, warehouse)
    overwrite_table(quarantine, f"{name}_quarantine", QUALITY_DATABASE, warehouse)
    return read_table(spark, f"{QUALITY_DATABASE}.{name}_quarantine")


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store clean and quarantined orders; return the quarantined rows."""
    orders = read_raw(spark, root, "esim_orders")
    return _split_and_store(spark, tag_orders(orders), orders.columns, "orders")


def validate_activations(spark: SparkSession, root: str) -> DataFrame:
    """Store clean and quarantined attempts; return the quarantined rows."""
    acts = read_raw(spark, root, "esim_activations")
    tagged = tag_activations(acts, read_raw(spark, root, "esim_orders"))
    return _split_and_store(spark, tagged, acts.columns, "activations")


def dedup_orders_of(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates()


def dedup_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store one row per distinct raw order row and return the stored table."""
    out = dedup_orders_of(read_raw(spark, root, "esim_orders"))
    overwrite_table(out, "orders_dedup", QUALITY_DATABASE, f"{work_root(spark)}/warehouse")
    return read_table(spark, f"{QUALITY_DATABASE}.orders_dedup")


def dedup_usage_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Store one row per distinct raw usage session and return the stored table."""
    out = read_raw(spark, root, "esim_usage").dropDuplicates()
    overwrite_table(out, "usage_dedup", QUALITY_DATABASE, f"{work_root(spark)}/warehouse")
    return read_table(spark, f"{QUALITY_DATABASE}.usage_dedup")


RAW_TABLES = ["esim_orders", "esim_activations", "esim_usage"]


def duplicate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows and surplus copies."""
    parts = []
    for name in RAW_TABLES:
        df = read_raw(spark, root, name)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and column: rows, NULLs and exact distinct non-NULL values.

    One aggregate per table computes every column's measures in a single
    scan; the wide row is then turned into one row per column.
    """
    parts = []
    for name in RAW_TABLES:
        df = read_raw(spark, root, name)
        measures = [F.count(F.lit(1)).alias("total_rows")]
        for i, c in enumerate(df.columns):
            measures.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            measures.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
        wide = df.agg(*measures)
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("null_count"),
                    F.col(f"d{i}").alias("distinct_count"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            wide.select("total_rows", F.explode(entries).alias("e")).select(
                F.lit(name).alias("table_name"),
                "e.column_name",
                "total_rows",
                "e.null_count",
                "e.distinct_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements of the quality jobs (views esim_orders, esim_activations, esim_usage).
VALIDATE_ORDERS_SQL = f"""
SELECT *, CASE
    WHEN order_id IS NULL OR trim(order_id) = '' THEN 'null_order_id'
    WHEN ({event_time_sql('order_timestamp')}) IS NULL THEN 'bad_order_timestamp'
    WHEN device_model IS NULL OR regexp_full_match(device_model, '\\s*') THEN 'null_device_model'
  END AS reason
FROM esim_orders
WHERE reason IS NOT NULL
"""

VALIDATE_ACTIVATIONS_SQL = f"""
SELECT *, CASE
    WHEN order_id IS NULL THEN 'null_order_id'
    WHEN NOT EXISTS (SELECT 1 FROM esim_orders o WHERE o.order_id = a.order_id) THEN 'orphan_order'
    WHEN status IS NULL OR status NOT IN ('SUCCESS', 'FAILED') THEN 'bad_status'
    WHEN ({event_time_sql('activation_timestamp')}) IS NULL THEN 'bad_activation_timestamp'
  END AS reason
FROM esim_activations a
WHERE reason IS NOT NULL
"""

DEDUP_ORDERS_SQL = "SELECT DISTINCT * FROM esim_orders"

DEDUP_USAGE_SESSIONS_SQL = "SELECT DISTINCT * FROM esim_usage"

DUPLICATE_ROW_AUDIT_SQL = """
SELECT 'esim_orders' AS table_name, (SELECT COUNT(*) FROM esim_orders) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM esim_orders)) AS distinct_rows,
       (SELECT COUNT(*) FROM esim_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM esim_orders)) AS extra_copies
UNION ALL
SELECT 'esim_activations', (SELECT COUNT(*) FROM esim_activations),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM esim_activations)),
       (SELECT COUNT(*) FROM esim_activations) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM esim_activations))
UNION ALL
SELECT 'esim_usage', (SELECT COUNT(*) FROM esim_usage),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM esim_usage)),
       (SELECT COUNT(*) FROM esim_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM esim_usage))
"""


def _profile_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS total_rows, "
        f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, COUNT(DISTINCT \"{c}\") AS distinct_count "
        f"FROM {table}"
        for c in columns
    )


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _profile_sql("esim_orders", ["order_id", "customer_id", "device_model", "country", "order_timestamp"]),
        _profile_sql(
            "esim_activations",
            ["order_id", "iccid", "smdp_address", "status", "failure_reason",
             "provisioning_duration_sec", "activation_timestamp"],
        ),
        _profile_sql(
            "esim_usage", ["customer_id", "session_id", "bytes_consumed", "session_duration_min", "timestamp"]
        ),
    ]
)
