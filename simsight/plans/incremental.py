"""Incremental maintenance of published tables.

- merge a new batch into the date-partitioned daily KPI table, replacing only
  the dates the batch touches;
- backfill one date range of that table, leaving other partitions' files alone;
- keep one current-state row per order from its attempts (keyed upsert);
- keep a versioned device history per customer (keyed upsert).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight.functions import descending_text, event_time_sql, is_success, parse_event_time
from simsight.operators.enrich import enrich, enrich_raw
from simsight.operators.kpis import DAILY_KPIS_SQL, daily_kpis_of
from simsight.plans.keyed import BUCKET, upsert_by_bucket
from simsight.settings import ensure_checkpoint_dir, fresh_path
from simsight.sources.raw import parse_activations, parse_orders, read_raw
from simsight.sources.tables import overwrite_partitions, path_exists


def order_dates_touched(orders_all: DataFrame, new_orders: DataFrame, new_attempts: DataFrame) -> DataFrame:
    """Order dates whose KPIs a batch can change: dates of its orders and of
    the orders its attempts attach to (NULL date included)."""
    of_orders = new_orders.select(F.to_date(parse_event_time("order_timestamp")).alias("date"))
    attached = (
        new_attempts.select("order_id")
        .where(F.col("order_id").isNotNull())
        .distinct()
        .join(orders_all.select("order_id", "order_timestamp"), "order_id")
        .select(F.to_date(parse_event_time("order_timestamp")).alias("date"))
    )
    return of_orders.unionByName(attached).distinct()


def merge_daily_kpis(
    table_path: str, orders_all: DataFrame, attempts_all: DataFrame, new_orders: DataFrame, new_attempts: DataFrame
) -> None:
    """Recompute the KPI rows of the touched dates over all rows and replace
    just those date partitions (dynamic partition overwrite)."""
    touched = order_dates_touched(orders_all, new_orders, new_attempts).withColumnRenamed("date", "touched")
    # only the orders of these dates are joined; the match is null-safe, so the
    # NULL-date row is replaced like any other date
    of_date = F.to_date(parse_event_time("order_timestamp")).eqNullSafe(F.col("touched"))
    changed = daily_kpis_of(enrich_raw(orders_all.join(touched, of_date, "left_semi"), attempts_all))
    # one row per date, already grouped by date
    overwrite_partitions(changed, table_path, ["date"], rebalance=False)


def incremental_daily_kpis_merge(spark: SparkSession, root: str, split: str = "2025-07-01 00:00:00") -> DataFrame:
    """Publish daily KPIs from the rows before `split`, then merge the rest in
    by date; return the stored table."""
    path = fresh_path(spark, "tables", "daily_kpis_incremental")
    orders = read_raw(spark, root, "esim_orders")
    attempts = read_raw(spark, root, "esim_activations")
    cut = F.lit(split).cast("timestamp_ntz")
    o_early = F.coalesce(parse_event_time("order_timestamp") < cut, F.lit(False))
    a_early = F.coalesce(parse_event_time("activation_timestamp") < cut, F.lit(False))
    o1, o2 = orders.where(o_early), orders.where(~o_early)
    a1, a2 = attempts.where(a_early), attempts.where(~a_early)
    first = daily_kpis_of(enrich_raw(o1, a1))
    first.write.mode("overwrite").partitionBy("date").parquet(path)
    merge_daily_kpis(path, orders, attempts, o2, a2)
    return read_dated(spark, path)


def read_dated(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a date-partitioned daily KPI table; dates without orders are left out."""
    df = spark.read.parquet(path).where("total_orders IS NOT NULL")
    return df.select(
        F.col("date").cast("date").alias("date"),
        "total_orders",
        "successful_activations",
        "avg_provisioning_time_sec",
        "success_rate",
    )


def backfill_range(table_path: str, orders: DataFrame, attempts: DataFrame, start: str, end: str) -> None:
    """Recompute daily KPIs for dates in [start, end] and replace exactly those
    partitions; the date filter is pushed below the join on the order side.

    A stored date that has no orders any more gets a row without measures, which
    readers of the table leave out: its old row must not stay.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    o = parse_orders(orders)
    o = o.where(F.to_date("order_ts").between(lo, hi))
    fresh = daily_kpis_of(enrich(o, parse_activations(attempts))).checkpoint()
    stored = read_dated(orders.sparkSession, table_path).where(F.col("date").between(lo, hi))
    gone = stored.select("date").join(fresh, "date", "left_anti").checkpoint()
    fresh = fresh.unionByName(gone, allowMissingColumns=True)
    # one row per date, already grouped by date
    overwrite_partitions(fresh, table_path, ["date"], rebalance=False)


def backfill_daily_kpis_range(
    spark: SparkSession, root: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """Backfill one date range of the date-partitioned daily KPI table; return
    its stored rows in the range. The table is first published whole when it
    does not exist yet."""
    path = fresh_path(spark, "tables", "daily_kpis_by_date")
    orders = read_raw(spark, root, "esim_orders")
    attempts = read_raw(spark, root, "esim_activations")
    if not path_exists(spark, path):
        daily_kpis_of(enrich_raw(orders, attempts)).write.partitionBy("date").parquet(path)
    backfill_range(path, orders, attempts, start, end)
    stored = read_dated(spark, path)
    return stored.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def activation_state(attempts: DataFrame) -> DataFrame:
    """One row per order_id from distinct attempt rows: attempts, whether any
    succeeded, and the latest attempt (greatest parsed time, unparseable ones
    first; ties prefer 'SUCCESS', then the smallest iccid, NULL last)."""
    ts = parse_event_time("activation_timestamp")
    ok = is_success()
    rank = F.struct(
        ts.isNotNull().alias("timed"),
        ts.alias("ts"),
        ok.alias("ok"),
        descending_text("iccid").alias("iccid"),
        descending_text("failure_reason").alias("reason"),
    )
    latest = F.struct(F.col("status"), F.col("failure_reason"), ts.alias("ts"))
    keep = [BUCKET] if BUCKET in attempts.columns else []
    return attempts.groupBy("order_id", *keep).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(ok).alias("ever_succeeded"),
        F.max_by(latest, rank).alias("latest"),
    ).select(
        "order_id",
        "attempts",
        "ever_succeeded",
        F.col("latest.status").alias("latest_status"),
        F.col("latest.failure_reason").alias("latest_failure_reason"),
        F.col("latest.ts").alias("latest_activation_ts"),
        *keep,
    )


def apply_activation_batch(spark: SparkSession, batch: DataFrame, base_path: str, buckets: int = 64) -> DataFrame:
    """Upsert a batch of raw attempts into the per-order state table at base_path."""
    rows = batch.where(F.col("order_id").isNotNull())
    return upsert_by_bucket(
        rows, "order_id", f"{base_path}/attempts", f"{base_path}/state", activation_state, buckets
    )


def current_activation_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state per order, maintained by upsert from the raw attempts."""
    base = fresh_path(spark, "tables", "activation_state")
    return apply_activation_batch(spark, read_raw(spark, root, "esim_activations"), base)


def device_versions(events: DataFrame) -> DataFrame:
    """Versions of each customer's active device model from distinct
    (customer_id, device_model, activation_ts) events.

    Events are ordered by time, then model ascending with NULL last. A version
    starts at the first event and wherever the model differs from the
    previous event's (NULL equal to NULL). The previous event and the next
    version start are found per (customer, hour) with carries from other
    hours, so one very active customer never lands in a single task.
    """
    keep = [BUCKET] if BUCKET in events.columns else []
    ev = events.select(
        "customer_id",
        "device_model",
        "activation_ts",
        *keep,
        F.window("activation_ts", "1 hour").start.alias("hour"),
        F.struct(
            F.col("activation_ts").alias("t"),
            F.col("device_model").isNull().alias("null_model"),
            F.col("device_model").alias("m"),
        ).alias("pos"),
    )
    by_customer = Window.partitionBy("customer_id").orderBy("hour")
    last_before = (
        ev.groupBy("customer_id", "hour")
        .agg(F.max("pos").alias("hour_last"))
        .withColumn("carry_prev", F.max("hour_last").over(by_customer.rowsBetween(Window.unboundedPreceding, -1)))
        .drop("hour_last")
    )
    in_hour = Window.partitionBy("customer_id", "hour").orderBy("pos")
    marked = (
        ev.join(last_before, ["customer_id", "hour"])
        .withColumn("prev", F.coalesce(F.lag("pos").over(in_hour), F.col("carry_prev")))
        .where(F.col("prev").isNull() | ~F.col("prev.m").eqNullSafe(F.col("device_model")))
    )
    next_start = (
        marked.groupBy("customer_id", "hour")
        .agg(F.min("activation_ts").alias("hour_first"))
        .withColumn("carry_next", F.min("hour_first").over(by_customer.rowsBetween(1, Window.unboundedFollowing)))
        .drop("hour_first")
    )
    return (
        marked.join(next_start, ["customer_id", "hour"])
        .withColumn("valid_to", F.coalesce(F.lead("activation_ts").over(in_hour), F.col("carry_next")))
        .select(
            "customer_id",
            "device_model",
            F.col("activation_ts").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            *keep,
        )
    )


def success_events(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(is_success() & F.col("activation_ts").isNotNull())
        .select("customer_id", "device_model", "activation_ts")
        .distinct()
    )


def apply_history_batch(events: DataFrame, base_path: str, buckets: int = 64) -> DataFrame:
    """Add events to the stored history: touched customers' versions are
    rebuilt from all their events, which closes the current version and opens
    a new one when the model changes, and also places late events correctly."""
    return upsert_by_bucket(
        events, "customer_id", f"{base_path}/events", f"{base_path}/history", device_versions, buckets
    )


def customer_device_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each customer's active device model."""
    base = fresh_path(spark, "tables", "device_history")
    enriched = enrich_raw(read_raw(spark, root, "esim_orders"), read_raw(spark, root, "esim_activations"))
    return apply_history_batch(success_events(enriched), base)


# DuckDB statements of the maintained tables (views esim_orders, esim_activations).
INCREMENTAL_DAILY_KPIS_MERGE_SQL = DAILY_KPIS_SQL

BACKFILL_DAILY_KPIS_RANGE_SQL = f"""
SELECT * FROM ({DAILY_KPIS_SQL}) WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""

CURRENT_ACTIVATION_STATE_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM esim_activations WHERE order_id IS NOT NULL),
p AS (SELECT *, {event_time_sql('activation_timestamp')} AS ts FROM a),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC NULLS LAST,
        (status = 'SUCCESS') DESC NULLS LAST, iccid ASC NULLS LAST, failure_reason ASC NULLS LAST) AS rn,
        COUNT(*) OVER (PARTITION BY order_id) AS n,
        bool_or(coalesce(status = 'SUCCESS', false)) OVER (PARTITION BY order_id) AS ok FROM p)
SELECT order_id, n AS attempts, ok AS ever_succeeded, status AS latest_status,
       failure_reason AS latest_failure_reason, ts AS latest_activation_ts
FROM r WHERE rn = 1
"""

CUSTOMER_DEVICE_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT o.customer_id, o.device_model,
             {event_time_sql('a.activation_timestamp')} AS ts
           FROM esim_orders o JOIN esim_activations a ON o.order_id = a.order_id WHERE a.status = 'SUCCESS'),
q AS (SELECT *, LAG(device_model) OVER w AS pm, row_number() OVER w AS rn FROM e WHERE ts IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY ts, device_model ASC NULLS LAST)),
v AS (SELECT customer_id, device_model, ts FROM q WHERE rn = 1 OR pm IS DISTINCT FROM device_model)
SELECT customer_id, device_model, ts AS valid_from,
       LEAD(ts) OVER (PARTITION BY customer_id ORDER BY ts, device_model ASC NULLS LAST) AS valid_to,
       LEAD(ts) OVER (PARTITION BY customer_id ORDER BY ts, device_model ASC NULLS LAST) IS NULL AS is_current
FROM v
"""
