"""Streaming jobs: usage de-duplication, hourly usage, order-attempt pairing,
server failure alerts, the enriched sink and continuously published daily KPIs.

Each job has a `start_*` function that takes the source folder and a base
folder for its checkpoint and output and returns the running query; the
`(spark, root)` functions run the job from the start over what is in the folder
now (`availableNow`) and return the resulting table.

Sinks are exactly-once: either Spark's file sink (committed through the
checkpoint) or `foreachBatch` functions whose writes are idempotent, so a
micro-batch replayed after a failure rewrites the same partitions with the
same rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from simsight import schemas
from simsight.functions import (
    as_instant,
    as_wall_clock,
    event_time_sql,
    is_failed,
    is_success,
    parse_event_time,
    percent,
    smdp_host,
)
from simsight.operators.enrich import ENRICHED_SQL, enrich
from simsight.operators.kpis import DAILY_KPIS_SQL
from simsight.plans.keyed import BUCKET, bucket_of
from simsight.settings import ensure_checkpoint_dir, fresh_path
from simsight.sources.raw import parse_activations
from simsight.sources.tables import (
    latest_version,
    overwrite_partitions,
    path_exists,
    read_latest,
    write_version,
)


def raw_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """A raw feed as a stream: all that is named `<name>*.parquet` in the folder
    `source`, single files as well as folders of part files, read with the
    declared schema, in arrival (file) order."""
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source.rstrip('/')}/{name}*.parquet")


def ddl(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def _stream_session(spark: SparkSession) -> SparkSession:
    """A child session for a bounded run: it shares the SparkContext and
    catalog, and sets its own number of state partitions to the cluster's
    default parallelism (one per core) without touching the caller's
    settings. A restart keeps the count recorded in its checkpoint."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    return session


def _start(writer, base: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", f"{base}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True}))


# ---------------------------------------------------------------- stored sessions and windows


def _values(df: DataFrame, column: str) -> list:
    """The distinct values of a calendar column: at most one per week or month."""
    return [row[0] for row in df.select(column).distinct().collect()]


def store_new_sessions(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Append the sessions that `store` doesn't hold yet and return them.

    A repeated delivery has the same start, so only the stored weeks that the
    micro-batch has sessions in are looked at, however late they come. A replayed micro-batch ignores and
    replaces what it stored before.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["session_id"]).withColumn("week", F.to_date(F.date_trunc("week", "timestamp"))).checkpoint()
    if path_exists(spark, store):
        seen = read_sessions(spark, store).where(F.col("week").isin(_values(fresh, "week")) & (F.col("_batch") != batch_id))
        fresh = fresh.join(seen.select("week", "session_id"), ["week", "session_id"], "left_anti").checkpoint()
    overwrite_partitions(fresh.withColumn("_batch", F.lit(batch_id).cast("bigint")), store, ["week", "_batch"])
    return fresh


def read_sessions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(f"{ddl(schemas.USAGE)}, week DATE, _batch BIGINT").parquet(store)


def publish_windows(fresh: DataFrame, base: str, keys: list[str], lateness: str) -> None:
    """Bring the published one-hour windows up to date with the changed ones.

    `fresh` has the full measures of the changed windows, and in `latest` their
    last event time. A window is closed once the stream has reached events more
    than `lateness` after its end. Closed windows are added to `<base>/closed`, where a late event replaces its
    own window's row; open ones are kept apart, in `<base>/open`.
    """
    spark, opened, closed = fresh.sparkSession, f"{base}/open", f"{base}/closed"

    def replaced(old: DataFrame, new: DataFrame) -> DataFrame:
        changed = new.select(*(F.col(k).alias(f"_{k}") for k in keys))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        return old.join(changed, same, "left_anti").unionByName(new)

    known = replaced(read_latest(spark, opened), fresh) if latest_version(spark, opened) else fresh
    known = known.checkpoint()
    reached = known.agg(F.max("latest")).first()[0]
    over = F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}") < F.lit(reached)
    final = known.where(over).withColumn("month", F.trunc("window_start", "month"))
    months = _values(final, "month")
    if months:
        if path_exists(spark, closed):
            old = spark.read.parquet(closed).where(F.col("month").isin(months))
            final = replaced(old, final.select(*old.columns)).checkpoint()
        overwrite_partitions(final, closed, ["month"])
    write_version(known.where(~over), opened)


def read_windows(spark: SparkSession, base: str) -> DataFrame:
    """All published windows, closed and open."""
    opened = read_latest(spark, f"{base}/open")
    if path_exists(spark, f"{base}/closed"):
        opened = opened.unionByName(spark.read.parquet(f"{base}/closed").drop("month"))
    return opened.drop("latest")


# ---------------------------------------------------------------- usage dedup


def start_usage_dedup(spark: SparkSession, source: str, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the first delivery of each session to `<base>/out`, whenever it comes."""
    ensure_checkpoint_dir(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_new_sessions(batch, batch_id, f"{base}/out")

    return _start(raw_stream(spark, source, "esim_usage").writeStream.foreachBatch(write), base, trigger).start()


def stream_usage_dedup(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "streams", "usage_dedup")
    _run(start_usage_dedup(_stream_session(spark), root, base))
    return read_sessions(spark, f"{base}/out").select(*schemas.USAGE.fieldNames())


# ---------------------------------------------------------------- hourly usage


def start_usage_hourly(spark: SparkSession, source: str, base: str, trigger: dict | None = None,
                       lateness: str = "4 days") -> StreamingQuery:
    """Hourly sessions, active customers and bytes over distinct sessions.

    Each micro-batch stores its new sessions and counts the hours they fall in
    again, from the stored sessions of those weeks.
    """
    ensure_checkpoint_dir(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = store_new_sessions(batch, batch_id, f"{base}/sessions")
        hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("window_start")
        stored = read_sessions(batch.sparkSession, f"{base}/sessions").where(F.col("week").isin(_values(new, "week")))
        changed = stored.withColumn("window_start", hour).join(new.select(hour).distinct(), "window_start", "left_semi")
        hours = changed.groupBy("window_start").agg(
            F.count("*").alias("sessions"),
            F.count_distinct("customer_id").alias("active_customers"),
            F.coalesce(F.sum("bytes_consumed"), F.lit(0)).alias("total_bytes"),
            F.max("timestamp").alias("latest"),
        )
        publish_windows(hours, base, ["window_start"], lateness)

    return _start(raw_stream(spark, source, "esim_usage").writeStream.foreachBatch(write), base, trigger).start()


def stream_usage_hourly(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "streams", "usage_hourly")
    _run(start_usage_hourly(_stream_session(spark), root, base))
    return read_windows(spark, base)


# ---------------------------------------------------------------- order/attempt pairing


def start_order_activation_join(
    spark: SparkSession, source: str, base: str, trigger: dict | None = None,
    order_lateness: str = "11 days", attempt_lateness: str = "6 days",
) -> StreamingQuery:
    """Pair distinct orders with distinct attempts of the same order_id whose
    time lies in [order time, order time + 1 hour]. Watermarks on both sides
    and the time bound let Spark drop join state for old orders and attempts."""
    o = (
        raw_stream(spark, source, "esim_orders")
        .withColumn("order_ts", parse_event_time("order_timestamp"))
        .where(F.col("order_id").isNotNull() & F.col("order_ts").isNotNull())
        .withColumn("_ot", as_instant("order_ts"))
        .withWatermark("_ot", order_lateness)
        .dropDuplicatesWithinWatermark()
        .select(F.col("order_id").alias("o_id"), "device_model", "order_ts", "_ot")
    )
    a = (
        raw_stream(spark, source, "esim_activations")
        .withColumn("activation_ts", parse_event_time("activation_timestamp"))
        .where(F.col("order_id").isNotNull() & F.col("activation_ts").isNotNull())
        .withColumn("_at", as_instant("activation_ts"))
        .withWatermark("_at", attempt_lateness)
        .dropDuplicatesWithinWatermark()
        .select(F.col("order_id").alias("a_id"), "iccid", "status", "activation_ts", "_at")
    )
    pairs = o.join(
        a,
        F.expr("o_id = a_id AND _at >= _ot AND _at <= _ot + INTERVAL 1 HOUR"),
        "inner",
    ).select(F.col("o_id").alias("order_id"), "device_model", "order_ts", "iccid", "status", "activation_ts")
    return _start(pairs.writeStream.format("parquet").outputMode("append"), base, trigger).start(f"{base}/out")


def stream_order_activation_join(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "streams", "order_activation_join")
    _run(start_order_activation_join(_stream_session(spark), root, base))
    return spark.read.parquet(f"{base}/out")


# ---------------------------------------------------------------- failure alerts

SLOTS = "slot TIMESTAMP_NTZ, smdp_host STRING, attempts BIGINT, failures BIGINT, latest TIMESTAMP_NTZ, month DATE, _batch BIGINT"


def start_failure_alerts(spark: SparkSession, source: str, base: str, trigger: dict | None = None,
                         lateness: str = "6 days") -> StreamingQuery:
    """Attempts and failures per host in one-hour windows that start every 15 minutes.

    Each micro-batch stores what it adds to each quarter of an hour, replacing it when replayed. The
    windows that these quarters belong to are then summed again, from the
    stored quarters of their months.
    """
    ensure_checkpoint_dir(spark)
    slots = f"{base}/slots"

    def write(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("ts", parse_event_time("activation_timestamp")).where("ts IS NOT NULL")
        added = timed.groupBy(F.window("ts", "15 minutes").start.cast("timestamp_ntz").alias("slot"), smdp_host().alias("smdp_host")).agg(
            F.count("*").alias("attempts"), F.count_if(is_failed()).alias("failures"), F.max("ts").alias("latest")
        )
        added = added.withColumns({"month": F.trunc("slot", "month"), "_batch": F.lit(batch_id).cast("bigint")}).checkpoint()
        if added.isEmpty():
            return
        overwrite_partitions(added, slots, ["month", "_batch"])
        months = _values(added.select(F.explode(F.array(*(F.trunc(F.col("slot") + F.expr(f"INTERVAL {h} HOUR"), "month") for h in (-1, 0, 1)))).alias("m")), "m")
        starts = F.explode(F.expr("sequence(slot - INTERVAL 45 MINUTE, slot, INTERVAL 15 MINUTE)")).alias("window_start")
        stored = batch.sparkSession.read.schema(SLOTS).parquet(slots).where(F.col("month").isin(months))
        changed = added.select(starts, F.coalesce("smdp_host", F.lit("")).alias("host")).distinct()
        windows = stored.select(starts, "smdp_host", F.coalesce("smdp_host", F.lit("")).alias("host"), "attempts", "failures", "latest")
        windows = windows.join(changed, ["window_start", "host"], "left_semi").groupBy("window_start", "smdp_host").agg(
            F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"), F.max("latest").alias("latest")
        )
        publish_windows(windows, base, ["window_start", "smdp_host"], lateness)

    return _start(raw_stream(spark, source, "esim_activations").writeStream.foreachBatch(write), base, trigger).start()


def read_failure_alerts(spark: SparkSession, base: str, min_attempts: int = 10, threshold_pct: float = 30.0) -> DataFrame:
    """The windows with at least `min_attempts` attempts of which more than `threshold_pct` percent failed."""
    windows = read_windows(spark, base).withColumn("failure_pct", percent("failures", "attempts"))
    flagged = windows.where((F.col("attempts") >= min_attempts) & (F.col("failure_pct") > threshold_pct))
    return flagged.select("window_start", "smdp_host", "attempts", "failures", "failure_pct")


def stream_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "streams", "failure_alerts")
    _run(start_failure_alerts(_stream_session(spark), root, base))
    return read_failure_alerts(spark, base)


# ---------------------------------------------------------------- enriched sink and live daily KPIs

ORDER_COLS = schemas.ORDERS.fieldNames()
ATTEMPT_COLS = schemas.ACTIVATIONS.fieldNames()


def _order_attempt_sink(base: str, buckets: int):
    """foreachBatch body: keep raw order and attempt rows (repeats included)
    in stores partitioned by order_id bucket and micro-batch id, and rebuild
    the enriched rows of the touched buckets.

    Rows of micro-batch N are written to their own `_batch=N` partitions, so
    a replayed batch replaces exactly what it wrote before. The enriched
    table and the per-(bucket, date) KPI parts are rewritten per touched
    bucket; the daily table is the sum of the parts (one row per bucket and
    date, so small) and is replaced whole as a new table version.
    """
    orders_store, attempts_store = f"{base}/store/orders", f"{base}/store/attempts"
    enriched_path = f"{base}/enriched"

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        tagged = batch.where(F.col("order_id").isNotNull() | (F.col("_kind") == "o")).withColumn(
            BUCKET, bucket_of("order_id", buckets)
        ).withColumn("_batch", F.lit(batch_id)).checkpoint()
        orders = tagged.where(F.col("_kind") == "o").select(*ORDER_COLS, BUCKET, "_batch")
        attempts = tagged.where(F.col("_kind") == "a").select(*ATTEMPT_COLS, BUCKET, "_batch")
        overwrite_partitions(orders, orders_store, [BUCKET, "_batch"])
        overwrite_partitions(attempts, attempts_store, [BUCKET, "_batch"])
        touched = tagged.select(BUCKET).distinct()
        # either store may still be empty: their schemas are declared, not read
        stored = lambda path, raw: spark.read.schema(f"{ddl(raw)}, {BUCKET} INT, _batch BIGINT").parquet(path)
        o_all = stored(orders_store, schemas.ORDERS).join(touched, BUCKET, "left_semi")
        a_all = stored(attempts_store, schemas.ACTIVATIONS).join(touched, BUCKET, "left_semi").drop(BUCKET)
        orders_parsed = o_all.select(
            *ORDER_COLS[:-1], parse_event_time("order_timestamp").alias("order_ts"), BUCKET
        )
        enriched = enrich(orders_parsed, parse_activations(a_all.select(*ATTEMPT_COLS)))
        enriched = enriched.select(*schemas.ENRICHED.fieldNames(), BUCKET).checkpoint()
        overwrite_partitions(enriched, enriched_path, [BUCKET])
    return write


def _order_attempt_stream(spark: SparkSession, source: str) -> DataFrame:
    o = raw_stream(spark, source, "esim_orders").withColumn("_kind", F.lit("o"))
    a = raw_stream(spark, source, "esim_activations").withColumn("_kind", F.lit("a"))
    return o.unionByName(a, allowMissingColumns=True)


def start_enriched_sink(spark: SparkSession, source: str, base: str, trigger: dict | None = None,
                        buckets: int = 64) -> StreamingQuery:
    """Keep `<base>/enriched` equal to the enrichment of everything read so far."""
    ensure_checkpoint_dir(spark)
    writer = _order_attempt_stream(spark, source).writeStream.foreachBatch(
        _order_attempt_sink(base, buckets)
    )
    return _start(writer, base, trigger).start()


def stream_enriched_sink(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "streams", "enriched_sink")
    _run(start_enriched_sink(_stream_session(spark), root, base))
    return spark.read.parquet(f"{base}/enriched").drop(BUCKET)


def _daily_sink(base: str):
    """foreachBatch body for the live daily KPIs.

    Each input row is one changed per-order state (absolute values). The
    rows are upserted into a mirror partitioned by order date (orders not
    seen yet wait in a 'pending' slot), and the KPI rows of exactly the
    touched dates are recomputed from the mirror and replaced in a new
    version of the published table. Replaying a micro-batch writes the same
    values again.
    """
    mirror, published = f"{base}/order_state", f"{base}/daily_kpis"

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        rows = batch.withColumn(
            "slot",
            F.when(F.col("copies") == 0, F.lit("pending"))
            .when(F.col("date").isNull(), F.lit("none"))
            .otherwise(F.col("date").cast("string")),
        )
        slots = rows.select("slot").unionByName(spark.range(1).select(F.lit("pending").alias("slot"))).distinct()
        merged = rows
        if path_exists(spark, mirror):
            old = spark.read.parquet(mirror).join(slots, "slot", "left_semi")
            keys = rows.select(F.col("order_id").alias("_k"))
            old = old.join(keys, old["order_id"].eqNullSafe(keys["_k"]), "left_anti")
            merged = old.unionByName(rows.select(*old.columns))
        merged = merged.checkpoint()
        overwrite_partitions(merged, mirror, ["slot"])
        c = F.col("copies")
        per_copy = F.when(F.col("order_id").isNull(), F.lit(0)).otherwise(F.greatest(F.col("a_rows"), F.lit(1)))
        daily = (
            merged.where(F.col("slot") != "pending")
            .groupBy("date")
            .agg(
                F.sum(c * per_copy).alias("total_orders"),
                F.sum(c * F.col("a_ok")).alias("successful_activations"),
                F.try_divide(F.sum(c * F.col("a_dsum")), F.sum(c * F.col("a_dn"))).alias("avg_provisioning_time_sec"),
            )
            .withColumn("success_rate", percent("successful_activations", "total_orders"))
        )
        # the published table has one row per date: small, so each micro-batch
        # writes a whole new version with the touched dates replaced
        previous = latest_version(spark, published)
        if previous is not None:
            kept = spark.read.parquet(previous)
            kept = kept.join(daily.select(F.col("date").alias("_d")), kept["date"].eqNullSafe(F.col("_d")), "left_anti")
            daily = kept.unionByName(daily)
        write_version(daily, published)

    return write


def start_daily_kpis(spark: SparkSession, source: str, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Daily KPIs kept current as orders and attempts stream in, in any order.

    Spark's state store keeps one additive row per order_id: copies of the
    order row, its order date, and the attempt rows, successes and duration
    sum and count seen so far. An order row with k attempt rows stands for
    max(1, k) joined rows, so the daily sums follow from these rows without
    joining raw rows. Attempts may come long before or after their order, so
    the state has no watermark: it holds one row per order (keep it in the
    RocksDB state store provider at scale). Cost per micro-batch follows the
    orders it changes and the dates they fall on, not the stored history.
    """
    ensure_checkpoint_dir(spark)
    o = raw_stream(spark, source, "esim_orders").select(
        "order_id",
        F.lit("o").alias("_kind"),
        F.to_date(parse_event_time("order_timestamp")).alias("date"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("double").alias("provisioning_duration_sec"),
    )
    a = (
        raw_stream(spark, source, "esim_activations")
        .where(F.col("order_id").isNotNull())
        .select(
            "order_id",
            F.lit("a").alias("_kind"),
            F.lit(None).cast("date").alias("date"),
            "status",
            "provisioning_duration_sec",
        )
    )
    is_order, is_attempt = F.col("_kind") == "o", F.col("_kind") == "a"
    d = F.col("provisioning_duration_sec")
    state = o.unionByName(a).groupBy("order_id").agg(
        F.count_if(is_order).alias("copies"),
        F.max(F.when(is_order, F.col("date"))).alias("date"),
        F.count_if(is_attempt).alias("a_rows"),
        F.count_if(is_attempt & is_success()).alias("a_ok"),
        F.sum(F.when(is_attempt, d)).alias("a_dsum"),
        F.count(F.when(is_attempt, d)).alias("a_dn"),
    )
    writer = state.writeStream.outputMode("update").foreachBatch(_daily_sink(base))
    return _start(writer, base, trigger).start()


def read_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    return read_latest(spark, f"{base}/daily_kpis")


def stream_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs kept current as orders and attempts stream in."""
    base = fresh_path(spark, "streams", "daily_kpis")
    _run(start_daily_kpis(_stream_session(spark), root, base))
    return read_daily_kpis(spark, base)


# DuckDB statements of the final results (views of the raw tables).
STREAM_USAGE_DEDUP_SQL = "SELECT DISTINCT * FROM esim_usage"

STREAM_USAGE_HOURLY_SQL = """
SELECT date_trunc('hour', timestamp) AS window_start, COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT customer_id) AS active_customers,
       CAST(COALESCE(SUM(bytes_consumed), 0) AS BIGINT) AS total_bytes
FROM (SELECT DISTINCT * FROM esim_usage) GROUP BY 1
"""

STREAM_ORDER_ACTIVATION_JOIN_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, device_model, {event_time_sql('order_timestamp')} AS order_ts, *
           FROM esim_orders),
a AS (SELECT DISTINCT order_id, iccid, status, {event_time_sql('activation_timestamp')} AS activation_ts, *
      FROM esim_activations)
SELECT o.order_id, o.device_model, o.order_ts, a.iccid, a.status, a.activation_ts
FROM o JOIN a ON o.order_id = a.order_id
WHERE a.activation_ts >= o.order_ts AND a.activation_ts <= o.order_ts + INTERVAL 1 HOUR
"""

STREAM_FAILURE_ALERTS_SQL = f"""
WITH a AS (SELECT lower(trim(smdp_address)) AS smdp_host, status,
                  {event_time_sql('activation_timestamp')} AS ts FROM esim_activations),
w AS (SELECT smdp_host, status, ts,
             unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL 45 MINUTE,
                                    time_bucket(INTERVAL 15 MINUTE, ts), INTERVAL 15 MINUTE)) AS window_start
      FROM a WHERE ts IS NOT NULL),
c AS (SELECT window_start, smdp_host, COUNT(*) AS attempts,
             COUNT(*) FILTER (WHERE status = 'FAILED') AS failures
      FROM w GROUP BY 1, 2)
SELECT window_start, smdp_host, attempts, failures, failures / attempts * 100 AS failure_pct
FROM c WHERE attempts >= 10 AND failures / attempts * 100 > 30
"""

STREAM_ENRICHED_SINK_SQL = ENRICHED_SQL

STREAM_DAILY_KPIS_SQL = DAILY_KPIS_SQL


STARTERS = {
    "usage_dedup": start_usage_dedup,
    "usage_hourly": start_usage_hourly,
    "order_activation_join": start_order_activation_join,
    "failure_alerts": start_failure_alerts,
    "enriched_sink": start_enriched_sink,
    "daily_kpis": start_daily_kpis,
}

STREAM_USAGE = (
    "usage: python -m simsight.streaming.jobs <job> <source_folder> <state_folder> [--every SECONDS]\n"
    f"jobs: {', '.join(STARTERS)}"
)


def main(argv: list[str] | None = None) -> None:
    """Run one streaming job: until stopped with --every, else over the
    files present now (available-now trigger)."""
    import sys

    args = list(sys.argv[1:] if argv is None else argv)
    trigger = None
    if "--every" in args:
        i = args.index("--every")
        trigger = {"processingTime": f"{int(args[i + 1])} seconds"}
        del args[i : i + 2]
    if len(args) != 3 or args[0] not in STARTERS:
        print(STREAM_USAGE, file=sys.stderr)
        raise SystemExit(1)
    spark = SparkSession.builder.appName(f"simsight-stream-{args[0]}").getOrCreate()
    STARTERS[args[0]](spark, args[1], args[2], trigger).awaitTermination()


if __name__ == "__main__":
    main()
