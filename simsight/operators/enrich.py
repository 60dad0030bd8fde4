"""Attach activation attempts to their orders.

Every order row, repeats included, pairs with every attempt of the same
non-NULL order_id; an order with no attempt keeps one row with NULL attempt
columns, and attempts without an order are dropped. This is a plain left
equi-join on order_id: Catalyst adds `IsNotNull(order_id)` on the attempt
side, prunes the columns each KPI needs and picks the strategy (a sort-merge
join at scale, since both sides grow together; AQE may switch a small side to
a broadcast at run time and splits keys that are skewed on the orders side;
keys skewed on the attempts side are split by `enrich_split_hot_keys`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.functions import event_time_sql
from simsight.sources.raw import load_activations, load_orders, parse_activations, parse_orders


def enrich(orders: DataFrame, activations: DataFrame) -> DataFrame:
    """Join parsed orders (order_ts) with parsed attempts (activation_ts)."""
    return orders.join(activations, "order_id", "left")


def enrich_split_hot_keys(orders: DataFrame, activations: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """`enrich`, with order_ids that carry very many attempt rows split across tasks.

    AQE splits a skewed key on the orders side of a left join, but not on the
    attempts side. Keys with more than `rows_per_task` attempt rows are found
    with an aggregate (map-side combined). There are at most
    N / rows_per_task of them, which bounds the broadcast of that key list.
    Those keys are joined separately: each attempt row gets a salt in
    [0, s) from a hash of its content and scan position (deterministic for
    the same input), with s = ceil(rows / rows_per_task) for its key, and each
    order row of the key is repeated once per salt. Every hot key has
    attempts, so the inner join there keeps left-join semantics. All other
    keys take the ordinary join.
    """
    counts = activations.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    hot = counts.where(F.col("n") > rows_per_task).select(
        "order_id", F.ceil(F.col("n") / F.lit(rows_per_task)).cast("int").alias("salts")
    )
    hot_b = F.broadcast(hot)
    cold = enrich(orders.join(hot_b, "order_id", "left_anti"), activations.join(hot_b, "order_id", "left_anti"))
    position = F.monotonically_increasing_id()
    salted_attempts = (
        activations.join(hot_b, "order_id")
        .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in activations.columns], position), F.col("salts")))
        .drop("salts")
    )
    salted_orders = (
        orders.join(hot_b, "order_id")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts").cast("long") - 1)))
        .drop("salts")
    )
    hot_part = salted_orders.join(salted_attempts, ["order_id", "_salt"]).drop("_salt")
    return cold.unionByName(hot_part.select(*cold.columns))


def enrich_raw(orders: DataFrame, activations: DataFrame) -> DataFrame:
    """Parse both raw time columns, then join."""
    return enrich(parse_orders(orders), parse_activations(activations))


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """The enriched order-attempt table over the raw feeds under `root`, with
    order_ids that carry very many attempts split across tasks."""
    return enrich_split_hot_keys(load_orders(spark, root), load_activations(spark, root))


# DuckDB text of the same enrichment, used by the tests as an independent
# statement of the result (views esim_orders and esim_activations).
ENRICHED_SQL = f"""
SELECT o.order_id, o.customer_id, o.device_model, o.country,
       {event_time_sql('o.order_timestamp')} AS order_ts,
       a.iccid, a.smdp_address, a.status, a.failure_reason, a.provisioning_duration_sec,
       {event_time_sql('a.activation_timestamp')} AS activation_ts
FROM esim_orders o LEFT JOIN esim_activations a ON o.order_id = a.order_id
"""
