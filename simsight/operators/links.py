"""Customers linked by eSIM profiles that were used on each other's orders, for fraud reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.operators.components import components
from simsight.sources.raw import read_raw


def linked_groups_of(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """Groups of two or more customers whom a chain of shared profiles joins.

    Every customer of a profile is linked with the profile's smallest customer_id,
    so a profile with many customers gives as many links, not all pairs.
    """
    used = orders.select("order_id", "customer_id").distinct().join(
        attempts.select("order_id", "iccid").where("iccid IS NOT NULL").distinct(), "order_id"
    )
    first = used.groupBy("iccid").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("last")).where("a < last")
    links = used.join(first, "iccid").select("a", F.col("customer_id").alias("b")).where("a <> b").distinct()
    members = components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
    return members.join(members.groupBy("group_id").agg(F.count("*").alias("customers")), "group_id").select(
        "customer_id", "group_id", "customers"
    )


def linked_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every customer who is linked to another, with their group and its size."""
    return linked_groups_of(read_raw(spark, root, "esim_orders"), read_raw(spark, root, "esim_activations"))


LINKED_CUSTOMER_GROUPS_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT o.customer_id AS c, a.iccid FROM esim_orders o JOIN esim_activations a USING (order_id)
                     WHERE a.iccid IS NOT NULL),
e AS (SELECT DISTINCT x.c AS a, y.c AS b FROM u x JOIN u y USING (iccid) WHERE x.c <> y.c),
r(c, g) AS (SELECT DISTINCT a, a FROM e UNION SELECT e.b, r.g FROM r JOIN e ON e.a = r.c),
m AS (SELECT c, MIN(g) AS g FROM r GROUP BY c)
SELECT c AS customer_id, g AS group_id, COUNT(*) OVER (PARTITION BY g) AS customers FROM m
"""
