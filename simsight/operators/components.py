"""Connected components of a graph given as edges, computed by Spark joins."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simsight.settings import ensure_checkpoint_dir

Node = TypeVar("Node", int, str)


def union_find(pairs: Iterator[tuple[Node, Node]]) -> dict[Node, Node]:
    """The smallest node reachable from each node."""
    parent: dict[Node, Node] = {}

    def find(x: Node) -> Node:
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each batch's edges by edges to the smallest node that they connect."""
    for batch in batches:
        found = union_find(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()))
        edges = [(x, low) for x, low in found.items() if x != low]
        yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], batch.schema.types[i]) for i in (0, 1)], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that the edges (a, b) connect it to.

    Nodes are whole numbers or texts. Those without an edge to another node are
    left out. Edges are first contracted where they lie. Then every node's neighbours are linked to the
    smallest among them, in turn the larger and the smaller ones, until nothing
    changes; that takes a number of rounds logarithmic in the longest chain.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    kind = "string" if dict(edges.dtypes)["a"] == "string" else "long"
    links = edges.select(F.col("a").cast(kind), F.col("b").cast(kind)).where("a <> b").mapInArrow(_contract, f"a {kind}, b {kind}")
    links = links.distinct().checkpoint()
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        links = smaller.select(F.col("e.a").alias("a"), F.col("e.low").alias("b")).where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
