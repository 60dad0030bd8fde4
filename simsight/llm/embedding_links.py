"""Near-duplicate embeddings, found by counting collisions of one-dimensional projections.

Vectors are projected on random directions. On each, a vector's window is a
short stretch centred on its own projection. Close vectors meet in nearly every
window and others in few, so only pairs that meet often enough are compared in
full. The needed count follows from the recall that is asked for.

One more direction with a wide window deals the vectors of a label into cells;
large cells are split into chunks, and each pair of chunks is one small task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.operators.components import components, union_find
from simsight.llm.texts import read_table
from simsight.settings import ensure_checkpoint_dir

LEAST_COSINE = 0.98
PROJECTIONS = 16
RECALL = 0.9999
CHUNK_VECTORS = 2_000
SEED = 7


def farthest(least_cosine: float) -> float:
    """The largest distance of two unit vectors with that cosine."""
    return sqrt(2 - 2 * least_cosine)


def needed_collisions(deviations: float, projections: int, recall: float) -> int:
    """How many windows a pair at the largest distance shares with the asked probability.

    On each direction the pair's distance is normal, and the window is
    `deviations` of its standard deviations wide to either side.
    """
    meet = erf(deviations / sqrt(2))
    at_least = 0.0
    for count in range(projections, 0, -1):
        at_least += comb(projections, count) * meet**count * (1 - meet) ** (projections - count)
        if at_least >= recall:
            return count
    return 0


def project(units: np.ndarray) -> np.ndarray:
    """Projections on 1 + PROJECTIONS fixed random directions."""
    return units @ np.random.default_rng(SEED).standard_normal((units.shape[1], 1 + PROJECTIONS))


def collisions(queries: np.ndarray, others: np.ndarray, width: float) -> np.ndarray:
    """For each query and each other vector, on how many directions the other lies in the query's window."""
    counts = np.zeros((len(queries), len(others)), np.uint8)
    for query, other in zip(queries.T, others.T):
        order = np.argsort(other)
        rank = np.empty(len(other), np.int32)
        rank[order] = np.arange(len(other), dtype=np.int32)
        low = np.searchsorted(other[order], query - width).astype(np.int32)
        high = np.searchsorted(other[order], query + width, "right").astype(np.int32)
        counts += (rank >= low[:, None]) & (rank < high[:, None])
    return counts


def similar_pairs(queries: np.ndarray, others: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs found that have at least that cosine; rows are vectors in double precision."""
    norms = [np.linalg.norm(v, axis=1) for v in (queries, others)]
    along = [project(v / n[:, None])[:, 1:] for v, n in zip((queries, others), norms)]
    needed = needed_collisions(2.0, PROJECTIONS, RECALL)
    a, b = np.nonzero(collisions(*along, 2 * farthest(least_cosine)) >= needed)
    keep = np.zeros(len(a), bool)
    for at in range(0, len(a), 50_000):
        i, j = a[at : at + 50_000], b[at : at + 50_000]
        keep[at : at + 50_000] = np.einsum("ij,ij->i", queries[i], others[j]) / (norms[0][i] * norms[1][j]) >= least_cosine
    return a[keep], b[keep]


def _cells(classes: DataFrame, width: float) -> DataFrame:
    """Adds the cell of each vector: its place on the first direction, in steps of `width`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for vector in batch.column("embedding"):
                v = np.array(vector.as_py(), np.float64)[None]
                cells.append(int(project(v / np.linalg.norm(v))[0, 0] // width))
            yield batch.append_column("cell", pa.array(cells, pa.int64()))

    return classes.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in classes.dtypes) + ", cell long")


def _tasks(placed: DataFrame) -> DataFrame:
    """Deals vectors to tasks: each pair of chunks of one cell, and of a cell and the one before it."""
    place = ["label", "size", "cell"]
    chunks = placed.groupBy(place).agg(F.ceil(F.count("*") / CHUNK_VECTORS).alias("chunks"))
    before = chunks.select("label", "size", (F.col("cell") + 1).alias("cell"), F.col("chunks").alias("chunks_before"))
    after = chunks.select("label", "size", (F.col("cell") - 1).alias("cell"), F.col("chunks").alias("chunks_after"))
    sized = placed.join(chunks, place).join(before, place, "left").join(after, place, "left")
    sized = sized.withColumn("chunk", F.pmod(F.xxhash64("first"), "chunks"))

    def roles(cell: Column, is_query: bool, is_before: bool, count: Column) -> Column:
        """One task for each chunk on the other side."""
        other = F.sequence(F.lit(0).cast("long"), F.coalesce(count, F.lit(0)).cast("long") - 1)
        task = lambda n: F.struct(
            cell.alias("cell"), F.lit(is_before).alias("is_before"), F.lit(is_query).alias("is_query"),
            *(F.col("chunk").alias("one"), n.alias("two")) if is_query else (n.alias("one"), F.col("chunk").alias("two")),
        )
        return F.when(count > 0, F.transform(other, task)).otherwise(F.array().cast(_TASKS))

    cell = F.col("cell")
    dealt = F.concat(
        roles(cell, True, False, F.col("chunks")),
        roles(cell, False, False, F.col("chunks")),
        roles(cell, True, True, F.col("chunks_before")),
        roles(cell + 1, False, True, F.col("chunks_after")),
    )
    return sized.select("label", "size", "first", "weight", "embedding", F.explode(dealt).alias("task")).select("*", "task.*").drop("task")


_TASKS = "array<struct<cell: long, is_before: boolean, is_query: boolean, one: long, two: long>>"


def links_of(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links between embeddings of one label: vec_id, n_links, component_id, kept.

    Takes vec_id, embedding and label. Vectors are linked when their labels are
    equal and not null, their lengths are equal and their cosine is at least
    `least_cosine`. A vector that is null, empty or zero, or that holds a null or
    non-finite component, is linked with nothing, and so is a null vec_id. One
    row comes back for each input row. Equal vectors are handled as one class, so
    repeated rows count as links of each other. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    classes = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight"))
    classes = classes.withColumn("size", F.size("embedding")).checkpoint()

    def run(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids, weights = table.column("first").to_numpy(), table.column("weight").to_numpy()
        matrix = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        one, two = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        a, b = similar_pairs(matrix[one], matrix[two], least_cosine)
        a, b = one[a], two[b]
        if not table.column("is_before")[0].as_py():  # one cell meets itself: each pair comes twice, and each vector meets itself
            fresh = ids[a] < ids[b]
            a, b = a[fresh], b[fresh]
        found = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
        roots = union_find(zip(ids[a].tolist(), ids[b].tolist()))
        linked = np.flatnonzero(found)
        return pa.table(
            {
                "first": pa.array(ids[linked]),
                "linked": pa.array(found[linked].astype(np.int64)),
                "root": pa.array([roots[i] for i in ids[linked].tolist()], pa.int64()),
            }
        )

    tasks = _tasks(_cells(classes, 4 * farthest(least_cosine)))
    found = tasks.groupBy("label", "size", "cell", "is_before", "one", "two").applyInArrow(run, "first long, linked long, root long").checkpoint()
    groups = components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("first").agg(F.sum("linked").alias("linked"))
    of_class = (
        classes.join(linked, "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("label", "embedding", "first", "weight", "linked", "component")
    )
    matched = rows.withColumn("usable", usable).alias("r").join(
        of_class.alias("c"), F.expr("r.usable AND r.label = c.label AND r.embedding = c.embedding"), "left"
    )
    component = F.coalesce("component", "first", "vec_id")
    return matched.select(
        "vec_id",
        F.coalesce(F.col("weight") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Number of links and group of every embedding; the smallest vec_id of each group is kept."""
    return links_of(read_table(spark, root, "embeddings", "vec_id", "embedding", "label"))
