"""Near-duplicate documents by SuperMinHash signatures, banding, verification and grouping.

A document's set are its distinct word shingles. Documents with equal sets form
a class and are handled as one. Signatures put similar classes into a common
band with near certainty; every link is then confirmed on the full sets.

Groups of copies can be large, so a band doesn't pair all its members: each is
first compared with the member that has most company in all its bands, as the
original of many copies has. Further links inside a group would change nothing.
So only bands whose members are then still in different groups compare their
members across these groups, in blocks: signatures first, and the full sets of
those that could be similar enough. A block knows which groups its links have
joined, and passes on one link for each. So however many members are nearly
similar enough, no more rows come out than groups went in.

Texts travel only once, and only those of documents that share a band.
Intermediate tables are stored, so that Spark knows their sizes and brings a
small one to the large one instead of shuffling both.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.operators.components import components
from simsight.llm.texts import U64, combine, fingerprints, read_table, scramble, sliding, stored, words

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
# Two sets with similarity 0.75 share none of 40 bands of 5 ranks once in 50,000 times.
BANDS, BAND_RANKS = 40, 5
SIGNATURE = BANDS * BAND_RANKS
CHUNK = 4096
SIGNED_AT_ONCE = 250
# Signatures of sets with similarity 0.75 agree in fewer places than this less than once in 50,000 times.
LEAST_AGREEMENT = 0.62
# Members of one band that are compared with as many others at once.
BLOCK_MEMBERS = 1_000
# How many pairs are confirmed at once.
CELL_PAIRS = 2_000


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    prints = fingerprints(words(text, lower=True))
    return np.unique(sliding(prints, min(len(prints), SHINGLE_WORDS)) if len(prints) else prints)


def super_min_hash(elements: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """The signatures of sets: SIGNATURE numbers each, equal in two sets with the chance of their similarity.

    The sets stand one after another in `elements`, with their `lengths`; without
    these it is one set. Returns a row for each set.

    Each element deals the ranks 0, 1, 2, ... to the places of a permutation of
    its own, plus a random fraction; a place keeps the least it gets. Ranks are
    dealt in step, and once every place of a set has less than the next rank, no
    element of it can change anything and it is done.
    """
    owners = np.repeat(np.arange(1 if lengths is None else len(lengths)), len(elements) if lengths is None else lengths)
    signed = np.full((1 if lengths is None else len(lengths), SIGNATURE), np.inf)
    for at in range(0, len(elements), CHUNK):
        part, owner = elements[at : at + CHUNK], owners[at : at + CHUNK]
        least, owner = signed[owner[0] : owner[-1] + 1], owner - owner[0]
        rows = np.arange(len(part))
        order = None
        for rank in range(SIGNATURE):
            rows = rows[(least.max(axis=1) >= rank)[owner[rows]]]
            if not len(rows):
                break
            drawn = combine(part[rows], U64(rank))
            chosen = rank + ((drawn >> U64(40)) % U64(SIGNATURE - rank)).astype(np.int64)
            if order is None:  # the permutations
                order = np.empty((len(part), SIGNATURE), np.int16)
                order[:] = np.arange(SIGNATURE)
            place = order[rows, chosen].astype(np.int64)
            order[rows, chosen] = order[rows, rank]
            np.minimum.at(least, (owner[rows], place), rank + (drawn & U64(0xFFFFFFFF)).astype(np.float64) / 2**32)
    return signed


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    ranks = signed.view(U64).reshape(-1, BANDS, BAND_RANKS)
    keys = np.arange(BANDS, dtype=U64)
    for i in range(BAND_RANKS):
        keys = combine(keys, ranks[:, :, i])
    return keys


def marks_of(signed: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """What pairs are compared by: a byte for each rank, and the last four bytes of each band's key."""
    return np.hstack([(scramble(signed.view(U64)) >> U64(56)).astype(np.uint8), bands.astype(np.uint32).view(np.uint8)])


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash (equal for equal sets), bands and marks of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SIGNED_AT_ONCE):
                part = batch.slice(at, SIGNED_AT_ONCE)
                found = [shingles(text.as_py()) for text in part.column("text")]
                lengths = np.array([len(s) for s in found])
                by_length = np.argsort(lengths, kind="stable")  # sets of like length are done after about as many ranks
                found, lengths = [found[i] for i in by_length], lengths[by_length]
                signed = super_min_hash(np.concatenate(found), lengths)
                bands = band_keys(signed)
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(by_length)),
                    "n_shingles": pa.array(lengths, pa.int64()),
                    "set_hash": pa.array([int(scramble(s).sum().view(np.int64)) if len(s) else None for s in found], pa.int64()),
                    "bands": pa.array([b if n else None for b, n in zip(bands.view(np.int64), lengths)], pa.list_(pa.int64())),
                    "marks": pa.array([m.tobytes() if n else None for m, n in zip(marks_of(signed, bands), lengths)], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_shingles long, set_hash long, bands array<long>, marks binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and its shingles, packed as 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                packed = pa.array([shingles(t.as_py()).tobytes() for t in part.column("text")], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= LEAST_PERCENT * (len(x) + len(y) - common)


def _linked(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The pairs whose full sets are similar enough; a repeated doc_id has several sets."""
    sets_of = defaultdict(list)
    for doc_id, packed in zip(sets.column("doc_id").to_pylist(), sets.column("shingles")):
        sets_of[doc_id].append(np.frombuffer(packed.as_buffer(), U64))
    ids = zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist())
    keep = [any(_similar(x, y) for x in sets_of[a] for y in sets_of[b]) for a, b in ids]
    return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids that are linked.

    Pairs are dealt to cells by the hashes of both documents, and each cell gets
    the set of a document once, however many of its pairs need it. A cell that a
    document with very many partners overfills is split.
    """
    side = math.isqrt(pairs.count() // CELL_PAIRS) + 1
    row, column = (F.pmod(F.xxhash64(end), F.lit(side)) for end in ("a", "b"))
    placed = pairs.withColumn("cell", row * side + column)
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / CELL_PAIRS).alias("parts"))
    placed = placed.join(parts, "cell").select("a", "b", "cell", F.pmod(F.xxhash64("a", "b"), "parts").alias("part"))
    needed = placed.select(F.col("cell").alias("to_cell"), F.col("part").alias("to_part"), F.explode(F.array("a", "b")).alias("doc_id"))
    needed = stored(needed.distinct())
    sets = shingle_sets(texts.join(needed.select("doc_id").distinct(), "doc_id", "left_semi")).join(needed, "doc_id")
    return placed.groupBy("cell", "part").cogroup(sets.groupBy("to_cell", "to_part")).applyInArrow(_linked, "a long, b long")


class SetTable:
    """The sets of several documents, for comparing one document with many at once; a repeated doc_id has several sets."""

    def __init__(self, doc_ids: list[int], packed: list[bytes]):
        sets = [(doc_id, np.frombuffer(of_doc, U64)) for doc_id, of_doc in set(zip(doc_ids, packed)) if of_doc]
        distinct, places = np.unique(np.concatenate([s for _, s in sets] or [np.empty(0, U64)]), return_inverse=True)
        self.sets_of = defaultdict(list)
        for (doc_id, _), of_doc in zip(sets, np.split(places, np.cumsum([len(s) for _, s in sets])[:-1])):
            self.sets_of[doc_id].append(of_doc)
        self.held = np.zeros(len(distinct), np.uint8)

    def similar(self, one: int, others: list[int]) -> np.ndarray:
        """Which of the other documents are linked with the one."""
        owners, sets = zip(*((i, s) for i, other in enumerate(others) for s in self.sets_of[other]))
        sizes, owners = np.array([len(s) for s in sets]), np.array(owners)
        starts, places = np.cumsum(sizes) - sizes, np.concatenate(sets)
        linked = np.zeros(len(others), bool)
        for mine in self.sets_of[one]:
            self.held[mine] = 1
            common = np.add.reduceat(self.held[places], starts, dtype=np.int64)
            self.held[mine] = 0
            linked[owners[100 * common >= LEAST_PERCENT * (len(mine) + sizes - common)]] = True
        return linked


class BandMembers:
    """Members of whole blocks, whose pairs are compared by their marks.

    band, one and two name a block, and its rows have `chunk` one or two. A pair
    that shares several bands is compared in the first of them alone.
    """

    def __init__(self, members: pa.Table):
        self.rows = members.sort_by([("band", "ascending"), ("one", "ascending"), ("two", "ascending")])
        self.groups = np.unique(self.rows.column("component").to_numpy(), return_inverse=True)[1]

    def likely_partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """A row and those that could be similar enough to it, of other groups as they are at that time."""
        band, one, two, chunk = (self.rows.column(c).to_numpy() for c in ("band", "one", "two", "chunk"))
        packed = np.frombuffer(b"".join(self.rows.column("marks").to_pylist()), np.uint8).reshape(-1, SIGNATURE + 4 * BANDS)
        marks, bands = packed[:, :SIGNATURE], np.ascontiguousarray(packed[:, SIGNATURE:]).view(np.uint32)
        new = np.flatnonzero((band[1:] != band[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1
        for rows in np.split(np.arange(len(band)), new) if len(band) else []:
            low = rows[0]
            first, second = rows[chunk[rows] == one[low]], rows[chunk[rows] == two[low]]
            for x in first:
                others = second[self.groups[second] != self.groups[x]]
                if one[low] == two[low]:
                    others = others[others > x]
                alike = others[(marks[others] == marks[x]).sum(axis=1) >= LEAST_AGREEMENT * SIGNATURE]
                first_shared = np.argmax(bands[alike] == bands[x], axis=1)
                alike = alike[bands[x][first_shared] == band[x].astype(np.uint32)]
                if len(alike):
                    yield x, alike


def _with_likely_partners(members: pa.Table) -> pa.Table:
    """The members whose full sets must be compared with another's."""
    found = BandMembers(members)
    needed = np.zeros(members.num_rows, bool)
    for x, alike in found.likely_partners():
        needed[x] = needed[alike] = True
    return found.rows.filter(pa.array(needed))


def _joining_links(members: pa.Table, sets: pa.Table) -> pa.Table:
    """Links that join the groups of band members; none between members that are already in one group."""
    found = BandMembers(members)
    ids, groups = found.rows.column("doc_id").to_pylist(), found.groups
    table = SetTable(sets.column("doc_id").to_pylist(), sets.column("shingles").to_pylist())
    links = []
    for x, alike in found.likely_partners():
        for y in alike[table.similar(ids[x], [ids[y] for y in alike])]:
            if groups[y] != groups[x]:
                links.append(sorted((ids[x], ids[y])))
                groups[groups == groups[y]] = groups[x]
    return pa.table({end: pa.array([link[i] for link in links], pa.int64()) for i, end in enumerate("ab")})


def links_across_groups(members: DataFrame, marks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that join all components between which documents that share a band are similar enough.

    Takes band, doc_id and component, and the marks and texts of each doc_id. Large bands are cut into chunks,
    and each pair of chunks is a block; small blocks share a task. It gets the sets of those documents alone whose
    marks are like another's, each once.
    """
    size = F.count("*")
    bands = members.groupBy("band").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(size / BLOCK_MEMBERS).alias("chunks"), size.alias("size")
    )
    bands = bands.where("x < y")
    rows = bands.agg(F.sum(F.col("size") * F.col("chunks"))).first()[0] or 0
    tasks = -(-rows // (4 * BLOCK_MEMBERS)) or 1
    mixed = members.join(bands.select("band", "chunks"), "band").join(marks, "doc_id")
    mixed = mixed.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    )
    blocks = mixed.withColumns({"one": F.least("chunk", "other"), "two": F.greatest("chunk", "other")})
    blocks = blocks.withColumn("task", F.pmod(F.xxhash64("band", "one", "two"), F.lit(tasks)))
    blocks = blocks.select("task", "band", "one", "two", "chunk", "doc_id", "component", "marks")
    likely = stored(blocks.groupBy("task").applyInArrow(_with_likely_partners, blocks.schema))
    needed = stored(likely.select(F.col("task").alias("to_task"), "doc_id").distinct())
    sets = shingle_sets(texts.join(needed.select("doc_id").distinct(), "doc_id", "left_semi")).join(needed, "doc_id")
    return likely.groupBy("task").cogroup(sets.groupBy("to_task")).applyInArrow(_joining_links, "a long, b long")


def group(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept.

    Takes doc_id and text. component_id is the smallest doc_id that links lead
    to. Documents without words, and null texts, are linked with nothing. One row
    comes back for each input row. Rows that repeat a doc_id count as one
    document, linked with all that any of them is similar to. A null doc_id is
    linked with nothing. An empty table gives an empty one.
    """
    signed = stored(signatures(docs))
    usable = signed.where("set_hash IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "set_hash")
    classes = usable.groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    copies = stored(usable.join(classes, "set_hash").where("doc_id <> first").distinct())
    same = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    firsts = signed.where("set_hash IS NOT NULL AND doc_id IS NOT NULL").join(copies, ["doc_id", "set_hash"], "left_anti")
    members = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"))
    members = stored(members.join(shared, "band"))
    some = stored(members.select("doc_id").distinct())
    texts = stored(docs.select("doc_id", "text").join(some, "doc_id", "left_semi"))
    marks = stored(firsts.select("doc_id", "marks").join(some, "doc_id", "left_semi"))

    company = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    known = members.join(company, "doc_id")
    centres = known.groupBy("band").agg(F.max(F.struct("company", F.negate("doc_id").alias("id"))).alias("most"))
    stars = members.join(centres, "band").select("doc_id", F.negate("most.id").alias("centre")).where("doc_id <> centre")
    stars = stored(stars.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct())
    links = stored(same.unionAll(confirmed(stars, texts)))
    found = stored(components(links))

    placed = members.select("doc_id", "band").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    more = stored(links_across_groups(placed.withColumn("component", F.coalesce("component", "doc_id")), marks, texts))
    if not more.isEmpty():
        found = stored(components(links.unionAll(more)))

    result = signed.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows, with all their columns, of one document per group; of equal rows one stays."""
    copies = group(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).distinct()


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest doc_id of each group is kept."""
    return group(read_table(spark, root, "documents", "doc_id", "text"))
