"""Corpus-wide questions about hashed keys, asked by bounded blocks of documents.

Documents are dealt into blocks of about BLOCK_CHARS characters. A block hashes
its words, word pairs or passages and sends each distinct key once, with a
value, to the segment that owns the key. A segment sees a key once per block at
most, however often it occurs, so no key becomes a hot group. It replies to the
blocks that asked, and the block finishes its documents with the replies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_CHARS = 8_000_000
LEAST_BLOCKS = 64

# keys: sorted distinct 64-bit keys; values: one 64-bit number for each key.
MESSAGE = "segment int, block int, keys binary, vals binary"
MESSAGE_TYPE = pa.schema([("segment", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("vals", pa.binary())])

Keyed = tuple[np.ndarray, np.ndarray]


def in_blocks(docs: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """The given columns, doc_id and text among them, with their block; and the number of blocks.

    Blocks grow in number with the corpus, not in size. Only whole repeated rows
    are bound to share a block.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(LEAST_BLOCKS, -(-chars // BLOCK_CHARS))
    kept = docs.select(*columns)
    return kept.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")), count


def messages(block: int, keyed: Keyed, segments: int) -> pa.Table:
    """Rows that carry sorted distinct keys to their segments: equal ranges of the key space."""
    keys, values = keyed
    owner = (keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(segments + 1, dtype=np.uint64))
    rows = [(s, block, keys[a:b].tobytes(), values[a:b].tobytes()) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.Table.from_pylist([dict(zip(MESSAGE_TYPE.names, row)) for row in rows], MESSAGE_TYPE)


def unpack(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Block, keys and values of each message."""
    columns = (table.column(name).to_pylist() for name in ("block", "keys", "vals"))
    for block, keys, values in zip(*columns):
        yield block, np.frombuffer(keys, np.uint64), np.frombuffer(values, np.int64)


def received(table: pa.Table) -> Keyed:
    """All keys that came back to one block, sorted, with their values."""
    parts = list(unpack(table))
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys, values = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


def lookup(replies: Keyed, keys: np.ndarray, otherwise: int) -> np.ndarray:
    """The value of each key in `replies`, or `otherwise`."""
    known, values = replies
    if not len(known):
        return np.full(len(keys), otherwise, np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], otherwise)


def distinct(keys: np.ndarray, values: np.ndarray, reduce: np.ufunc) -> Keyed:
    """Sorted distinct keys, the values of equal keys reduced to one."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], reduce.reduceat(values, first)


def ask(blocks: DataFrame, question: Callable[[pa.Table], Keyed], segments: int) -> DataFrame:
    """Sends what `question` makes of each block's documents to the segments."""

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        return messages(key[0].as_py(), question(table), segments)

    return blocks.groupBy("block").applyInArrow(run, MESSAGE)


def ask_again(blocks: DataFrame, replies: DataFrame, question: Callable[[pa.Table, Keyed], Keyed], segments: int) -> DataFrame:
    """Like `ask`, for a question that depends on the replies to an earlier one."""

    def run(documents: pa.Table, told: Keyed) -> pa.Table:
        return messages(documents.column("block")[0].as_py(), question(documents, told), segments)

    return finish(blocks, replies, run, MESSAGE)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most about BLOCK_CHARS bytes of text, or one document."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + BLOCK_CHARS, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def survey(docs: DataFrame, count: Callable[[pa.RecordBatch], Keyed], segments: int) -> DataFrame:
    """Sends what `count` makes of the documents to the segments, for questions that need no reply to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield from messages(-1, count(part), segments).to_batches()

    return docs.mapInArrow(run, MESSAGE)


def summarise(asked: DataFrame, reduce: np.ufunc, work: Callable[[int, Keyed], pa.Table], schema: str) -> DataFrame:
    """What `work` makes of each segment's number, distinct keys and their values, reduced over all messages."""

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sent = list(unpack(table))
        return work(key[0].as_py(), distinct(np.concatenate([k for _, k, _ in sent]), np.concatenate([v for _, _, v in sent]), reduce))

    return asked.groupBy("segment").applyInArrow(run, schema)


def reply(asked: DataFrame, reduce: np.ufunc, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Reduces each key's values over all blocks and tells the blocks the result.

    `wanted` takes the values that a block sent and the results for the same
    keys, and says which of these the block needs to hear.
    """

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sent = list(unpack(table))
        whole = distinct(np.concatenate([k for _, k, _ in sent]), np.concatenate([v for _, _, v in sent]), reduce)
        rows = []
        for block, keys, values in sent:
            result = whole[1][np.searchsorted(whole[0], keys)]
            told = wanted(values, result)
            if told.any():
                rows.append({"segment": key[0].as_py(), "block": block, "keys": keys[told].tobytes(), "vals": result[told].tobytes()})
        return pa.Table.from_pylist(rows, MESSAGE_TYPE)

    return asked.groupBy("segment").applyInArrow(run, MESSAGE)


def consult(asked: DataFrame, held: DataFrame, look_up: Callable[[np.ndarray, pa.Table], np.ndarray]) -> DataFrame:
    """Tells the blocks what a table that is held by segment says about the keys they sent.

    `look_up` takes keys and the rows of `held` for their segment, and gives a
    value for each key; blocks don't hear of negative ones.
    """

    def run(messages: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        for (block, keys, _), segment in zip(unpack(messages), messages.column("segment").to_pylist()):
            values = look_up(keys, rows)
            told = values >= 0
            if told.any():
                out.append({"segment": segment, "block": block, "keys": keys[told].tobytes(), "vals": values[told].tobytes()})
        return pa.Table.from_pylist(out, MESSAGE_TYPE)

    return asked.groupBy("segment").cogroup(held.groupBy("segment")).applyInArrow(run, MESSAGE)


def finish(blocks: DataFrame, replies: DataFrame, work: Callable[[pa.Table, Keyed], pa.Table], schema: str | StructType) -> DataFrame:
    """Brings the replies to their blocks' documents and returns what `work` makes of both."""

    def run(documents: pa.Table, told: pa.Table) -> pa.Table:
        return work(documents, received(told))

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(run, schema)
