"""Alignment of two tokenizers' tokens over a corpus.

Equal texts meet in one place by a shuffle and are counted; each distinct text
is then tokenised and aligned once, and everything counted from it weighs as
much as the text has copies. The aligned token pairs of each text are stored,
as they are needed twice: first to count in how many documents each pair
occurs, then to judge each text's pairs by these counts. At last the measures
of the distinct texts go back to their doc_ids.

Neither tokenizer joins anything across a single space between two other
characters, so a text is the sequence of its units, cut before such spaces. A
worker aligns a unit once for as long as it remembers it.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from simsight.llm import blocks
from simsight.llm.texts import U64, read_table
from simsight.settings import job_path

# Units that a worker remembers between batches; beyond that the memory starts anew.
REMEMBERED_UNITS = 400_000
LONGEST_REMEMBERED = 64
# Texts that are aligned, or judged, per output batch.
BATCH_TEXTS = 500
# Stored pairs that share a task.
BLOCK_PAIRS = 2_000_000

_UNITS = re.compile(r"(?<=\S) (?=\S)")

ALIGNED = "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
MEASURES = "digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


# The aligned tokens of a unit: numbers of tokens as first * 2**32 + second, its groups as text, and its links.
# A link is a token pair, as first id * 2**16 + second id, once for each occurrence.
Unit = tuple[int, str, bytes]
NOT_GIVEN_BACK: Unit = (0, "", b"")


def byte_letters() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for: printable ones themselves, others from U+0100 on in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """A byte-level tokenizer (first) and a sentencepiece model (second), with the units aligned so far."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        letters = byte_letters()
        self.first_bytes = {i: bytes(map(letters.__getitem__, entry)) for entry, i in self.first.get_vocab(False).items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if max(max(self.first_bytes), len(pieces)) >= 1 << 16:
            raise ValueError("vocabularies of more than 65,536 tokens aren't supported")
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{second}: pieces span words")
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.seen: dict[str, Unit] = {}

    def _first_ids(self, units: list[str]) -> Iterator[list[int]]:
        """The first tokenizer's ids of each unit, from all of them in one text."""
        ids = self.first.encode_batch_fast(["".join(f" {u}" for u in units)], add_special_tokens=False)[0].ids
        sizes = [1 + len(u.encode()) for u in units]
        ends = np.searchsorted(np.cumsum([len(self.first_bytes[i]) for i in ids]), np.cumsum(sizes), "left") + 1
        return (ids[a:b] for a, b in zip([0, *ends], ends))

    def _align(self, unit: str, a: list[int], b: list[int]) -> Unit:
        """The tokens cut where both tokenizers end one, if both give the unit's bytes."""
        bytes_a, bytes_b = [self.first_bytes[x] for x in a], [self.second_bytes[y] for y in b]
        if b"".join(bytes_a) != b"".join(bytes_b) or b"".join(bytes_a) != f" {unit}".encode():
            return NOT_GIVEN_BACK
        groups, links = [], []
        j = from_a = from_b = 0
        ahead = 0  # bytes by which the first tokenizer's tokens so far are longer
        for i, x in enumerate(a):
            ahead += len(bytes_a[i])
            while ahead > 0:
                ahead -= len(bytes_b[j])
                j += 1
            if ahead:
                continue
            if i == from_a and j == from_b + 1:
                y = b[from_b]
                groups.append(f"{x}|{y}")
                links.append(x << 16 | y)
            else:
                of_a, of_b = a[from_a : i + 1], b[from_b:j]
                groups.append(f"{','.join(map(str, of_a))}|{','.join(map(str, of_b))}")
                links += [x << 16 | y for x in of_a for y in of_b]
            from_a, from_b = i + 1, j
        return len(a) << 32 | len(b), ";".join(groups), array("I", links).tobytes()

    def units(self, texts: list[str]) -> Iterator[list[Unit]]:
        """The aligned units of each text; an empty text has none."""
        if len(self.seen) > REMEMBERED_UNITS:
            self.seen.clear()
        cut = [_UNITS.split(text) if text else [] for text in texts]
        new = [u for u in set().union(*cut) if u not in self.seen]
        for at in range(0, len(new), 1_000):
            some = new[at : at + 1_000]
            second = self.second.encode(some, num_threads=1)
            self.seen.update(zip(some, map(self._align, some, self._first_ids(some), second)))
        yield from (list(map(self.seen.__getitem__, of_text)) for of_text in cut)
        for unit in new:  # long units hardly come again
            if len(unit) > LONGEST_REMEMBERED:
                del self.seen[unit]

    def row(self, units: list[Unit]) -> tuple:
        """The columns of ALIGNED after `copies` for one text."""
        sizes, groups, links = zip(*units) if units else ((0,), (), ())
        if 0 in sizes:
            return 0, 0, 0, 0, "", b"", b""
        size, of_text, joined = sum(sizes), ";".join(groups), np.frombuffer(b"".join(links), "<u4")
        pairs, times = np.unique(joined, return_counts=True)
        digest = hashlib.sha256(of_text.encode()).hexdigest()
        counts = size >> 32, size & 0xFFFFFFFF, of_text.count(";") + 1, len(joined)
        return *counts, digest, pairs.tobytes(), times.astype("<u4").tobytes()


@lru_cache(1)
def aligner_of(first: str, second: str) -> Aligner:
    """A Python worker keeps the tokenizers, with the units it has aligned, between tasks."""
    return Aligner(first, second)


def align_texts(texts: DataFrame, first: str, second: str) -> DataFrame:
    """Tokenises and aligns each text once. Takes text, its digest and copies; returns ALIGNED."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(first, second)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                columns = zip(*map(aligner.row, aligner.units(part.column("text").to_pylist())))
                types = [*[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary()]
                arrays = [part.column("digest"), part.column("copies"), *map(pa.array, columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in ALIGNED.split(", ")])

    return texts.select("digest", "copies", "text").mapInArrow(run, ALIGNED)


# The upper half of a key decides which task counts it: all pairs of one first token meet.
_SPREAD = U64(0x9E3779B1)
_LOW = U64(0xFFFFFFFF)


def keys_of(pairs: np.ndarray) -> np.ndarray:
    """A distinct 64-bit key for each pair, its upper half a one-to-one mix of the first token."""
    pairs = pairs.astype(U64)
    return ((pairs >> U64(16)) + U64(1)) * _SPREAD % (_LOW + U64(1)) << U64(32) | pairs & U64(0xFFFF)


def _pairs_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all texts' pairs, one text after another, and how many each text has."""
    packed = table.column("pairs").to_pylist()
    return keys_of(np.frombuffer(b"".join(packed), "<u4")), np.array([len(p) // 4 for p in packed], np.int64)


def _occurrences(table: pa.Table) -> blocks.Keyed:
    """In how many of a block's documents each pair occurs."""
    keys, numbers = _pairs_of(table)
    return blocks.distinct(keys, np.repeat(table.column("copies").to_numpy(), numbers), np.add)


def _count(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
    """Tells the blocks in how many documents each of their pairs occurs; as a negative number if no other pair of its first token has more."""
    sent = list(blocks.unpack(table))
    keys, counts = blocks.distinct(np.concatenate([k for _, k, _ in sent]), np.concatenate([v for _, _, v in sent]), np.add)
    new = np.append(True, keys[1:] >> U64(32) != keys[:-1] >> U64(32))
    most = np.maximum.reduceat(counts, np.flatnonzero(new))[np.cumsum(new) - 1]
    told = np.where(counts == most, -counts, counts)
    rows = [(key[0].as_py(), block, k.tobytes(), told[np.searchsorted(keys, k)].tobytes()) for block, k, _ in sent]
    return pa.table(dict(zip(("segment", "block", "keys", "vals"), zip(*rows)))).cast(blocks.MESSAGE_TYPE)


def _judge(table: pa.Table, counts: blocks.Keyed) -> pa.Table:
    """The measures of each text, by the counts of its pairs."""
    keys, numbers = _pairs_of(table)
    times = np.frombuffer(b"".join(table.column("times").to_pylist()), "<u4").astype(np.int64)
    count = blocks.lookup(counts, keys, 0)
    ends = np.cumsum(numbers)
    best, total = (np.diff(np.append(0, np.cumsum(v))[np.append(0, ends)]) for v in (times * (count < 0), times * np.abs(count)))
    kept = table.select(["digest", "n_a", "n_b", "n_groups", "n_links"])
    kept = kept.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))
    return kept.append_column("groups", table.column("groups"))


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every whole text.

    Takes doc_id and text; other columns are left out, so their names don't
    matter. `first` is the file of a byte-level tokenizer, applied to a space and
    the text; `second` that of a sentencepiece model, which adds the space itself.
    Strings that look like special tokens are ordinary text. Places where tokens
    of both end cut a text into groups; every token of one tokenizer is linked with every one
    of the other in its group. A pair's count is the number of documents that
    link it, repeated texts and rows included.

    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links whose pair has the highest count of all pairs with its
    first token, ties included), count_sum (over the links) and groups, a SHA-256 digest
    of the groups as `a1,a2|b1;a3|b2`. Texts that are null or empty, or that
    either tokenizer doesn't give back byte for byte, have zeros and an empty
    digest. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts = keyed.groupBy("text").agg(F.count("*").alias("copies")).select("text", digest, "copies")
    folder = job_path(spark, "token-alignment", uuid.uuid4().hex)
    align_texts(texts, first, second).write.parquet(folder)
    stored = spark.read.parquet(folder)
    pairs = stored.agg(F.sum(F.length("pairs"))).first()[0] or 0
    count = max(blocks.LEAST_BLOCKS, -(-pairs // (4 * BLOCK_PAIRS)))
    dealt = stored.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(count)).cast("int"))
    asked = blocks.ask(dealt.select("block", "copies", "pairs"), _occurrences, count)
    replies = asked.groupBy("segment").applyInArrow(_count, blocks.MESSAGE)
    measures = blocks.finish(dealt.drop("copies"), replies, _judge, MEASURES)
    return keyed.select("doc_id", digest).join(measures, "digest").drop("digest")


def aligned_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the sentencepiece tokens of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align(read_table(spark, root, "documents", "doc_id", "text"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return aligned.withColumnRenamed("groups", "groups_sha256")
