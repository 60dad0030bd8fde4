"""Packing tokenised documents into training sequences of a fixed length (best-two-fit).

Documents are tokenised once, where they lie; only the lengths of their pieces
move. Pieces are dealt at random into groups of a bounded size, and each group
is packed on its own: with that many pieces a group wastes no more room than
one global packing would, but for its last sequence.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from simsight.llm.texts import read_table
from simsight.settings import ensure_checkpoint_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces that one task packs together.
GROUP_PIECES = 100_000
# Words whose ids are remembered between batches; beyond that the memory starts anew.
REMEMBERED_WORDS = 1_000_000
# Words of letters that are tokenised as one text.
JOINED_WORDS = 200
# What the last token of each word ends in.
WORD_END = "</w>"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_two_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each document and its place there.

    A bin is filled greedily: always the longest document that still fits. If
    room is left, the bin's shortest document gives way to two unpacked ones
    that together fill its room and the gap more tightly, if there are such.
    """
    waiting = defaultdict(list)
    for i, length in enumerate(lengths):
        waiting[length].append(i)
    present = sum(1 << length for length in waiting)  # bit n: a document of length n waits

    def longest(limit: int) -> int:
        return (present & ((2 << limit) - 1)).bit_length() - 1

    def closest_pair(room: int, beyond: int) -> tuple[int, int] | None:
        best, found = beyond, None
        a = longest(room - 1)
        while a > 0 and 2 * a > best:
            b = longest(min(a, room - a))
            if b == a and len(waiting[a]) < 2:
                b = longest(a - 1)
            if b > 0 and a + b > best:
                best, found = a + b, (a, b)
                if best == room:
                    break
            a = longest(a - 1)
        return found

    bins, places = [0] * len(lengths), [0] * len(lengths)
    number = 0
    while present:
        chosen, gap = [], capacity
        while gap and (length := longest(gap)) > 0:
            chosen.append((length, waiting[length].pop()))
            gap -= length
            if not waiting[length]:
                present ^= 1 << length
        if gap:
            shortest, i = chosen[-1]
            if pair := closest_pair(gap + shortest, shortest):
                chosen.pop()
                for length in pair:
                    chosen.append((length, waiting[length].pop()))
                    if not waiting[length]:
                        present ^= 1 << length
                waiting[shortest].append(i)
                present |= 1 << shortest
        place = 0
        for length, i in chosen:
            bins[i], places[i] = number, place
            place += length
        number += 1
    return bins, places


CASE_BY_CONTEXT = {"\u03a3", "\u0130"}


def _stem_and_mark(word: str) -> tuple[str, str]:
    """A word of letters in lower case, and the full stop or comma after it; other words stay whole.

    The tokenizer separates these marks from letters and ignores case. A capital
    sigma is left alone, as its lower case depends on where it stands, and so is
    a capital I with a dot, whose lower case ends in a mark that joins the next one.
    """
    stem, mark = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
    return (stem.lower(), mark) if stem.isalpha() and not CASE_BY_CONTEXT & set(stem) else (word, "")


class WordTokenizer:
    """Ids of whole texts from the ids of their words, which the tokenizer never joins."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.seen: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of new words.

        Words of letters go through the tokenizer many at a time, which is cheaper; their last tokens tell where
        each ends. Where these aren't as many as the words, each word is tokenised on its own, as all others are.
        """
        letters, alone = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        parts = [letters[at : at + JOINED_WORDS] for at in range(0, len(letters), JOINED_WORDS)]
        for part, ids in zip(parts, self._encode([" ".join(part) for part in parts])):
            ends = (4 * (np.flatnonzero(self.is_last[ids]) + 1)).tolist()
            if len(ends) == len(part):
                packed = ids.tobytes()
                self.seen.update((w, packed[start:end]) for w, start, end in zip(part, [0, *ends], ends))
            else:
                alone += part
        self.seen.update((w, ids.tobytes()) for w, ids in zip(alone, self._encode(alone)))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        words = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        new = [w for w in set().union(*words) if w not in self.seen]
        parts = [_stem_and_mark(w) for w in new]
        unseen = [p for p in {p for pair in parts for p in pair} if p not in self.seen]
        self._learn(unseen)
        self.seen.update((w, self.seen[stem] + self.seen[mark]) for w, (stem, mark) in zip(new, parts))
        return [b"".join(map(self.seen.__getitem__, of_text)) for of_text in words]


@lru_cache(1)
def tokenizer_of(path: str) -> WordTokenizer:
    """A Python worker keeps the tokenizer, with the words it has learnt, between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, remembered: int = REMEMBERED_WORDS
) -> DataFrame:
    """The pieces of each document: its ids and `end_id`, cut after every `capacity` ids.

    A worker that has learnt more than `remembered` words forgets them at the end of its task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = tokenizer_of(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenize(part.column("text").to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        of_piece = ids[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(of_piece) // 4, zlib.crc32(of_piece)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])
        if len(tokenize.seen) > remembered:
            tokenize.seen.clear()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def pack(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, remembered: int = REMEMBERED_WORDS
) -> DataFrame:
    """Packs all documents into sequences of at most `capacity` tokens.

    Takes doc_id and text; returns one row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id and offset. A null or empty text is one
    piece that holds only the end id. Repeated rows are packed as often as they
    come. An empty table gives no rows. Other columns are left out. A job that does other work
    with the same workers can have them remember fewer words between tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id, remembered).checkpoint()
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        bins, places = best_two_fit(table.column("length").to_pylist(), capacity)
        numbers = pa.array((key[0].as_py() << 32) + np.array(bins, np.int64))
        return table.drop_columns("part").append_column("sequence_id", numbers).append_column("offset", pa.array(places, pa.int64()))

    # The row number is fixed, as the pieces are stored; neighbours go to different groups.
    return (
        pieces.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        .groupBy("part")
        .applyInArrow(run, f"{PIECES}, sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its training sequence and place there."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, root, "documents", "doc_id", "text"), f"{folder}/word_bpe_49k.json")
