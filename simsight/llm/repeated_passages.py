"""Removal of passages that repeat an earlier document (substring de-duplication by recompression).

Every document is rewritten in rounds. A round replaces runs of one symbol, and
then pairs of neighbours, by new symbols. The name of a new symbol is a hash of
what it replaces, so all documents name equal content equally without talking
to each other, and the inside of a repeated passage gets the same symbols
wherever it stands. Each window of words is represented by the highest-level
symbol that the window alone determines. Only windows whose symbol also occurs
in another document are then compared word by word, through their fingerprint.

Fingerprints have 64 bits: even among 10^13 windows, fewer than one in a
million would be mistaken for a repeat.
"""

from __future__ import annotations

import re
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from simsight.llm import blocks
from simsight.llm.texts import U64, combine, fingerprints, read_table, scramble, sliding, with_text, words

WINDOW_WORDS = 13
ROUNDS = 6
# Words that go through the rounds together, or one document.
ROUND_WORDS = 250_000
LAST_ID = np.iinfo(np.int64).max  # a null doc_id comes after all others

_WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


class Symbols(NamedTuple):
    """One round's symbols in text order. The word positions [start, end) are what a
    symbol stands for; [low, high) are the words that alone make it appear. A wall
    stands between documents and joins with nothing."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wall: np.ndarray


def compress_runs(s: Symbols, prints: np.ndarray) -> Symbols:
    """Each maximal run of an equal symbol becomes one symbol."""
    starts = np.append(True, (s.name[1:] != s.name[:-1]) | s.wall[1:] | s.wall[:-1])
    head = np.flatnonzero(starts)
    tail = np.append(head[1:], len(s.name)) - 1
    name = s.name[head]
    long = tail > head
    name[long] = combine(name[long], (tail - head + 1)[long].astype(U64))
    start, end, low, high = s.start[head], s.end[tail], s.low[head], s.high[tail]
    # The run ends where its neighbour differs: the next word shows it, or else the neighbour's whole symbol.
    inner = slice(1, -1)
    before, after = start[inner] - 1, end[inner]
    low[inner] = np.minimum(low[inner], np.where(prints[before] != prints[end[inner] - 1], before, s.low[head[inner] - 1]))
    high[inner] = np.maximum(high[inner], np.where(prints[after] != prints[start[inner]], after + 1, s.high[tail[inner] + 1]))
    return Symbols(name, start, end, low, high, s.wall[head])


def compress_pairs(s: Symbols, number: int) -> Symbols:
    """Symbols fall into left and right ones by their name; each left-right pair becomes one symbol."""
    is_right = scramble(s.name + U64(number)) >> U64(63) == 1
    left, right = ~is_right & ~s.wall, is_right & ~s.wall
    joins = np.append(left[:-1] & right[1:], False)
    head = np.flatnonzero(~np.append(False, joins[:-1]))
    pair = joins[head]
    tail = head + pair
    name = s.name[head]
    name[pair] = combine(name[pair], s.name[tail[pair]])
    # A symbol stays single because of the neighbour that it could have joined.
    low = np.where(right[head], s.low[np.maximum(head - 1, 0)], s.low[head])
    high = np.where(~pair & left[head], s.high[np.minimum(tail + 1, len(s.name) - 1)], s.high[tail])
    return Symbols(name, s.start[head], s.end[tail], low, high, s.wall[head])


def rounds(prints: np.ndarray, wall: np.ndarray) -> list[Symbols]:
    """The words and the symbols after each round; the first and last position are walls."""
    at = np.arange(len(prints))
    levels = [Symbols(prints, at, at + 1, at, at + 1, wall)]
    for number in range(1, ROUNDS + 1):
        levels.append(compress_pairs(compress_runs(levels[-1], prints), number))
    return levels


def representatives(levels: list[Symbols], window_starts: np.ndarray, size: int) -> np.ndarray:
    """For each window, the name of the first highest-level symbol that its words determine."""
    names = np.zeros(len(window_starts), U64)
    open_ = np.arange(len(window_starts))
    for s in reversed(levels):
        starts = window_starts[open_]
        first = np.minimum(np.searchsorted(s.low, starts), len(s.low) - 1)
        inside = (s.low[first] >= starts) & (s.high[first] <= starts + size)
        names[open_[inside]] = s.name[first[inside]]
        open_ = open_[~inside]
    return names


class Windows(NamedTuple):
    """A block's documents as fingerprints of their words, and all windows of them.

    The words themselves aren't kept, as they take many times the memory of the texts.
    """

    lengths: np.ndarray  # words of each document
    prints: np.ndarray
    wall: np.ndarray
    starts: np.ndarray
    ids: np.ndarray  # doc_id of each window


def windows_of(table: pa.Table, size: int) -> Windows:
    of_texts = [fingerprints(words(text.as_py())) for text in table.column("text")]
    lengths = np.fromiter(map(len, of_texts), np.int64, len(of_texts))
    wall = np.zeros(lengths.sum() + len(of_texts) + 1, bool)
    firsts = np.cumsum(lengths + 1) - lengths
    wall[firsts - 1] = wall[-1] = True
    prints = np.zeros(len(wall), U64)
    for first, of_text in zip(firsts, of_texts):
        prints[first : first + len(of_text)] = of_text
    counts = np.maximum(lengths - size + 1, 0)
    starts = np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    ids = table.column("doc_id").fill_null(LAST_ID).to_numpy()
    return Windows(lengths, prints, wall, starts, np.repeat(ids, counts))


def _keys(w: Windows, size: int) -> np.ndarray:
    """Each window's fingerprint."""
    return sliding(w.prints, size)[w.starts] if len(w.starts) else np.empty(0, U64)


def _symbols(w: Windows, size: int) -> np.ndarray:
    """Each window's symbol; a few documents at a time, as the rounds of all would need much memory."""
    walls, names, at = np.flatnonzero(w.wall), [np.empty(0, U64)], 0
    while at < len(walls) - 1:
        upto = max(at + 1, int(np.searchsorted(walls, walls[at] + ROUND_WORDS, "right")) - 1)
        low, high = walls[at], walls[upto]
        starts = w.starts[slice(*np.searchsorted(w.starts, [low, high]))]
        names.append(representatives(rounds(w.prints[low : high + 1], w.wall[low : high + 1]), starts - low, size))
        at = upto
    return np.concatenate(names)


def _ask_symbols(table: pa.Table, size: int) -> blocks.Keyed:
    """Each window's symbol, with 2 if several documents of the block have it, else 1."""
    w = windows_of(table, size)
    names = _symbols(w, size)
    keys, least = blocks.distinct(names, w.ids, np.minimum)
    return keys, 1 + (blocks.distinct(names, w.ids, np.maximum)[1] != least).astype(np.int64)


def _ask_windows(table: pa.Table, shared: blocks.Keyed, size: int) -> blocks.Keyed:
    """The windows whose symbol several documents share, with the least doc_id here."""
    w = windows_of(table, size)
    check = blocks.lookup(shared, _symbols(w, size), 0) > 1
    return blocks.distinct(_keys(w, size)[check], w.ids[check], np.minimum)


def _covered(table: pa.Table, earlier: blocks.Keyed, size: int) -> tuple[Windows, list[np.ndarray]]:
    """For each document, which of its words a repeated window covers."""
    w = windows_of(table, size)
    keys = _keys(w, size)
    first = blocks.lookup(blocks.distinct(keys, w.ids, np.minimum), keys, LAST_ID)
    first = np.minimum(first, blocks.lookup(earlier, keys, LAST_ID))
    repeated = w.starts[first < w.ids]
    change = np.bincount(repeated, minlength=len(w.wall)) - np.bincount(repeated + size, minlength=len(w.wall))[: len(w.wall)]
    return w, np.split((np.cumsum(change) > 0)[1:], np.flatnonzero(w.wall)[1:])[:-1]


def _rest(text: str | None, covered: np.ndarray, keep_spacing: bool) -> bytes | None:
    """What stays of one text."""
    if text is None or keep_spacing and not covered.any():
        return text if text is None else text.encode()
    if not keep_spacing:
        return b" ".join(compress(words(text), ~covered))
    raw = text.encode()
    margin = raw[: len(raw) - len(raw.lstrip())]
    return margin + b"".join(compress(_WORD_AND_SPACE.findall(raw), ~covered))


def without_repeats(docs: DataFrame, size: int = WINDOW_WORDS, keep_spacing: bool = True, *also: str) -> DataFrame:
    """Each document without the words that a window shared with an earlier document covers.

    Takes doc_id and text. A window is `size` consecutive words of one document;
    it repeats when the same words also stand in a document with a smaller
    doc_id. Returns one row per input row: doc_id, n_words, n_removed,
    kept_text and the columns named in `also`. kept_text is the text without the removed words and the white space
    after them or, without `keep_spacing`, the words that stay joined by single
    spaces. A null text has no words and stays null. Rows with one doc_id never
    count as earlier than each other, so repeated rows get equal results. Null
    doc_ids come after all others. An empty table gives an empty one.
    """
    dealt, count = blocks.in_blocks(docs, "doc_id", "text", *also)
    symbols = blocks.reply(
        blocks.ask(dealt, lambda table: _ask_symbols(table, size), count), np.add, lambda sent, result: result > 1
    )
    windows = blocks.ask_again(dealt, symbols, lambda table, told: _ask_windows(table, told, size), count)
    earlier = blocks.reply(windows, np.minimum, lambda sent, result: result < sent)

    def remove(table: pa.Table, told: blocks.Keyed) -> pa.Table:
        w, covered = _covered(table, told, size)
        rest = (_rest(text.as_py(), gone, keep_spacing) for text, gone in zip(table.column("text"), covered))
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_words": pa.array(w.lengths, pa.int64()),
                "n_removed": pa.array([int(c.sum()) for c in covered], pa.int64()),
                "kept_text": pa.array(rest, pa.string()),
                **{name: table.column(name) for name in also},
            }
        )

    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string")
    return blocks.finish(dealt, earlier, remove, StructType(schema.fields + [docs.schema[name] for name in also]))


def shortened(docs: DataFrame) -> DataFrame:
    """The rows with all their columns, `text` without what repeats an earlier document."""
    row = F.struct("*").withField("text", F.lit(None).cast("string"))  # the text goes along once, as a column
    rest = without_repeats(docs.select("doc_id", "text", row.alias("row")), WINDOW_WORDS, True, "row")
    return with_text(rest, F.col("kept_text"), "row")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    rest = without_repeats(read_table(spark, root, "documents", "doc_id", "text"), keep_spacing=False)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))
