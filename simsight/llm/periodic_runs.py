"""Periodic runs of words: stretches that repeat themselves with a fixed distance.

The words of many documents form one sequence, in which the words of different
documents always differ. Its suffixes are sorted by prefix doubling, and a
wavelet tree over the sorted positions finds the next occurrence of any block
of words after a given place. A run of period q repeats the blocks that start
at whole multiples of their length, a power of two, at distance q. So each
block asks for its occurrences in a few neighbouring windows. Three or more in
one window are equally far apart, so two of them and their number give all.
Every distance found is a candidate period; it is extended as far as the words
allow, and the stretches that are long enough are the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simsight.llm import blocks
from simsight.llm.texts import U64, combine, fingerprints, words

LEAST_LENGTH = 12

FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Blocks(NamedTuple):
    """The blocks of one length that occur again: where each starts, and its range among the sorted suffixes."""

    size: int
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Suffixes:
    """The positions of a sequence sorted by what follows them, as far as that occurs again.

    `names[k]` gives equal numbers to the positions at which the same 2**k items
    start. The last item must be unlike all others.
    """

    def __init__(self, items: np.ndarray):
        order = np.argsort(items, kind="stable")
        same = items[order[1:]] == items[order[:-1]]
        again = np.append(False, same) | np.append(same, False)
        self.order = order[again]
        heads = ~np.append(False, same)[again]
        live = np.arange(len(self.order))
        name = np.arange(len(items)) + len(live)  # what occurs once has a name of its own
        name[self.order] = np.maximum.accumulate(np.where(heads, live, 0))
        self.names, self.blocks = [name.astype(np.int32)], []
        while len(live):
            self.blocks.append(self._aligned(live))
            live = self._double(live)

    def _double(self, live: np.ndarray) -> np.ndarray:
        """Sorts by twice as many items; returns the places, among the sorted, of what still occurs again."""
        at, name, size = self.order[live], self.names[-1], 1 << len(self.names) - 1
        key = name[at].astype(np.int64) << 32 | name[at + size]
        order = np.argsort(key, kind="stable")
        self.order[live], key = at[order], key[order]
        new = np.append(True, key[1:] != key[:-1])
        name = name.copy()
        name[self.order[live]] = live[np.maximum.accumulate(np.where(new, np.arange(len(live)), 0))]
        self.names.append(name)
        return live[~(new & np.append(new[1:], True))]

    def _aligned(self, live: np.ndarray) -> Blocks:
        size = 1 << len(self.names) - 1
        name = self.names[-1][self.order[live]]
        chosen = self.order[live] % size == 0
        low = name[chosen]
        return Blocks(size, self.order[live][chosen], low, live[np.searchsorted(name, low, "right") - 1] + 1)

    def common_ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many items from i on equal those from j on, for different i and j."""
        total = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.names))):
            total += (self.names[k][i + total] == self.names[k][j + total]).astype(np.int64) << k
        return total

    def common_behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many items before i equal those before j, for i < j."""
        total = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.names))):
            start = i - total - (1 << k)
            same = self.names[k][np.maximum(start, 0)] == self.names[k][np.maximum(start + j - i, 0)]
            total += (same & (start >= 0)).astype(np.int64) << k
        return total


class WaveletTree:
    """Numbers in a fixed order, for questions about the values in any range of places."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~ones, dtype=np.int32))))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers in the places [low, high) are less than `value`."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = value >> bit & 1 == 1
            from_, to = zeros[low], zeros[high]
            count += np.where(one, to - from_, 0)
            low, high = np.where(one, zeros[-1] + low - from_, from_), np.where(one, zeros[-1] + high - to, to)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The number in the places [low, high) that has n smaller ones there."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            from_, to = zeros[low], zeros[high]
            one = n >= to - from_
            value |= one.astype(np.int64) << bit
            n = np.where(one, n - (to - from_), n)
            low, high = np.where(one, zeros[-1] + low - from_, from_), np.where(one, zeros[-1] + high - to, to)
        return value


def windows(size: int, least: int) -> list[tuple[int, int]]:
    """The distances, as ranges of at most size + 1, at which blocks of `size` look for the runs that are theirs.

    A run of period q has max(q, least - q) places whose item comes again q
    later. Among any 2 * size - 1 places lies a whole block.
    """

    def sure(q: int) -> int:
        return (max(q, least - q) + 1) // 2

    mine = [q for q in range(1, max(4 * size, least) + 1) if 1 << sure(q).bit_length() - 1 == size]
    ranges = []
    for q in mine:
        if ranges and q == ranges[-1][1] + 1 and q - ranges[-1][0] <= size:
            ranges[-1] = (ranges[-1][0], q)
        else:
            ranges.append((q, q))
    return ranges


def candidates(suffixes: Suffixes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which a block comes again, at least one for each run."""
    tree, places, distances = WaveletTree(suffixes.order), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    last = len(suffixes.names[0]) - 1
    for size, at, low, high in suffixes.blocks:
        for nearest, furthest in windows(size, least):
            first = tree.below(low, high, np.minimum(at + nearest, last))
            number = tree.below(low, high, np.minimum(at + furthest + 1, last)) - first
            some = number > 0
            b, lo, hi, first, number = at[some], low[some], high[some], first[some], number[some]
            near = tree.nth(lo, hi, first) - b
            step = tree.nth(lo, hi, first + np.minimum(number - 1, 1)) - b - near
            many = np.flatnonzero(number > 2)
            # Where everything up to the occurrences has the period `step`, that alone is new.
            inside = many[suffixes.common_ahead(b[many], b[many] + step[many]) >= near[many]]
            number[inside] = near[inside] == step[inside]
            nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            places.append(np.repeat(b, number))
            distances.append(np.repeat(near, number) + nth * np.repeat(step, number))
    return np.concatenate(places), np.concatenate(distances)


def runs_of(items: np.ndarray, least: int = LEAST_LENGTH) -> np.ndarray:
    """All runs of a sequence as rows (start, length, period), sorted.

    A run is a stretch with smallest period q and a length of at least `least` and
    2 * q that can't be extended. The first and the last item must be unlike all others.
    """
    suffixes = Suffixes(items)
    at, period = candidates(suffixes, least)
    start = at - suffixes.common_behind(at, at + period)
    length = at + period + suffixes.common_ahead(at, at + period) - start
    found = np.stack([start, length, period], axis=1)[length >= np.maximum(least, 2 * period)]
    found = found[np.lexsort(found.T[::-1])]
    # The same stretch also has the multiples of its smallest period.
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _sequence(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers, equal only within a document, with a wall around each document; and where its words start."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    firsts = np.cumsum(lengths + 1) - lengths
    items = np.zeros(lengths.sum() + len(texts) + 1, U64)
    is_word = np.ones(len(items), bool)
    is_word[firsts - 1] = is_word[-1] = False
    owner = np.repeat(np.arange(len(texts), dtype=U64), lengths)
    items[is_word] = combine(fingerprints([w for of_text in texts for w in of_text]), owner)
    walls = np.flatnonzero(~is_word).astype(U64)
    items[~is_word] = combine(walls, np.full(len(walls), len(texts), U64))
    return items, firsts


def _search(part: pa.RecordBatch, least: int) -> pa.RecordBatch:
    texts = [words(text) for text in part.column("text").to_pylist()]
    items, firsts = _sequence(texts)
    found = runs_of(items, least)
    bounds = np.searchsorted(found[:, 0], np.append(firsts, len(items)))
    start, length, period = found.T
    change = np.bincount(start + period, minlength=len(items) + 1) - np.bincount(start + length, minlength=len(items) + 1)
    again = np.cumsum(change) > 0
    rest = [b" ".join(compress(w, ~again[f : f + len(w)]) if b > a else w) for w, f, a, b in zip(texts, firsts, bounds, bounds[1:])]
    local = start - np.repeat(firsts, np.diff(bounds))
    structs = pa.StructArray.from_arrays([pa.array(c) for c in (local, length, period)], fields=list(_RUN))
    columns = [
        part.column("doc_id"),
        pa.array(map(len, texts), pa.int64()),
        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), structs),
        pa.array(rest, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """The periodic runs of each whole text, and the text without their repetitions.

    Takes doc_id and text; other columns are left out, so their names don't
    matter. A run is a stretch of words that repeats itself at the distance
    `period`, the smallest there is, at least twice and over at least `least`
    words, and can't be extended. `runs` has the start (the first word is 0),
    length and period of each, by start and then period. `collapsed` has the
    words, joined by single spaces, that lie in no run after its first period. A
    null or empty text has no words, no runs and an empty rest. One row comes
    back for each input row, repeated ones included; an empty table gives an
    empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks.slices(batch):
                yield _search(part, least)

    return docs.select("doc_id", "text").mapInArrow(run, FOUND)


def run_summary(found: DataFrame) -> DataFrame:
    """One row per text of `find_runs`: its longest run, and digests of all runs and of what is left.

    Of equally long runs the first counts, and of those the one with the smallest
    period. Without a run, start, length, period and exponent_milli (length by
    period, in thousandths) are null.
    """
    longest = F.expr("array_max(transform(runs, r -> named_struct('length', r.length, 'start', -r.start, 'period', -r.period)))")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.negative("longest.start").alias("start"),
        "longest.length",
        F.negative("longest.period").alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
