"""A word-pair language model over the corpus, its counts held in a log-frequency Bloom filter.

A count c is stored as its level, floor(log2 c): the filter gets one entry for
each level from 0 up to that. Looking a count up means asking for level 0, 1,
... until one is missing. The filter is built in slices where the counts are,
and only the finished bits travel to the workers. When they are too many for
that, the slices stay where they are and the documents' blocks ask them.

The probability of a word mixes how often it follows the word before with how
often it comes at all. The mixture weight depends on how common the word
before is and is fitted on all training documents, each occurrence judged without its own count.
"""

from __future__ import annotations

from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.llm import blocks
from simsight.llm.texts import U64, combine, fingerprints, read_table, stored, words

# Bits per stored entry and probes per entry: about 1 in 300 absent entries seems present.
ENTRY_BITS = 12
PROBES = 8
# A larger filter isn't broadcast but asked slice by slice.
MOST_BROADCAST_BYTES = 256 << 20
WEIGHTS = np.array([0.0, 0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
LEVELS = 64
# Keys looked up at once: few enough for what is worked on to stay in the processor's cache.
LOOKED_UP = 1 << 15
END = U64(0x656E6464)  # the key of the end of a text, and of what comes before its first word
ADDED = 0.1  # added to every word's count


class Tokens(NamedTuple):
    """The tokens of some documents, one document after another, each with its end token."""

    keys: np.ndarray  # multiples of 4
    pairs: np.ndarray  # 1 more than multiples of 4: each token with the one before; a first token follows an end
    lengths: np.ndarray


def tokens_of(texts: list[str | None]) -> Tokens:
    found = [words(text, lower=True) for text in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found)) + 1
    keys = np.full(lengths.sum(), END)
    is_word = np.ones(len(keys), bool)
    is_word[np.cumsum(lengths) - 1] = False
    keys[is_word] = fingerprints([w for of_text in found for w in of_text]) & ~U64(3)
    return Tokens(keys, combine(np.roll(keys, 1), keys) & ~U64(3) | U64(1), lengths)


def level(counts: np.ndarray) -> np.ndarray:
    """floor(log2 c); 0 for counts below 2."""
    return np.frexp(np.maximum(counts, 1))[1] - 1


class CountFilter:
    """Levels of n-gram counts in a Bloom filter, made of one slice of bits per segment."""

    def __init__(self, slices: dict[int, bytes], segments: int):
        self.segments = segments
        lengths = np.array([len(slices.get(s, b"\0")) for s in range(segments)], np.int64)
        self.bits = np.frombuffer(b"".join(slices.get(s, b"\0") for s in range(segments)), np.uint8)
        self.sizes = (lengths * 8).astype(U64)
        self.starts = ((np.cumsum(lengths) - lengths) * 8).astype(U64)

    @staticmethod
    def probes(keys: np.ndarray, level: np.ndarray | int, size: np.ndarray | int):
        """The bits of an entry (key, level), relative to its slice of `size` bits."""
        at = combine(keys, np.asarray(level, U64))
        step = (at >> U64(32)) | U64(1)
        for _ in range(PROBES):
            yield at % np.asarray(size, U64)
            at = at + step * U64(0x9E3779B97F4A7C15)

    @classmethod
    def slice_of(cls, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """The slice that holds the levels of these counts."""
        entries = level(counts) + 1
        levels = np.arange(entries.sum()) - np.repeat(np.cumsum(entries) - entries, entries)
        keys = np.repeat(keys, entries)
        size = 8 * (len(keys) * ENTRY_BITS // 8 + 1)
        bits = np.zeros(size, bool)
        for at in cls.probes(keys, levels, size):
            bits[at.astype(np.int64)] = True
        return np.packbits(bits).tobytes()

    def levels(self, keys: np.ndarray, counted: np.ndarray | bool = False) -> np.ndarray:
        """The level of each key's count; -1 for keys that weren't counted.

        `counted` says which of the keys stand for an occurrence that was counted. A
        count is at least the number of these, so the filter is only asked for higher levels.
        """
        keys, at = np.unique(keys, return_inverse=True)  # sorted keys also keep the probes within one slice at a time
        least = np.bincount(at, np.broadcast_to(counted, at.shape), len(keys))
        found = np.where(least > 0, level(least), -1).astype(np.int64)
        for start in range(0, len(keys), LOOKED_UP):
            some, reached = keys[start : start + LOOKED_UP], found[start : start + LOOKED_UP]
            owner = ((some >> U64(32)) * U64(self.segments) >> U64(32)).astype(np.int64)
            open_ = np.arange(len(some))
            while len(open_):
                open_ = open_[self._has(some[open_], reached[open_] + 1, owner[open_])]
                reached[open_] += 1
                open_ = open_[reached[open_] < LEVELS - 1]
        return found[at]

    def _has(self, keys: np.ndarray, numbers: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Whether the filter has these entries. Two probes already rule out most of those that it hasn't."""
        left = np.arange(len(keys))
        for some in ((0, 2), (2, PROBES)):
            present = np.ones(len(left), bool)
            starts = self.starts[owner[left]]
            for at in islice(self.probes(keys[left], numbers[left], self.sizes[owner[left]]), *some):
                at += starts
                present &= self.bits[at >> U64(3)] >> (U64(7) - (at & U64(7))).astype(np.uint8) & 1 == 1
            left = left[present]
        found = np.zeros(len(keys), bool)
        found[left] = True
        return found


class Model(NamedTuple):
    """What the workers need to score texts."""

    filter: CountFilter | None  # None if it is too large to be broadcast
    tokens: int  # in all training texts
    distinct: int

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Each token's probability by its own count."""
        return (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))

    def following(self, tokens: Tokens, counts: np.ndarray, counted: np.ndarray, told: blocks.Keyed) -> tuple[np.ndarray, np.ndarray]:
        """Each token's share among what followed the word before, and the level of that word's count.

        `counted` says which tokens are of training texts. Without a filter, `told` has the levels of the pairs.
        """
        before = np.roll(counts, 1)
        levels = self.filter.levels(tokens.pairs, counted) if self.filter else blocks.lookup(told, tokens.pairs, -1)
        pairs = np.minimum(np.where(levels >= 0, np.exp2(levels), 0), np.minimum(before, counts))
        return pairs / np.maximum(before, 1), level(before)


def count_ngrams(train: DataFrame, segments: int) -> tuple[Model, DataFrame]:
    """Counts all tokens and token pairs of the training texts into a filter; also returns its slices: segment and bits."""

    def count(batch: pa.RecordBatch) -> blocks.Keyed:
        tokens = tokens_of(batch.column("text").to_pylist())
        keys = np.concatenate([tokens.keys, tokens.pairs])
        return np.unique(keys, return_counts=True)

    def summary(segment: int, keyed: blocks.Keyed) -> pa.Table:
        keys, counts = keyed
        single = keys & U64(1) == 0
        return pa.table(
            {
                "segment": pa.array([segment], pa.int32()),
                "tokens": pa.array([counts[single].sum()], pa.int64()),
                "distinct": pa.array([single.sum()], pa.int64()),
                "bits": pa.array([CountFilter.slice_of(keys, counts)], pa.binary()),
            }
        )

    schema = "segment int, tokens long, distinct long, bits binary"
    counted = stored(blocks.summarise(blocks.survey(train.select("text"), count, segments), np.add, summary, schema))
    tokens, distinct, size = counted.agg(F.sum("tokens"), F.sum("distinct"), F.sum(F.length("bits"))).first()
    slices = counted.select("segment", "bits")
    whole = None
    if (size or 0) <= MOST_BROADCAST_BYTES:
        whole = CountFilter({segment: bytes(bits) for segment, bits in slices.collect()}, segments)
    return Model(whole, tokens or 0, distinct or 0), slices


# Added to a token's key where its level is meant, not its count.
LEVEL_OF_TOKEN = U64(2)


def levels_told(dealt: DataFrame, slices: DataFrame, segments: int) -> DataFrame:
    """Replies that tell each block the levels of its tokens and token pairs, looked up where the filter's slices are."""

    def ask(table: pa.Table) -> blocks.Keyed:
        tokens = tokens_of(table.column("text").to_pylist())
        keys = np.unique(np.concatenate([tokens.keys | LEVEL_OF_TOKEN, tokens.pairs]))
        return keys, np.zeros(len(keys), np.int64)

    def look_up(keys: np.ndarray, rows: pa.Table) -> np.ndarray:
        return CountFilter(dict(enumerate(rows.column("bits").to_pylist())), 1).levels(keys & ~LEVEL_OF_TOKEN)

    return blocks.consult(blocks.ask(dealt, ask, segments), slices, look_up)


def by_levels(levels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """How many tokens there are for each level of the word before, of the token and of the pair, counted from -1."""
    before = np.roll(levels, 1)
    pairs = np.minimum(pairs, np.minimum(before, levels))
    return np.bincount((before * LEVELS + levels) * LEVELS + pairs + 1, minlength=LEVELS**3)


def fit_weights(shared: Broadcast[Model], train: DataFrame, told: DataFrame | None = None) -> np.ndarray:
    """The mixture weights, by the level of the word before, under which the training texts are most likely.

    Each occurrence is left out of the counts that judge it. These are known by
    their levels, so it is enough to count the tokens with equal levels. Without a
    broadcast filter, `told` has what its slices say, which is the same.
    """

    def rows(numbers: np.ndarray) -> dict[str, np.ndarray]:
        places = np.flatnonzero(numbers)
        return {"place": places, "number": numbers[places]}

    def by_filter(batches):
        numbers = np.zeros(LEVELS**3, np.int64)
        for batch in batches:
            for part in blocks.slices(batch):
                tokens = tokens_of(part.column("text").to_pylist())
                numbers += by_levels(*(shared.value.filter.levels(keys, counted=True) for keys in (tokens.keys, tokens.pairs)))
        yield pa.RecordBatch.from_pydict(rows(numbers))

    def by_replies(table: pa.Table, told: blocks.Keyed) -> pa.Table:
        tokens = tokens_of(table.column("text").to_pylist())
        return pa.table(rows(by_levels(*(blocks.lookup(told, keys, -1) for keys in (tokens.keys | LEVEL_OF_TOKEN, tokens.pairs)))))

    schema = "place long, number long"
    found = train.select("text").mapInArrow(by_filter, schema) if told is None else blocks.finish(train, told, by_replies, schema)
    numbers = np.zeros(LEVELS**3)
    for place, number in found.groupBy("place").sum("number").collect():
        numbers[place] = number
    before, token, pair = np.unravel_index(np.flatnonzero(numbers), (LEVELS, LEVELS, LEVELS))
    alone = shared.value.alone(np.exp2(token) - 1)
    share = np.where(pair > 0, np.exp2(pair - 1.0) - 1, 0) / np.maximum(np.exp2(before) - 1, 1)
    times = numbers[numbers > 0]
    sums = [np.bincount(before, times * np.log10((1 - w) * alone + w * share), LEVELS) for w in WEIGHTS]
    return WEIGHTS[np.argmax(sums, axis=0)]


def score(docs: DataFrame, is_training: Column) -> DataFrame:
    """Log10 probability of each whole text under the model of the training documents.

    Takes doc_id and text. Tokens are the words, A-Z in lower case, and one end
    token; a null text has only the end. Returns one row per input row: doc_id,
    trained (whether the row was counted), n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score (by token counts alone, exact) and score
    (by the word-pair model). Repeated rows are counted as often as they come.
    Without any training rows every token is unknown.
    """
    flagged = docs.select("doc_id", "text", F.coalesce(is_training, F.lit(True)).alias("trained"))
    dealt, segments = blocks.in_blocks(flagged, "doc_id", "text", "trained")
    model, slices = count_ngrams(flagged.where("trained"), segments)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def ask(table: pa.Table) -> blocks.Keyed:
        tokens = tokens_of(table.column("text").to_pylist())
        counted = np.repeat(table.column("trained").to_numpy(), tokens.lengths)
        return blocks.distinct(tokens.keys, counted.astype(np.int64), np.add)

    def evaluate(table: pa.Table, told: blocks.Keyed) -> pa.Table:
        model = shared.value
        tokens = tokens_of(table.column("text").to_pylist())
        counts = blocks.lookup(told, tokens.keys, 0)
        alone = model.alone(counts)
        share, before = model.following(tokens, counts, np.repeat(table.column("trained").to_numpy(), tokens.lengths), told)
        weight = weights[before]
        first = np.cumsum(tokens.lengths) - tokens.lengths
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "trained": table.column("trained"),
                "n_tokens": pa.array(tokens.lengths),
                "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), first)),
                "train_tokens": pa.array(np.full(len(first), model.tokens, np.int64)),
                "base_score": pa.array(np.add.reduceat(np.log10(alone), first)),
                "score": pa.array(np.add.reduceat(np.log10((1 - weight) * alone + weight * share), first)),
            }
        )

    replies = blocks.reply(blocks.ask(dealt, ask, segments), np.add, lambda sent, result: result > 0)
    if model.filter:
        weights = fit_weights(shared, flagged.where("trained"))
    else:  # counts, levels of tokens and levels of pairs have different keys
        replies = stored(replies.unionAll(levels_told(dealt, slices, segments)))
        weights = fit_weights(shared, dealt.where("trained"), replies)
    schema = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = stored(blocks.finish(dealt, replies, evaluate, schema))
    shared.destroy()  # or the filter would stay in memory, here and on all workers
    return scores


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by a checksum of doc_id, is held out of training."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    scored = score(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), *scored.columns[2:])
