"""Document quality: simple text rules, then a likelihood ratio of hashed n-grams.

Two multinomials over hashed words and word pairs are compared: one counted on
documents labelled as good, one on the whole raw corpus. A document's score is
the mean log-likelihood ratio of its n-grams, so its length doesn't matter.
Every document at or above one fixed threshold is kept. The threshold is the one
that best separates the labelled good and bad documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.llm.texts import U64, combine, fingerprints, read_table, scramble, sliding, words

BUCKET_BITS = 16
# Labelled documents used of each kind, those with the smallest hash of their doc_id.
LABELLED_DOCUMENTS = 20_000
ADDED = 0.5  # added to every bucket's count

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def buckets(prints: np.ndarray) -> np.ndarray:
    """The bucket of each word and of each pair of neighbours."""
    grams = np.concatenate([scramble(prints), combine(prints[:-1], prints[1:])])
    return (grams >> U64(64 - BUCKET_BITS)).astype(np.int64)


def repeated_words(prints: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words in windows of `size` words that the text has twice or more."""
    windows = sliding(prints, size)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[which] > 1)
    change = np.bincount(repeated, minlength=len(prints) + 1) - np.bincount(repeated + size, minlength=len(prints) + 1)
    return int((np.cumsum(change) > 0).sum())


def measure(text: str, of_text: list[bytes], prints: np.ndarray) -> tuple[int, ...]:
    """The values of MEASURES."""
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    return (
        len(of_text),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(prints),
    )


def labelled_sample(labels: DataFrame) -> DataFrame:
    """doc_id and `good` of at most LABELLED_DOCUMENTS good and as many bad documents.

    A doc_id that is labelled both ways counts as bad.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    kinds = [known.where(kind).orderBy(F.xxhash64("doc_id")).limit(LABELLED_DOCUMENTS) for kind in ("good", "NOT good")]
    return kinds[0].unionAll(kinds[1])


def fit_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share in good documents to its share in all; docs has text and good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, good in zip(batch.column("text"), batch.column("good").to_pylist()):
                found = buckets(fingerprints(words(text.as_py())))
                for row in (0, 1) if good else (0,):
                    np.add.at(counts[row], found, 1)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["bucket", "everywhere", "good"])

    counts = np.full((2, 1 << BUCKET_BITS), ADDED)
    sums = docs.mapInArrow(run, "bucket long, everywhere long, good long").groupBy("bucket").agg(F.sum("everywhere"), F.sum("good"))
    for bucket, everywhere, good in sums.collect():  # one row per bucket at most
        counts[:, bucket] += everywhere, good
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def measured(docs: DataFrame, ratios: np.ndarray, *also: str) -> DataFrame:
    """doc_id, MEASURES and the score of each text, with the columns named in `also`; without words the score is 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                of_text = words(text := text.as_py() or "")
                prints = fingerprints(of_text)
                score = float(shared.value[buckets(prints)].mean()) if of_text else 0.0
                rows.append((*measure(text, of_text, prints), score))
            columns = np.array(rows, np.float64).reshape(-1, len(MEASURES) + 1).T
            counts = [pa.array(c.astype(np.int64)) for c in columns[:-1]]
            kept = [batch.column(name) for name in ("doc_id", *also)]
            yield pa.RecordBatch.from_arrays([*kept, *counts, pa.array(columns[-1])], ["doc_id", *also, *MEASURES, "score"])

    types = dict(docs.dtypes)
    schema = ", ".join(f"{name} {types[name]}" for name in ("doc_id", *also)) + "".join(f", {m} long" for m in MEASURES)
    return docs.select("doc_id", "text", *also).mapInArrow(run, schema + ", score double")


def best_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The cut that puts the largest share of good scores at or above it and of bad ones below; no cut if a kind is missing."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    below_bad = np.append(0, np.cumsum(~good)) / (~good).sum()
    below_good = np.append(0, np.cumsum(good)) / good.sum()
    cut = int(np.argmax(below_bad - below_good))
    if cut == len(scores):
        return np.inf
    return float(scores[cut] if cut == 0 else (scores[cut - 1] + scores[cut]) / 2)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures, score and verdict of every document.

    Takes doc_id and text, and labels with doc_id and quality (1 good, 0 bad).
    Returns one row per input row: doc_id, MEASURES, base_failed (too few words, or
    too many in repeated passages), score, and kept. A document that fails the
    base rules isn't kept; a null or empty text has no words and so fails. If the
    labels lack good or bad documents, the base rules alone decide.
    """
    # At most 2 * LABELLED_DOCUMENTS ids are broadcast.
    known = F.broadcast(labelled_sample(labels))
    failed = f"(n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words)"
    ratios = fit_ratios(docs.select("doc_id", "text").join(known, "doc_id", "left").select("text", "good"))
    fitted = measured(docs.select("doc_id", "text").join(known, "doc_id"), ratios, "good").where(f"NOT {failed}")
    rows = fitted.select("score", "good").collect()
    threshold = best_threshold(np.array([r.score for r in rows]), np.array([r.good for r in rows], bool))
    return measured(docs, ratios).withColumns(
        {"base_failed": F.expr(failed), "kept": ~F.expr(failed) & (F.col("score") >= F.lit(threshold))}
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document in the corpus."""
    judged = judge(read_table(spark, root, "documents", "doc_id", "text"), read_table(spark, root, "labels", "doc_id", "quality"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "score")
