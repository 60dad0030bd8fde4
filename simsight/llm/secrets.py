"""Secrets in texts: three patterns, and strings that look random to a character model.

Everything is a Spark column expression. Two Markov models say how likely one
character follows another, in random strings and in ordinary identifiers. A
long run of identifier characters that no pattern covers whole is a secret
when the first model explains it far better than the second.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.llm.texts import read_table, with_text

# Kind, pattern, the group whose length counts, and its least length; in the order that breaks ties.
PATTERNS = [
    (
        "assign",
        r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
RANDOM = "random"
RANDOM_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM]

# Natural log of how much likelier a string must be as a random one: secrets are rare.
LEAST_LOG_RATIO = 12.0
# Documents whose words serve as ordinary identifiers, and random strings made for the other model.
IDENTIFIER_DOCUMENTS = 500
RANDOM_STRINGS = 20_000
ADDED = 0.5  # added to the count of every pair of characters

FIRST, ALPHABET = 32, 96  # the printable ASCII characters

_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _pair(token: Column, i: Column) -> Column:
    """A number for the characters at places i and i + 1 of an ASCII string."""
    code = lambda at: F.ascii(F.substring(token, at, F.lit(1))) - FIRST
    return code(i) * ALPHABET + code(i + 1)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Strings with `is_random`: made random ones, and identifiers made of the corpus's own words.

    The random ones are digests in base64, hexadecimal and base-36 form. The
    identifiers are words of IDENTIFIER_DOCUMENTS documents, alone and joined in
    the usual ways, and repeated characters as in ruled lines.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = docs.sparkSession.range(RANDOM_STRINGS).select(
        F.explode(
            F.array(
                F.regexp_replace(F.base64(F.unhex(digest)), "=", ""),
                F.substring(digest, 1, 40),
                F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)),
            )
        ).alias("string"),
        F.lit(True).alias("is_random"),
    )
    sample = docs.where("text IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(IDENTIFIER_DOCUMENTS)
    words = F.regexp_extract_all(F.substring("text", 1, 5000), F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{1,15}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    two = F.col("two")
    pairs = sample.select(F.explode(F.arrays_zip(words.alias("a"), F.slice(words, 2, 1 << 20).alias("b"))).alias("two"))
    one, other = two["a"], F.coalesce(two["b"], F.lit(""))
    joined = [one, F.lower(one), F.concat(F.lower(one), F.initcap(other)), *(F.concat_ws(c, one, other) for c in "_-/"), F.upper(F.concat_ws("_", one, other))]
    joined += [F.repeat(F.substring(one, 1, 1), F.lit(2)), *(F.repeat(F.lit(c), F.lit(2)) for c in "_-/")]  # rulers
    return made.unionAll(pairs.select(F.explode(F.array(*joined)).alias("string"), F.lit(False).alias("is_random")))


def fit(labelled: DataFrame) -> list[float]:
    """Log ratio, for each pair of characters, of the second one's probability after the first in both kinds of strings."""
    places = F.sequence(F.lit(1), F.length("string") - 1)
    pairs = labelled.where(F.length("string") > 1).select("is_random", F.explode(F.transform(places, lambda i: _pair(F.col("string"), i))).alias("pair"))
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for is_random, pair, n in pairs.groupBy("is_random", "pair").count().collect():  # two per pair at most
        counts[is_random][pair] = n

    def log_probabilities(of_kind: Counter) -> list[float]:
        out = []
        for first in range(0, ALPHABET * ALPHABET, ALPHABET):
            row = [of_kind[first + second] + ADDED for second in range(ALPHABET)]
            out += [math.log(n / sum(row)) for n in row]
        return out

    return [a - b for a, b in zip(log_probabilities(counts[True]), log_probabilities(counts[False]))]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """How much likelier an ASCII string is as a random one than as an identifier, as a natural log."""
    table = F.split(F.lit(" ".join(f"{r:.3f}" for r in ratios)), " ").cast("array<double>")
    places = F.sequence(F.lit(1), F.length(token) - 1)
    return F.aggregate(places, F.lit(0.0), lambda total, i: total + F.get(table, _pair(token, i)))


def _matches(text: Column, pattern: str, kind: int, group: int, passes) -> Column:
    """Spans of the leftmost non-overlapping matches that pass; the text between matches gives their places."""
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(part["found"].isNotNull() & passes(part["value"]), F.array_append(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, nothing, step, lambda last: last["spans"])


def pattern_spans(text: Column) -> Column:
    """What the PATTERNS find, by start and then kind."""
    found = [
        _matches(text, pattern, kind, group, lambda value, least=least: F.length(value) >= least)
        for kind, (_, pattern, group, least) in enumerate(PATTERNS)
    ]
    return F.array_sort(F.concat(*found))


def random_spans(text: Column, known: Column, ratios: list[float]) -> Column:
    """Strings that look random and don't lie within a known span."""
    found = _matches(text, RANDOM_PATTERN, len(PATTERNS), 0, lambda value: log_ratio(value, ratios) >= LEAST_LOG_RATIO)
    covered = lambda span: F.exists(known, lambda k: (k["start"] <= span["start"]) & (span["end"] <= k["end"]))
    return F.filter(found, lambda span: ~covered(span))


def scan(docs: DataFrame, ratios: list[float], key: str = "doc_id") -> DataFrame:
    """The secrets of each text: the key column, text, known (by pattern) and spans (all).

    Spans are structs of start, kind (a place in KINDS) and end, in characters,
    the end exclusive, sorted by start and then kind. A null text counts as
    empty and has none. One row comes back for each input row.
    """
    found = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    found = found.withColumn("known", pattern_spans(F.col("text")))
    return found.withColumn("spans", F.array_sort(F.concat("known", random_spans(F.col("text"), F.col("known"), ratios))))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or chain of overlapping spans, replaced by `mark`."""

    def step(so_far: Column, span: Column) -> Column:
        between = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        apart = (span["start"] >= so_far["at"]) & (span["end"] > so_far["at"])
        out = F.when(apart, F.concat(so_far["out"], between, F.lit(mark))).otherwise(so_far["out"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), out.alias("out"))

    rest = lambda last: F.concat(last["out"], F.substring(text, last["at"] + 1, F.length(text)))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def without_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """The rows with all their columns, each secret in `text` replaced by a mark; a null text stays null."""
    found = scan(docs.select(F.struct("*").alias("row"), "text"), ratios, "row")
    return with_text(found, F.when(F.col("row.text").isNotNull(), redact(F.col("text"), F.col("spans"))), "row")


def _written(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document: counts by pattern, a digest of those spans, and all spans."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    found = scan(docs, fit(labelled_strings(docs)))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
        for kind, (name, *_) in enumerate(PATTERNS)
    ]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("known")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
