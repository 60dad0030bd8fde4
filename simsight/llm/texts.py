"""Reading corpus tables and turning texts into word fingerprints."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from simsight.settings import job_path

U64 = np.uint64


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the corpus table `name` under `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """The rows from a new table in the shared folder: they are computed once, survive lost executors, and have a known size.

    What Spark shuffled to compute them is freed at once, not when the session ends.
    """
    spark = df.sparkSession
    path = job_path(spark, "corpus", uuid.uuid4().hex)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_text(docs: DataFrame, text: Column, row: str) -> DataFrame:
    """The struct column `row` as columns again, in their order, with the text replaced and n_chars, if there, its length."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*(changed.get(name, F.col(row)[name]).alias(name) for name in docs.schema[row].dataType.names))


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words in UTF-8: maximal runs of characters other than space and the controls 9 to 13.

    `bytes.split` separates at exactly these six characters, and `bytes.lower`
    changes A-Z alone.
    """
    raw = text.encode() if text else b""
    return raw.lower().split() if lower else raw.split()


def fingerprints(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each token."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), U64, len(tokens))


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit numbers, so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair (a, b)."""
    return scramble(scramble(a + U64(0x9E3779B97F4A7C15)) * U64(3) + b)


def sliding(prints: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` consecutive fingerprints."""
    n = len(prints) - size + 1
    if n <= 0:
        return np.empty(0, U64)
    out = np.zeros(n, U64)
    for i in range(size):
        out = (out ^ prints[i : i + n]) * U64(0x9FB21C651E98DF25)
        out ^= out >> U64(29)
    return scramble(out)
