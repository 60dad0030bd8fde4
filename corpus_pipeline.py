"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes the session, the documents that the stage before kept and the
folder of the corpus tables, and returns a DataFrame. `run` stores each stage's
result before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from simsight.llm import language, near_duplicates, packing, repeated_passages, secrets
from simsight.settings import job_path


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language.accepted(docs, language.fit(docs.where(~language.is_held_out())))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes passages that repeat an earlier document."""
    return repeated_passages.shortened(docs)


def no_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces secrets by a mark."""
    return secrets.without_secrets(docs, secrets.fit(secrets.labelled_strings(docs)))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places every document in a training sequence."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", remembered=0)


STAGES = [
    ("language", known_language),
    ("near duplicates", no_near_duplicates),
    ("repeated passages", no_repeated_passages),
    ("secrets", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents in `root`; returns the pieces with their places."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = job_path(spark, "corpus-pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
