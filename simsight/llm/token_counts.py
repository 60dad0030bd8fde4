"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in batches of about equal size in bytes, however their
lengths differ. A long text is cut where no token can span the cut, so that its
parts have exactly the tokens of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from simsight.llm.texts import read_table

# Longest part of a text that is encoded at once, unless it has no safe cut, and size of a batch of parts.
PART_CHARS = 4_096
BATCH_CHARS = 1 << 20
LIMIT = 4_096

_SPACE_IN_PIECE = re.compile("[^▁]▁")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(1)
def model_of(path: str) -> SentencePieceProcessor:
    """The model of a file; a Python worker keeps it between tasks.

    Texts can be cut before a space only if no piece holds a space after another
    character, so other models are refused.
    """
    model = SentencePieceProcessor(model_file=path)
    if any(_SPACE_IN_PIECE.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{path}: pieces span words, so long texts have no safe cuts")
    return model


def parts_of(text: str) -> list[str]:
    """The text cut at single spaces between other characters, so that parts have at most PART_CHARS characters where possible.

    The space is left out: the model puts one before every part.
    """
    parts, start = [], 0
    while len(text) - start > PART_CHARS:
        at = text.rfind(" ", start + 1, start + PART_CHARS)
        while at > start and not _SAFE_CUT.match(text, at):
            at = text.rfind(" ", start + 1, at)
        if at <= start:
            further = _SAFE_CUT.search(text, start + PART_CHARS)
            if not further:
                break
            at = further.start()
        parts.append(text[start:at])
        start = at + 1
    return [*parts, text[start:]]


def batches_of(parts: list[str]) -> Iterator[list[str]]:
    """Consecutive parts in batches of about BATCH_CHARS characters."""
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))) if parts else np.empty(0, np.int64)
    cuts = np.flatnonzero(np.diff(ends // BATCH_CHARS)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(parts)]):
        yield parts[low:high]


def lengths(model: SentencePieceProcessor, texts: list[str | None]) -> np.ndarray:
    """Number of tokens of each text; a null or empty one has none."""
    cut = [parts_of(text) if text else [] for text in texts]
    counts = [len(ids) for batch in batches_of([p for parts in cut for p in parts]) for ids in model.encode(batch, num_threads=1)]
    before = np.append(0, np.cumsum(counts, dtype=np.int64))
    ends = np.cumsum([len(parts) for parts in cut], dtype=np.int64)
    return np.diff(before[np.append(0, ends)])


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_bytes (in UTF-8) and n_tokens of each whole text.

    Takes doc_id and text; other columns are left out, so their names don't
    matter. No begin or end token is counted, and strings that look like special
    tokens are ordinary text. A null or empty text has 0 bytes and 0 tokens. One
    row comes back for each input row, repeated ones included; an empty table
    gives an empty one. Every executor must be able to open `model_file`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(model_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes = [len(text.encode()) if text else 0 for text in texts]
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(lengths(model, texts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def counted_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read_table(spark, root, "documents", "doc_id", "text"), f"{folder}/piece_bpe_32k.model")
    return counted.selectExpr("*", f"n_tokens > {LIMIT} AS over_limit")
