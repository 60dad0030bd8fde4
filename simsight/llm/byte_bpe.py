"""Byte-level BPE token ids from a rank file, through a serialised sentencepiece model.

The vocabulary (bytes and their merge rank) becomes a sentencepiece BPE model
without any training: each byte is written as one printable character, each
piece is scored with its negated rank, and normalisation is switched off. The
model then merges the same pairs in the same order as the ranks say. Texts are
first cut by the vocabulary's split pattern and each part is encoded alone.
"""

from __future__ import annotations

import base64
import os
import struct
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.llm.texts import read_table

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character with code point 0x4E00 + b: none of them is
# white space, a control character or a character that sentencepiece treats specially.
CHARACTERS = "".join(map(chr, range(0x4E00, 0x4F00)))

# Words whose ids are remembered between batches; beyond that the memory starts anew.
REMEMBERED_UNITS = 400_000


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary in rank order, from lines of `base64 rank`."""
    with open(path, "rb") as f:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, f))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [piece for _, piece in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a message or text, a whole number, or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model; ids are the ranks.

    Field numbers are those of sentencepiece's ModelProto. The format needs an
    unknown piece; it comes last and is never produced, as all 256 bytes are pieces.
    """
    written = [charmap_decode(p, "strict", CHARACTERS)[0].encode() for p in vocabulary]
    pieces = [_field(1, _field(1, p) + _field(2, -float(rank)) + _field(3, 1)) for rank, p in enumerate(written)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(vocabulary) + 1) + _field(40, len(vocabulary))
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))  # no begin, end or padding piece
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normaliser)


class Codec:
    """Encodes texts to ids and ids back to bytes."""

    def __init__(self, vocabulary: list[bytes], model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.space_run = regex.compile(r"\s\s").search
        self.known = {piece: struct.pack("<i", rank) for rank, piece in enumerate(vocabulary)}
        self.seen: dict[str, bytes] = {}
        self.lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(vocabulary), np.uint8)

    def _units(self, text: str) -> list[str]:
        """The text cut around line breaks and before spaces, where the split pattern cuts too.

        That holds unless white space stands beside white space; such a text is one unit.
        """
        if self.space_run(text) or text[0].isspace() or text[-1].isspace():
            return [text]
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0") if "\0" not in text else [text]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        raw = [p.encode() for p in parts]
        written = [charmap_decode(r, "strict", CHARACTERS)[0] for r in raw]
        encoded = self.model.encode(written, num_threads=1)
        # A part that is itself a piece of the vocabulary is that piece.
        return [self.known.get(r) or struct.pack(f"<{len(ids)}i", *ids) for r, ids in zip(raw, encoded)]

    def _learn(self, units: list[str]) -> None:
        whole = [u for u in units if u.isalpha() or u[1:].isalpha() and u[0] == " "]
        self.seen.update(zip(whole, self._encode_parts(whole)))
        mixed = {u: self.split(u) for u in units if u not in self.seen}
        parts = list({p for found in mixed.values() for p in found})
        ids = dict(zip(parts, self._encode_parts(parts)))
        self.seen.update((u, b"".join(map(ids.__getitem__, found))) for u, found in mixed.items())

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null or empty text has none."""
        if len(self.seen) > REMEMBERED_UNITS:
            self.seen.clear()
        units = [self._units(text) if text else [] for text in texts]
        self._learn([u for u in set().union(*units) if u not in self.seen])
        out = [np.frombuffer(b"".join(map(self.seen.__getitem__, of_text)), "<i4") for of_text in units]
        for of_text in units:  # a text that is one unit won't come again
            if len(of_text) == 1:
                self.seen.pop(of_text[0], None)
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids' pieces, one after another."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.letters[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(1)
def codec_of(vocabulary_file: str) -> Codec:
    """The codec of a rank file; a Python worker keeps it, with the words it has learnt, between tasks."""
    vocabulary = read_ranks(vocabulary_file)
    return Codec(vocabulary, sentencepiece_model(vocabulary))


def encode_and_decode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Each document's token ids and the bytes that these ids decode to.

    Takes doc_id and text; returns doc_id, ids array<int>, decoded binary, one
    row for each input row. A null or empty text has no ids. Other columns are
    left out, so their names don't matter. Every executor must be able to open
    `vocabulary_file`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):  # bounds what one output batch holds
                part = batch.slice(at, 1000)
                ids = codec.encode(part.column("text").to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                        pa.array(map(codec.decode, ids), pa.binary()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded bytes, of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_and_decode(read_table(spark, root, "documents", "doc_id", "text"), f"{folder}/byte_bpe_50k.tiktoken")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
