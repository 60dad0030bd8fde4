"""Language identification by compression.

For each language, labelled texts become the raw content of a zstandard
dictionary. A text is encoded once with every dictionary, a long one in parts,
since a dictionary helps only near the start of what is encoded; the language
whose dictionary leaves the fewest bytes is the prediction. When the runner-up comes
too close, the prediction is rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simsight.llm.texts import read_table

# The labelled sample per language: this many documents, and this much text of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 1_000
# Bytes that are encoded at once.
PART_BYTES = 1 << 17
# Least lead over the runner-up, as a share of the runner-up's size.
LEAST_LEAD = 0.002
UNKNOWN = "und"

NOT_LETTERS = regex.compile(r"[^\p{L}]+")


def plain(text: str | None) -> bytes:
    """The lower-case letters of a text, with one space for all that lies between them."""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace") if text else b""


def fit(labelled: DataFrame) -> dict[str, bytes]:
    """One dictionary per language from doc_id, text and lang.

    Uses the SAMPLE_DOCUMENTS documents of each language with the smallest hash of
    their doc_id, and one row of each; rows without text or language don't count.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    ids = usable.select("lang", "doc_id").distinct()
    chosen = ids.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= SAMPLE_DOCUMENTS)
    # At most SAMPLE_DOCUMENTS ids per language are broadcast.
    sample = usable.join(F.broadcast(chosen.select("lang", "doc_id")), ["lang", "doc_id"])
    sample = sample.groupBy("lang", "doc_id").agg(F.min(F.substring("text", 1, SAMPLE_CHARACTERS)).alias("text"))
    texts = defaultdict(list)
    for row in sample.select("lang", "text").sort("lang", "text").collect():
        texts[row.lang].append(plain(row.text))
    return {lang: b" ".join(of_lang) for lang, of_lang in sorted(texts.items())}


class Identifier:
    """One zstandard encoder per language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        content = {lang: zstandard.ZstdCompressionDict(c, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for lang, c in dictionaries.items()}
        self.encoders = {lang: zstandard.ZstdCompressor(level=3, dict_data=c, write_content_size=False) for lang, c in content.items()}

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score, and whether the prediction is rejected."""
        letters = plain(text)
        if not letters or not self.encoders:
            return UNKNOWN, 0.0, True
        parts = [letters[at : at + PART_BYTES] for at in range(0, len(letters), PART_BYTES)]
        sizes = sorted((sum(len(encoder.compress(part)) for part in parts), lang) for lang, encoder in self.encoders.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0, False
        lead = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], lead / (lead + 0.05), lead < LEAST_LEAD


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The language of each text: doc_id, lang_pred, score, rejected.

    Only `text` is read for a prediction, all of it. `score` is 0 for a tie and
    nears 1 as the winner's lead grows. A null text, or one without a letter, is
    `und` with score 0 and is rejected. Equal sizes go to the language that
    sorts first, and are rejected. One row comes back for each input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(dictionaries)
        for batch in batches:
            found = [identifier(text.as_py()) for text in batch.column("text")]
            langs, scores, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def accepted(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The rows, with all their columns, whose language `identify` doesn't reject."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(dictionaries)
        for batch in batches:
            yield batch.filter(pa.array([not identifier(text.as_py())[2] for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document stays out of training, to measure accuracy on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents not held out."""
    docs = read_table(spark, root, "documents", "doc_id", "text", "lang")
    found = identify(docs, fit(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
