"""Identify languages by compression.

Each language has a zstandard dictionary of raw sample text.  A text is
compressed with every dictionary, and the language whose dictionary makes it
smallest wins.  A text that fits two languages almost equally well, or has no
letters, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.llm.staging import corpus_table, prepare_python

# The dictionary of a language: so many labelled documents, so many
# characters from anywhere in each.
SAMPLE_DOCS = 256
SAMPLE_CHARS = 1024
# Parts of a language that are sampled on their own before they meet.
PARTS = 64
# Texts are compressed in blocks, so that the dictionary counts throughout a
# long text and not only at its start.
BLOCK = 4096
# Effort of the compressor; texts left with a narrow margin get a second try.
LEVEL, SECOND_LEVEL = 6, 12
# Least saving of the best language over the next, as a share of the next.
MIN_MARGIN = 0.004
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text per language from rows (doc_id, text, lang).

    Uses a bounded sample: the ``SAMPLE_DOCS`` documents with the smallest hash
    of their id and text, and of each the ``SAMPLE_CHARS`` characters from a place
    that the hash picks.  Null languages and blank texts teach nothing.
    """
    drawn = F.xxhash64("doc_id", "text")
    start = F.pmod(drawn, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    rows = (labelled.where("lang IS NOT NULL AND trim(text) <> ''")
            .select("lang", drawn.alias("drawn"), F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("sample"))
            .withColumn("part", F.pmod("drawn", F.lit(PARTS))))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("drawn", "sample")
        rows = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCS)
    rows = rows.orderBy("lang", "place").collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["sample"])
    return {lang: "\n".join(parts).lower().encode() for lang, parts in texts.items()}


def _compressors(dictionaries: dict[str, bytes], level: int) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, data in dictionaries.items():
        shared = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=level)
        made[lang] = zstandard.ZstdCompressor(level=level, dict_data=shared, write_content_size=False,
                                              write_dict_id=False)
    return made


class Classifier:
    """Compressors with the languages' dictionaries."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.first, self.second = (_compressors(dictionaries, level) for level in (LEVEL, SECOND_LEVEL))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and how clear it is: the share saved against the next
        best (0 to 1; 1 if only one language is known).  Case is ignored."""
        if not text or not self.first or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        lang, score = _smallest(blocks, self.first)
        return (lang, score) if score >= MIN_MARGIN else _smallest(blocks, self.second)


def _smallest(blocks: list[bytes], compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors.items())
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Rows (doc_id, lang_pred, score, rejected), one per row of ``docs``.

    ``lang_pred`` is ``und`` for null texts, texts without letters, and always
    if no language was learned.  ``rejected`` is true for those and for scores
    under ``MIN_MARGIN``.
    """
    prepare_python(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(shared.value)
        for batch in batches:
            found = [classify(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
    return found.withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_MARGIN))


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` without the documents that ``identify`` rejects."""
    prepare_python(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(shared.value)
        for batch in batches:
            found = (classify(t.as_py()) for t in batch["text"])
            yield batch.filter(pa.array([lang != UNKNOWN and score >= MIN_MARGIN for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    dictionaries = learn_dictionaries(docs.where(~held_out))
    return (identify(docs, dictionaries)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))
