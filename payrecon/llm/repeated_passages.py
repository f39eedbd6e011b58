"""Remove passages that occur more than once anywhere in a corpus.

This sorts suffixes of all documents, as a suffix array does, but one group of
buckets at a time.  A difference cover picks a tenth of the positions of each
document, such that any two equal passages have a picked position at the same
place in both.  The strings at picked positions are ranked first.  A suffix can
tie with another over the whole length only if a picked position near its start
shares its rank, so only those stretches of text are sorted; hashes of the whole
length then settle each tie.

Documents are handled in blocks.  What a block sends to a bucket are sorted
hashes, each once however often the block has it; back comes one bit for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.staging import corpus_table, prepare_python, staged
from payrecon.llm.words import REACH, prefix_hashes, run_hashes

LENGTH = 200
# Every difference modulo 91 is one between two of these numbers.
PERIOD = 91
COVER = (0, 1, 3, 9, 27, 49, 56, 61, 77, 81)
# Bytes of text in a block, and bytes whose suffixes share a bucket.
BLOCK_BYTES, BUCKET_BYTES = 4 << 20, 32 << 20
# Buckets are sorted in so many groups, one after the other, to save disk.
GROUPS = 3

KEYS = "block bigint, bucket int, keys binary"
STRETCHES = "block bigint, begins binary, ends binary, data binary"
_SLICE = REACH // 2
_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, 3, np.uint64) * np.uint64(2) + np.uint64(1)


def _hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from each position in ``at`` (ascending)."""
    out = np.empty(len(at), np.uint64)
    cuts = np.searchsorted(at, np.arange(0, len(data) + _SLICE, _SLICE))
    for i, (a, b) in enumerate(pairwise(cuts)):
        if a < b:
            sums = prefix_hashes(data[i * _SLICE:(i + 1) * _SLICE + length])
            start = at[a:b] - i * _SLICE
            out[a:b] = run_hashes(sums, start, start + length)
    return out


def _fours(data: np.ndarray) -> np.ndarray:
    """Four bytes from each position on as one number; the last three have none."""
    wide = np.append(data, [0] * 3).astype(np.uint32)
    return wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24


def _buckets(fours: np.ndarray, at: np.ndarray, length: int, buckets: int) -> np.ndarray:
    """A bucket for each string, from some of its bytes rather than its hash, so
    that strings of one bucket and hash are all the more surely equal."""
    mix = np.zeros(len(at), np.uint64)
    for shift, factor in zip((0, length // 2 - 2, length - 4), _FACTORS):
        mix ^= fours[at + shift].astype(np.uint64) * factor
    return ((mix >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.min_scalar_type(buckets))


class Keys:
    """Hashes of the strings at some positions, by bucket."""

    def __init__(self, data: np.ndarray, at: np.ndarray, length: int, buckets: int, kind: type,
                 wanted: Callable[[np.ndarray], np.ndarray] | None = None):
        bucket = _buckets(_fours(data), at, length, buckets)
        if wanted:
            chosen = wanted(bucket)
            at, bucket = at[chosen], bucket[chosen]
        order = np.argsort(bucket, kind="stable")
        self.at, self.hashes = at[order], _hashes(data, at, length).astype(kind)[order]
        self.buckets, starts = np.unique(bucket[order], return_index=True)
        self.ranges = list(pairwise([*starts, len(at)]))

    def table(self, block: int) -> pa.RecordBatch:
        """Each bucket's hashes, ascending and each once."""
        ordered = (np.sort(self.hashes[i:j]) for i, j in self.ranges)
        keys = [x[np.diff(x, prepend=~x[:1]) != 0].tobytes() for x in ordered]
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(keys), pa.int64()), pa.array(self.buckets.astype(np.int32)), pa.array(keys, pa.binary())],
            ["block", "bucket", "keys"])

    def repeated(self, bits: dict[int, bytes]) -> np.ndarray:
        """The positions whose string occurs again, here or in other blocks."""
        found = [np.zeros(0, np.int64)]
        for bucket, (i, j) in zip(self.buckets.tolist(), self.ranges):
            order = np.argsort(self.hashes[i:j])
            first = np.flatnonzero(np.diff(self.hashes[i:j][order], prepend=~self.hashes[i:j][order[:1]]))
            often = np.diff(first, append=j - i)
            again = (often > 1) | np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=len(first)).view(bool)
            found.append(self.at[i:j][order[np.repeat(again, often)]])
        return np.concatenate(found)


def _sort_bucket(kind: type) -> Callable[[pa.Table], pa.Table]:
    """For each block's hashes, one bit each: whether another block has it too."""
    def run(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), kind) for x in rows["keys"]]
        keys = np.concatenate(parts)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        found = np.zeros(len(keys), bool)
        found[order[1:]] |= same
        found[order[:-1]] |= same
        bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table([rows["block"], rows["bucket"], pa.array(bits, pa.binary())], ["block", "bucket", "keys"])
    return run


def _bits(rows: pa.Table) -> dict[int, bytes]:
    return dict(zip(rows["bucket"].to_pylist(), rows["keys"].to_pylist()))


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in any of the ranges."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:-1] > 0


def _runs(flags: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of set flags, which end at each border."""
    edge = np.diff(flags, prepend=False, append=False)
    inner = borders[(borders > 0) & (borders < len(flags))]
    inner = np.unique(inner[flags[inner] & flags[inner - 1]])
    at = np.flatnonzero(edge)
    return np.sort(np.concatenate([at[::2], inner])), np.sort(np.concatenate([at[1::2], inner]))


class Texts:
    """Bytes of several texts in a row; ``starts`` has one more: the end."""

    def __init__(self, data: bytes, sizes: np.ndarray):
        self.data = np.frombuffer(data, np.uint8)
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.sizes = sizes

    def room(self) -> np.ndarray:
        """Bytes from each position to the end of its text."""
        return np.repeat(self.starts[1:], self.sizes) - np.arange(len(self.data))

    def picked(self, length: int, buckets: int) -> Keys:
        """The strings at picked positions, as long as always fits in a passage."""
        offset = np.repeat(self.sizes, self.sizes) - (room := self.room())
        chosen = np.isin(np.arange(PERIOD), COVER)[offset % PERIOD] & (room > length - PERIOD)
        return Keys(self.data, np.flatnonzero(chosen), length - PERIOD + 1, buckets, np.uint32)

    def near(self, picked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Begins and ends of the passages that hold any of the picked positions near their start."""
        at = np.flatnonzero(_covered(len(self.data), np.maximum(picked - PERIOD + 1, 0), picked + 1) & (self.room() >= length))
        return _runs(_covered(len(self.data), at, at + length), self.starts)


def _as_texts(block: pa.Table) -> Texts:
    """A block's documents, always in the same order."""
    texts = block.sort_by("key")["text"].to_pylist()
    return Texts(b"".join(texts), np.array([len(t) for t in texts], np.int64))


def _as_stretches(begins: bytes, ends: bytes, data: bytes) -> tuple[np.ndarray, Texts]:
    begins, ends = np.frombuffer(begins, np.int64), np.frombuffer(ends, np.int64)
    return begins, Texts(data, ends - begins)


def repeated_ranges(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    """Find the bytes of each block that belong to repeated passages.

    ``blocks`` has block (bigint), key (orders the texts of a block) and text
    (binary).  Returns, per block with any, the begins and ends of the ranges in
    the block's texts, set end to end by key, as 64-bit numbers.
    """
    def pick(key: tuple, texts: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_as_texts(texts).picked(length, buckets).table(key[0].as_py())])

    def narrow(key: tuple, block: pa.Table, bits: pa.Table) -> pa.Table:
        texts = _as_texts(block)
        begins, ends = texts.near(texts.picked(length, buckets).repeated(_bits(bits)), length)
        inside = texts.data[_covered(len(texts.data), begins, ends)]
        found = pa.table({"block": [key[0].as_py()], "begins": [begins.tobytes()], "ends": [ends.tobytes()],
                          "data": [inside.tobytes()]})
        return found if len(begins) else found.slice(1)

    def suffixes(row: dict, wanted: int | None = None) -> tuple[np.ndarray, Texts, Keys]:
        begins, texts = _as_stretches(row["begins"], row["ends"], row["data"])
        chosen = None if wanted is None else lambda bucket: bucket % GROUPS == wanted
        return begins, texts, Keys(texts.data, np.flatnonzero(texts.room() >= length), length, buckets, np.uint64, chosen)

    def send(wanted: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    yield suffixes(row, wanted)[2].table(row["block"])
        return run

    def settle(stretches: pa.Table, bits: pa.Table) -> pa.Table:
        row = stretches.to_pylist()[0]
        shift, texts, keys = suffixes(row)
        at = keys.repeated(_bits(bits))
        begins, ends = _runs(_covered(len(texts.data), at, at + length), texts.starts)
        moved = (shift - texts.starts[:-1])[np.searchsorted(texts.starts, begins, "right") - 1]
        return pa.table({"block": [row["block"]], "begins": [(begins + moved).tobytes()], "ends": [(ends + moved).tobytes()]})

    by_block = blocks.groupBy("block")
    ranked = by_block.applyInArrow(pick, KEYS).groupBy("bucket").applyInArrow(_sort_bucket(np.uint32), KEYS)
    stretches = staged(by_block.cogroup(ranked.groupBy("block")).applyInArrow(narrow, STRETCHES), "passage-stretches")
    settled = [staged(stretches.mapInArrow(send(i), KEYS).groupBy("bucket").applyInArrow(_sort_bucket(np.uint64), KEYS),
                      "passage-buckets") for i in range(GROUPS)]
    return (stretches.groupBy("block").cogroup(reduce(DataFrame.union, settled).groupBy("block"))
            .applyInArrow(settle, "block bigint, begins binary, ends binary"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that also
    starts anywhere else in the corpus, the same document included.

    Texts are UTF-8 bytes and strings never cross documents.  All strings are
    judged on the input, so every copy of a passage goes, the first one too;
    overlapping copies count.  Null and empty texts stay empty, texts shorter
    than ``length`` stay whole, and each row is a document of its own even if
    its id or text occurs again.  Other columns are not looked at.

    Returns the id, n_bytes (long), n_removed (long), n_spans (long: runs of
    removed bytes) and kept (binary: the remaining bytes, which may end within
    a character).  ``length`` must be at least 120.
    """
    if length < 120:
        raise ValueError("passages must have at least 120 bytes")
    prepare_python(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_column}`").cast("binary"), F.lit(b""))
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, buckets = size // BLOCK_BYTES + 1, size // BUCKET_BYTES + 1
    rows = (rows.withColumn("key", F.xxhash64("id", "text"))
            .select(F.pmod("key", F.lit(blocks)).alias("block"), "key", "id", "text"))

    def cut(block: pa.Table, ranges: pa.Table) -> pa.Table:
        block, texts = block.sort_by("key"), _as_texts(block)
        begins, ends = (np.frombuffer(b"".join(ranges[c].to_pylist()), np.int64) for c in ("begins", "ends"))
        gone = _covered(len(texts.data), begins, ends)
        kept, left = texts.data[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[texts.starts]
        spans = np.diff(np.searchsorted(begins, texts.starts))
        return pa.table({"id": block["id"], "n_bytes": texts.sizes, "n_removed": texts.sizes - np.diff(left),
                         "n_spans": spans, "kept": pa.array([kept[a:b] for a, b in pairwise(left)], pa.binary())})

    ranges = repeated_ranges(rows.select("block", "key", "text"), length, buckets)
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.groupBy("block").cogroup(ranges.groupBy("block"))
            .applyInArrow(cut, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .withColumnRenamed("id", id_column))


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 repeated bytes."""
    cut = remove_repeats(corpus_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
