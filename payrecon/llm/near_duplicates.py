"""Find near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles: how often each occurs
times how rare its words are.  Improved consistent weighted sampling draws
samples from such sets so that two documents draw the same one as often as
their weighted Jaccard similarity says.  Documents that agree on a whole band of
samples are compared exactly, and those at least ``SIMILAR`` alike are linked.
Linked documents, directly or through others, form one group.

Rarity is taken from words, not from whole shingles: the shingles of a text
that was copied a thousand times are frequent, and would count for little
against the few that an edit made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.hashed_counts import SCHEMA, SLICE, add_tables, table_slices
from payrecon.llm.row_filter import likely_among
from payrecon.llm.staging import corpus_table, prepare_python, staged
from payrecon.llm.words import joined_texts, mixed, prefix_hashes, run_hashes, slices, words

SIMILAR = 0.8
SHINGLE = 5
BANDS, ROWS = 16, 4
# Hashed table of the number of documents that have a word.
WORD_TABLE = 8 * SLICE
# Weights are stored in steps of 1 / STEPS.
STEPS = 64
# Members of each band that all others are compared with, per round.
CENTERS = 1, 8
# Bytes of shingle sets in a block of members that are compared with another block.
BLOCK_BYTES = 1 << 20
# Bins of the shingles' hash range whose weights bound how alike two sets can be.
BOUND_BINS = 128

_random = np.random.default_rng(5)
_A = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_B = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64)
_R = _random.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_random.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _random.random(1 << 16).astype(np.float32)


class ShingleSets(NamedTuple):
    """Weighted sets of several texts: those of text i are the distinct values
    ``shingles[ends[i]:ends[i + 1]]``, in ascending order, and their weights."""

    ends: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def _texts_as_words(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of some texts at a time: number of the first text, where the
    words of each begin (with one more: the end), and all hashes."""
    for first, last in slices(texts):
        data, starts = joined_texts(texts[first:last])
        begin, end = words(data)
        yield first, np.searchsorted(begin, starts), run_hashes(prefix_hashes(data), begin, end)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(WORD_TABLE)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(WORD_TABLE)
    for batch in batches:
        for _, ends, found in _texts_as_words(batch["text"].to_pylist()):
            owner = np.repeat(np.arange(len(ends) - 1, dtype=np.uint64), np.diff(ends))
            seen = np.unique(owner * np.uint64(WORD_TABLE) + _buckets(found)) % np.uint64(WORD_TABLE)
            np.add.at(counts, seen.astype(np.int64), 1)
    if counts.any():
        yield from table_slices(counts)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Weight per word bucket: 1 for words that all documents have, 2 for those
    that one document has."""
    counts = np.maximum(add_tables(docs.select("text").mapInArrow(_count_documents, SCHEMA), (WORD_TABLE,)), 1)
    most = max(2.0, float(docs.count()))
    return (1 + np.clip(np.log(most / counts) / np.log(most), 0, 1)).astype(np.float32)


def weighted_shingles(ends: np.ndarray, found: np.ndarray, rarity: np.ndarray) -> ShingleSets:
    """Distinct shingles of texts, given as word hashes, and their weights in
    whole steps.  A text of under five words has one shingle, an empty none."""
    count = np.diff(ends)
    size = np.minimum(SHINGLE, count)
    starts = np.where(count > 0, count - size + 1, 0)
    owner = np.repeat(np.arange(len(count)), starts)
    at = np.arange(len(owner)) + np.repeat(ends[:-1] - np.cumsum(starts) + starts, starts)
    rare, short = rarity[_buckets(found)], bool((size < SHINGLE).any())
    joined, weight = np.zeros(len(at), np.uint64), np.zeros(len(at))
    for i in range(SHINGLE):
        if short:
            inside = np.flatnonzero(size[owner] > i)
            joined[inside] = mixed(joined[inside] + found[at[inside] + i])
            weight[inside] += rare[at[inside] + i]
        else:
            joined = mixed(joined + found[at + i])
            weight += rare[at + i]
    key = (owner.astype(np.uint64) << np.uint64(32)) | (joined >> np.uint64(32))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    total = np.add.reduceat(weight[order], first) if len(first) else weight
    distinct = key[first]
    steps = total * STEPS / size[(distinct >> np.uint64(32)).astype(np.int64)]
    return ShingleSets(np.searchsorted(distinct, np.arange(len(ends), dtype=np.uint64) << np.uint64(32)),
                       distinct & np.uint64(0xFFFFFFFF), np.maximum(np.rint(steps), 1).astype(np.uint32))


def _draw(which: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each weighted shingle under hash function ``which``, and the
    sample it gives if its rank is the least."""
    x, log_w = mixed(shingles + np.uint64(1)), np.log(weights / np.float32(STEPS), dtype=np.float32)
    h = (x ^ _B[which]) * _A[which]
    h ^= h >> np.uint64(31)
    fields = h.view(np.uint16).reshape(-1, 4)
    r, beta = _R[fields[:, 1]], _BETA[fields[:, 2]]
    t = np.floor(log_w / r + beta)
    return (_LOG_C[fields[:, 3]] - r * (t - beta + 1),
            x + t.astype(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def samples(sets: ShingleSets) -> np.ndarray:
    """One consistent weighted sample per text and hash function.

    Each function draws from its own bin of the shingles' hash range, so every
    shingle is ranked about once and not once per function.  A function whose
    bin is empty takes the bin next to it as well, then twice as many, until it
    finds a shingle.  Texts without shingles get zeros.
    """
    n, bins = len(sets.ends) - 1, BANDS * ROWS
    drawn = np.zeros(n * bins, np.uint64)
    owner = np.repeat(np.arange(n, dtype=np.uint64), np.diff(sets.ends))
    key = (owner << np.uint64(32)) | sets.shingles
    cells = np.flatnonzero(np.repeat(np.diff(sets.ends) > 0, bins))
    width = 1
    while len(cells):
        low = (cells // width * width).astype(np.uint64) * np.uint64((1 << 32) // bins)
        begin, end = np.searchsorted(key, low), np.searchsorted(key, low + np.uint64(width * ((1 << 32) // bins)))
        full = end > begin
        begin, many, own = begin[full], (end - begin)[full], cells[full]
        if len(own):
            first = np.cumsum(many) - many
            at = np.arange(many.sum()) + np.repeat(begin - first, many)
            rank, sample = _draw(np.repeat(own % bins, many), sets.shingles[at], sets.weights[at])
            least = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, first), many))
            drawn[np.repeat(own, many)[least]] = sample[least]
        cells, width = cells[~full], 2 * width
    return drawn.reshape(n, bins)


def band_keys(drawn: np.ndarray) -> np.ndarray:
    """One key per text and band of samples."""
    key = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for row in range(ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + drawn[:, row::ROWS])
    return key.view(np.int64)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][i], b[1][j]).sum())
    return both / (float(a[1].sum()) + float(b[1].sum()) - both)


def _write_set(shingles: np.ndarray, weights: np.ndarray) -> bytes:
    """Shingles, then weights: in two bytes if they fit, else in four."""
    kind = "<u2" if weights.max(initial=0) < 1 << 16 else "<u4"
    return shingles.astype("<u4").tobytes() + weights.astype(kind).tobytes()


def _read_set(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    kind = "<u2" if len(data) == 6 * size else "<u4"
    return np.frombuffer(data, "<u4", size), np.frombuffer(data, kind, size, 4 * size)


def _describe(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ends, found in _texts_as_words(batch["text"].to_pylist()):
                keys = [hashlib.md5(found[a:b].tobytes(), usedforsecurity=False).digest() for a, b in pairwise(ends)]
                some = np.diff(ends) > 0
                bands = band_keys(samples(weighted_shingles(ends, found, shared.value)))[some]
                bounds = np.concatenate([[0], np.cumsum(some * BANDS)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(keys)), pa.array(keys, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(bands.ravel()))],
                    ["doc_id", "words_key", "bands"])
    return run


def _shingle_sets(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ends, found in _texts_as_words(batch["text"].to_pylist()):
                sets = weighted_shingles(ends, found, shared.value)
                data = [_write_set(sets.shingles[a:b], sets.weights[a:b]) for a, b in pairwise(sets.ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(data)), pa.array(np.diff(sets.ends), pa.int32()),
                     pa.array(data, pa.binary())], ["id", "size", "shingles"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [[_read_set(d.as_py(), n) for d, n in zip(batch[f"shingles_{s}"], batch[f"size_{s}"].to_pylist())]
                 for s in "ab"]
        alike = pa.array([weighted_jaccard(a, b) for a, b in zip(*sides)], pa.float64())
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], alike], ["a", "b", "similarity"])


def _compare_blocks(similar: float):
    """Links between the members of two blocks, or of one block, that are not in
    one group yet.

    Two sets share no more weight in a bin of hashes than the lighter has there.
    Only pairs that can be alike by this bound are compared in full.
    """
    def run(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        one_block = key[1].as_py() == key[2].as_py()
        sets = [_read_set(d.as_py(), n) for d, n in zip(members["shingles"], members["size"].to_pylist())]
        bins = np.stack([np.bincount(s // np.uint32((1 << 32) // BOUND_BINS), w, BOUND_BINS) for s, w in sets])
        total, block = bins.sum(1), members["block"].to_numpy()
        group = members["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        links = []
        for i in range(len(sets)):
            apart = group[i + 1:] != group[i]
            if not one_block:
                apart &= block[i + 1:] != block[i]
            rest = i + 1 + np.flatnonzero(apart)
            most = np.minimum(bins[i], bins[rest]).sum(1)
            for j in rest[most / (total[i] + total[rest] - most) >= similar].tolist():
                if group[j] != group[i] and (alike := weighted_jaccard(sets[i], sets[j])) >= similar:
                    links.append((i, j, alike))
                    group[group == group[j]] = group[i]
        a, b, alike = zip(*links) if links else ((), (), ())
        return pa.table({"a": members["id"].take(pa.array(a, pa.int64())), "b": members["id"].take(pa.array(b, pa.int64())),
                         "similarity": pa.array(alike, pa.float64())})
    return run


def compare_all(members: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """Links (a, b, similarity) that join all groups with similar members in a band.

    ``members`` has the columns band, id and root (the group so far).  Each band
    is dealt into blocks, and each pair of blocks is compared on its own.  Blocks
    of the band's largest group only meet those of its other members.
    """
    sized = members.select("band", "id", "root").join(sets, "id")
    groups = sized.groupBy("band", "root").agg(F.sum(F.length("shingles")).alias("bytes"))
    blocks = lambda size: F.ceil(size / BLOCK_BYTES).cast("int")
    bands = (groups.groupBy("band").agg(F.max(F.struct("bytes", "root")).alias("main"), F.sum("bytes").alias("bytes"))
             .select("band", F.col("main.root").alias("main"), blocks(F.col("main.bytes")).alias("inner"),
                     blocks(F.col("bytes") - F.col("main.bytes")).alias("outer")))
    inside, order = F.col("root") == F.col("main"), F.xxhash64("id")
    dealt = sized.join(bands, "band").where("outer > 0").withColumns({
        "block": F.when(inside, F.col("outer") + F.pmod(order, "inner")).otherwise(F.pmod(order, "outer")).cast("int"),
        "meets": F.explode(F.sequence(F.lit(0), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1))})
    kind = members.schema["id"].dataType.simpleString()
    return (dealt.select("band", F.least("block", "meets").alias("low"), F.greatest("block", "meets").alias("high"),
                         "block", "id", "root", "size", "shingles")
            .groupBy("band", "low", "high").applyInArrow(_compare_blocks(similar), f"a {kind}, b {kind}, similarity double"))


def connected(edges: DataFrame) -> DataFrame:
    """Rows (id, root) for all ends of the edges (a, b): root is the smallest id
    that can be reached.  Every step takes the smallest neighbouring root and
    then the root's own root, so long chains halve."""
    both = staged(edges.select(F.col("a").alias("id"), F.col("b").alias("other"))
                  .union(edges.select("b", "a")).distinct(), "links")
    roots = staged(both.groupBy("id").agg(F.least("id", F.min("other")).alias("root")), "roots")
    while True:
        near = (both.join(roots.select(F.col("id").alias("other"), F.col("root").alias("seen")), "other")
                .groupBy("id").agg(F.min("seen").alias("seen")))
        lower = roots.join(near, "id").select("id", F.least("root", "seen").alias("next"), F.col("root").alias("old"))
        jump = roots.select(F.col("id").alias("next"), F.col("root").alias("beyond"))
        step = staged(lower.join(jump, "next", "left").select(
            "id", F.least("next", F.coalesce("beyond", "next")).alias("root"), "old"), "roots")
        roots = step.select("id", "root")
        if step.where("root <> old").isEmpty():
            return roots


def group_near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Rows (doc_id, group_id, copies), one per distinct doc_id.

    ``group_id`` is the smallest doc_id of the document's group and ``copies``
    the number of documents in it with exactly the same words.  Words are runs
    of anything but ASCII white space, with A-Z lower-cased.  Null texts are
    empty, and all empty texts are copies of each other.  Rows without a doc_id
    are left out; rows that share one are taken for the same document.
    """
    prepare_python(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(word_rarity(texts))
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = staged(texts.mapInArrow(_describe(shared), f"doc_id {kind}, words_key binary, bands array<bigint>"),
                       "samples")

    # Exact copies first: one document stands for all with the same words.
    keys = described.groupBy("doc_id").agg(F.min("words_key").alias("words_key"))
    stands = staged(keys.groupBy("words_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")),
                    "distinct-texts")
    heads = described.join(stands.select("id", F.col("words_key").alias("own_key")),
                           (F.col("doc_id") == F.col("id")) & (F.col("words_key") == F.col("own_key")), "left_semi")
    members = heads.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id")).distinct()
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(members.join(sizes, "band"), "band-sizes")
    # A text near the middle of a large group shares most bands with most others.
    shared_with = members.groupBy("id").agg(F.sum("n").alias("met"))
    members = staged(members.drop("n").join(shared_with, "id"), "bands")
    compared = members.select(F.col("id").alias("doc_id")).distinct()
    sets = staged(likely_among(texts, compared, "doc_id").join(compared, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInArrow(_shingle_sets(shared), f"id {kind}, size int, shingles binary"), "shingle-sets")

    # Each band first compares its members with a few centers, so the pairs grow
    # with the members and not with their square.  Centers are those that meet
    # the most others: near the middle of a group they link most of it at once.
    # Members that already are in one group need no comparison, and a center that
    # has met its whole band leaves it.  In bands that still hold several groups,
    # all members of different groups are then compared.
    links = None
    left = members.withColumn("root", F.col("id"))
    side = lambda s: sets.select(F.col("id").alias(s), F.col("size").alias(f"size_{s}"), F.col("shingles").alias(f"shingles_{s}"))
    for count in CENTERS:
        order = F.xxhash64("id")
        centers = staged(left.groupBy("band", F.pmod(order, F.lit(count)).alias("slot")).agg(
            F.max(F.struct("met", order.alias("tie"), "id", "root")).alias("center")).select("band", "center"), "centers")
        pairs = (left.join(centers, "band").where("root <> center.root")
                 .select(F.least("id", "center.id").alias("a"), F.greatest("id", "center.id").alias("b")).distinct())
        found = staged(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
            _compare, f"a {kind}, b {kind}, similarity double").where(F.col("similarity") >= similar), "similar-pairs")
        links = found if links is None else links.unionByName(found)
        roots = connected(links)
        waiting = left.drop("root").join(centers.select("band", F.col("center.id").alias("id")), ["band", "id"], "left_anti")
        now = waiting.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        open_bands = now.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        left = staged(now.join(open_bands.select("band"), "band"), "open-bands")
        if left.isEmpty():
            break
    else:
        roots = connected(links.unionByName(staged(compare_all(left, sets, similar), "similar-pairs")))
    grouped = stands.join(roots, "id", "left")
    return (keys.join(grouped.select("words_key", "copies", F.coalesce("root", "id").alias("group_id")), "words_key")
            .select("doc_id", "group_id", "copies"))


def keep_one_of_each(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group; of rows that share
    it, one stays.  Rows without a doc_id all stay."""
    groups = group_near_duplicates(docs, similar)
    known = docs.join(groups.where("doc_id = group_id"), "doc_id", "left_semi").select(*docs.columns)
    return known.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(corpus_table(spark, tables_dir, "documents"))
