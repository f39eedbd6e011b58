"""Byte-level BPE encoding and decoding with a published vocabulary.

The split pattern cuts texts into pieces in the JVM.  Each task then encodes
its distinct pieces with one recursive DuckDB query, which joins neighbouring
tokens to the merge table and contracts each piece's leftmost pair of lowest
rank until no pair is left.  Decoding looks up the bytes of each text's final
ids and joins them in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.staging import corpus_table, prepare_python

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split; (?U) makes \s cover all white space.
SPLIT = (r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces a worker gathers before it forgets those not met lately, new pieces it
# encodes at a time, and pieces or tokens of whole texts that it handles at a time.
MAX_KNOWN = 100_000
ENCODE_PIECES = 20_000
LOT = 200_000
# Contracting one pair at a time takes a number of steps that grows with the
# square of the length, so longer pieces (in bytes) keep their pairs in a heap.
LONG_PIECE = 400

ENCODE_SQL = """
WITH RECURSIVE merged (piece, ids) USING KEY (piece) AS (
    SELECT piece, ids FROM pieces
    UNION
    SELECT m.piece, m.ids[:best.spot - 1] || [best.made] || m.ids[best.spot + 2:]
    FROM merged m JOIN (
        SELECT piece, (min(choice) & 4294967295)::INT AS spot, (min(choice) >> 32)::INT AS made
        FROM (SELECT pair.piece, merge_ranks.rank::BIGINT << 32 | pair.spot AS choice
              FROM (SELECT piece, unnest(ids[:-2]) AS l, unnest(ids[2:]) AS r,
                           generate_subscripts(ids[2:], 1) AS spot FROM merged) pair
              JOIN merge_ranks ON merge_ranks.pair = pair.l::BIGINT << 32 | pair.r)
        GROUP BY piece) best ON best.piece = m.piece)
SELECT piece, ids FROM merged ORDER BY piece
"""

def read_ranks(folder: str, name: str = VOCABULARY) -> dict[bytes, int]:
    """The vocabulary: token bytes and their ids, which are also merge ranks."""
    with open(os.path.join(folder, name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """The vocabulary's tables, for a DuckDB session that is open while texts are encoded."""

    def __init__(self, ranks: dict[bytes, int]):
        cuts = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.merge_ranks = pa.table({"pair": pa.array([c[0] for c in cuts], pa.int64()),
                                     "rank": pa.array([c[1] for c in cuts], pa.int32())})
        self.merges = dict(cuts)
        by_id = {r: t for t, r in ranks.items()}
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.ranks = ranks
        # Token ids of pieces met lately, and of those met before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.db: duckdb.DuckDBPyConnection | None = None

    def _session(self) -> duckdb.DuckDBPyConnection:
        if self.db is None:
            self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
            self.db.register("m", self.merge_ranks)
            self.db.execute("CREATE TABLE merge_ranks AS SELECT * FROM m")
            self.db.unregister("m")
        return self.db

    def rest(self) -> None:
        """Give back the memory that only encoding needs: workers outlive their
        tasks, and an executor has more of them than run at a time."""
        if self.db is not None:
            self.db.close()
            self.db = None
        pa.default_memory_pool().release_unused()

    def _encode_long(self, data: bytes) -> bytes:
        """Contract the leftmost pair of lowest rank until no pair is left."""
        ids = self.byte_ids[np.frombuffer(data, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lambda at: ids[at] << 32 | ids[after[at]] if after[at] < len(ids) else -1
        waiting = [(self.merges[p], at, p) for at in range(len(ids) - 1) if (p := pair(at)) in self.merges]
        heapq.heapify(waiting)
        while waiting:
            rank, at, seen = heapq.heappop(waiting)
            if ids[at] < 0 or pair(at) != seen:
                continue
            gone = after[at]
            ids[at], ids[gone], after[at] = rank, -1, after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            for start in (before[at], at):
                if start >= 0 and (p := pair(start)) in self.merges:
                    heapq.heappush(waiting, (self.merges[p], start, p))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def _encode_new(self, pieces: list[str]) -> None:
        data = [p.encode() for p in pieces]
        ends = np.cumsum([0, *map(len, data)], dtype=np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        table = pa.table({"piece": np.arange(len(data)),
                          "ids": pa.LargeListArray.from_arrays(ends, pa.array(ids))})
        db = self._session()
        db.register("pieces", table)
        found = db.sql(ENCODE_SQL).to_arrow_table()["ids"].combine_chunks()
        db.unregister("pieces")
        cuts, data = (4 * found.offsets.to_numpy()).tolist(), found.values.to_numpy().tobytes()
        self.known.update((p, data[a:b]) for p, a, b in zip(pieces, cuts[:-1], cuts[1:]))

    def encode(self, pieces: pa.ListArray) -> pa.ListArray:
        """Token ids of each text, given as the list of its pieces."""
        distinct = pieces.flatten().dictionary_encode()
        names = distinct.dictionary.to_pylist()
        if len(self.known) > MAX_KNOWN:
            self.known, self.older = {}, self.known
        new = [p for p in names if p not in self.known]
        for p in new:
            if p in self.older:
                self.known[p] = self.older[p]
            elif (rank := self.ranks.get(data := p.encode())) is not None:
                self.known[p] = np.int32(rank).tobytes()
            elif len(data) > LONG_PIECE:
                self.known[p] = self._encode_long(data)
        new = [p for p in new if p not in self.known]
        for a in range(0, len(new), ENCODE_PIECES):
            self._encode_new(new[a:a + ENCODE_PIECES])
        tokens = [self.known[p] for p in names]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        starts = np.cumsum(sizes) - sizes
        which = distinct.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        ids = np.frombuffer(b"".join(tokens), np.int32)[
            np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], sizes[which])]
        bounds = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of token ids stands for."""
        bounds = pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py(), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(bounds, self.tokens.take(ids.flatten())), b"")


_codecs: dict[str, Codec] = {}


def _codec(ranks: Vocabulary) -> Codec:
    """One codec per worker process and vocabulary."""
    if ranks.id not in _codecs:
        _codecs.clear()
        _codecs[ranks.id] = Codec(ranks.value)
    return _codecs[ranks.id]


class Vocabulary:
    """Ranks handed to all executors; their number is fixed by the vocabulary."""

    def __init__(self, spark: SparkSession, folder: str, name: str = VOCABULARY):
        self.shared = spark.sparkContext.broadcast(read_ranks(folder, name))
        self.id = f"{folder}/{name}"

    @property
    def value(self) -> dict[bytes, int]:
        return self.shared.value


def _lots(lists: pa.ListArray) -> Iterator[tuple[int, pa.ListArray]]:
    """Consecutive lists with about ``LOT`` values each, and where they start."""
    ends, start = lists.offsets.to_numpy(), 0
    while start < len(lists):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + LOT, "right")) - 1)
        yield start, lists.slice(start, stop - start)
        start = stop


def _pieces(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    split = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SPLIT), F.lit(0))
    return docs.select(*keep, split.alias("text_pieces"))


def _run(rows: DataFrame, vocabulary: Vocabulary, keep: Sequence[str], source: str, back: bool) -> DataFrame:
    """Encode the pieces in ``source``, unless it holds ids; decode if ``back``."""
    prepare_python(rows.sparkSession)
    names = [*keep, "ids", *["data"] * back]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        try:
            for batch in batches:
                for start, lot in _lots(batch[source]):
                    ids = lot if source == "ids" else codec.encode(lot)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch[c].slice(start, len(lot)) for c in keep), ids, *[codec.decode(ids)] * back], names)
        finally:
            codec.rest()

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(run, ", ".join([*kinds, "ids array<int>", *["data binary"] * back]))


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``ids``, the token ids of each whole text in order.

    Null and empty texts have no tokens.  One row per input row.
    """
    return _run(_pieces(docs, keep), vocabulary, keep, "text_pieces", back=False)


def decode(tokens: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``ids``, and ``data``: the bytes the ids stand for."""
    return _run(tokens.select(*keep, "ids"), vocabulary, keep, "ids", back=True)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """As ``decode`` of ``encode``, in one pass."""
    return _run(_pieces(docs, keep), vocabulary, keep, "text_pieces", back=True)


def _ids_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends, ids = batch["ids"].offsets.to_numpy(), batch["ids"].values.to_numpy()
        digests = [hashlib.sha256(ids[a:b].astype("<u4").tobytes()).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(ends).astype(np.int64)), pa.array(digests, pa.string()),
             batch["decoded_sha256"]], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def token_digests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and describe both outcomes.
    ``folder`` holds the vocabulary; by default TOKENIZER_DIR names it."""
    vocabulary = Vocabulary(spark, folder or os.environ["TOKENIZER_DIR"])
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (encode_and_decode(docs, vocabulary)
            .select("doc_id", "ids", F.sha2("data", 256).alias("decoded_sha256"))
            .mapInArrow(_ids_digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))
