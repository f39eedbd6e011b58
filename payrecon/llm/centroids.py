"""Cluster vectors around centroids with the help of zone maps.

Vectors are sorted along a Hilbert curve and cut into blocks, each with the
smallest and largest value of every component.  From this box alone a block can
tell which centroids may be nearest to any of its vectors; only those are
compared, and exactly.  How many that leaves depends on the data: vectors in
groups lie in tight boxes, noise in many dimensions does not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.knn_join import usable
from payrecon.llm.staging import corpus_table, prepare_python, staged

CLUSTERS, ROUNDS, WIDTH, SCALE = 16, 3, 64, 64
# Vectors in a block, and bits of each component that the curve looks at.
BLOCK, CURVE_BITS = 256, 4
# Squared distances of larger components do not fit in 64 bits.
LARGEST = 1 << 27
# Up to here, floating point sums of squares are exact.
EXACT = 1 << 21


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (numbers below 2**bits) on a Hilbert curve
    through all dimensions, as bytes that sort in curve order."""
    x = cells.T.astype(np.int64)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for axis in x:
            inverted = (axis & level) > 0
            swapped = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swapped)
            axis ^= swapped
        level >>= 1
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[-1])
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & level, level - 1, 0)
    x ^= turn
    planes = [(x.T >> b) & 1 for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` whole numbers each as the rows of a matrix."""
    return np.asarray(vectors.flatten()).reshape(len(vectors), width)


def near_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a point of the box.

    A centroid is out if, even at the corner that suits it best, it is farther
    away than the one nearest to the middle of the box.
    """
    squares = (centroids ** 2).sum(1)
    best = ((centroids - (low + high) / 2) ** 2).sum(1).argmin()
    slope = 2 * (centroids[best] - centroids)
    least = squares - squares[best] + np.where(slope > 0, slope * low, slope * high).sum(1)
    return np.flatnonzero(least <= 0)


def _nearest(x: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, of equally near ones the first, and its squared distance."""
    near = near_centroids(low, high, centroids)
    kind = np.float64 if max(abs(low.min()), abs(high.max()), abs(centroids).max()) < EXACT else np.int64
    x, c = x.astype(kind), centroids[near].astype(kind)
    distance = (x ** 2).sum(1)[:, None] - 2 * (x @ c.T) + (c ** 2).sum(1)
    at = distance.argmin(1)
    return near[at], distance[np.arange(len(x)), at].astype(np.int64)


def _in_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Zone-mapped blocks of neighbours on the curve."""
    least, most = vectors.agg(F.min(F.array_min("vec")), F.max(F.array_max("vec"))).first()
    step = ((most or 0) - (least or 0)) // (1 << CURVE_BITS) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hilbert_keys((as_matrix(batch["vec"], width) - least) // step, CURVE_BITS)
            yield batch.append_column("curve", pa.array([k.tobytes() for k in keys], pa.binary()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, len(batch), BLOCK)):
                x = as_matrix(part["vec"], width)
                low, high = x.min(0), x.max(0)
                small = np.result_type(np.min_scalar_type(low.min()), np.min_scalar_type(high.max()))
                yield pa.RecordBatch.from_pydict(
                    {"ids": pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())), "low": [low], "high": [high],
                     "kind": [small.str], "data": [x.astype(small).tobytes()]})

    # Equal vectors are spread by id, so that a frequent one does not fill a task.
    placed = (vectors.mapInArrow(place, "vec_id bigint, vec array<bigint>, curve binary")
              .repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id").drop("curve"))
    return staged(placed.mapInArrow(pack, "ids array<bigint>, low array<bigint>, high array<bigint>, kind string, data binary"),
                  "cluster-blocks")


def _each_block(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroids and distances of each block."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            x = np.frombuffer(row["data"], row["kind"]).reshape(len(row["ids"]), -1).astype(np.int64)
            yield row["ids"], x, *_nearest(x, np.array(row["low"]), np.array(row["high"]), centroids)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: floored means, or as they were if nothing is near."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts.
        total = np.zeros((k, width + 1), np.int64)
        for _, x, cluster, _ in _each_block(batches, centroids):
            for c in np.unique(cluster):
                total[c, :width] += x[cluster == c].sum(0)
                total[c, width] += (cluster == c).sum()
        used = np.flatnonzero(total[:, width])
        cells = [(int(c), d, int(total[c, d])) for c in used for d in range(width + 1)]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*cells) if cells else ([], [], []), (pa.int32(), pa.int32(), pa.int64()))], ["cluster", "dimension", "total"])

    total = np.zeros((k, width + 1), np.int64)
    for row in (blocks.mapInArrow(add, "cluster int, dimension int, total bigint")
                .groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect()):
        total[row["cluster"], row["dimension"]] = row["total"]
    counts = total[:, width:]
    return np.where(counts > 0, total[:, :width] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    width: int = WIDTH) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to the nearest of ``clusters`` centroids.

    ``vectors`` has vec_id (long) and vec (array of long); other columns are
    ignored.  Vectors that are null, hold nulls, have not ``width`` components or
    have one above 2**27 in size take no part; rows may repeat.  Centroids start
    as the vectors with the smallest SHA-256 of ``1:<vec_id>`` (rows without an
    id last, ties by the vector itself), fewer if there are fewer rows, and move
    to the floored mean of their vectors in each round.  Of equally near
    centroids the first counts.

    Returns vec_id, cluster and distance (squared) per vector, and the final
    centroids.  An empty table has neither.
    """
    prepare_python(vectors.sparkSession)
    fits = (F.size("vec") == width) & F.forall("vec", lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))
    vectors = vectors.select("vec_id", "vec").where(F.coalesce(fits, F.lit(False)))
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(first.asc_nulls_last(), "vec").limit(clusters).collect()
    centroids = np.array([row["vec"] for row in start], np.int64).reshape(len(start), width)
    blocks = _in_blocks(vectors, width)
    for _ in range(rounds if len(start) else 0):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _each_block(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), centroids


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each embedding, with the inertia and digest of its centroid."""
    rows = corpus_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    assigned, centroids = cluster_vectors(rows.select("vec_id", scaled.alias("vec")))
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return assigned.withColumns({
        "cluster_inertia": of_cluster([inertia.get(c, 0) for c in range(len(centroids))], "bigint"),
        "inertia": F.lit(sum(inertia.values())).cast("bigint"), "centroid_sha256": of_cluster(digests, "string")})
