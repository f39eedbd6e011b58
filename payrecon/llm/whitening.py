"""Whiten vectors: uncorrelated components of equal variance.

Each task reduces its centred rows to a small triangle by QR, and triangles to
one triangle in the same way.  Its singular values and vectors are those of all
rows, without a covariance matrix that would square the rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.centroids import as_matrix
from payrecon.llm.knn_join import usable
from payrecon.llm.singular import right_vectors
from payrecon.llm.staging import corpus_table, prepare_python, staged

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
# Triangles are merged in at most so many groups before the last merge.
MERGES = 1000
# Directions with less than this share of the largest deviation are rounding errors.
FLAT = 1e-10


class Centred:
    """Whole-numbered vectors less their mean, rounded only once."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, np.array(sums, np.int64)

    def times_n(self, x: np.ndarray) -> np.ndarray:
        return x * self.n - self.sums

    def rows(self, column: pa.Array) -> np.ndarray:
        return self.times_n(as_matrix(column, len(self.sums))) / self.n


def _totals(cells: DataFrame, *shape: int) -> np.ndarray:
    """Add up rows of (place, amount) from all tasks into an array of fixed size."""
    out = np.zeros(int(np.prod(shape)))
    for row in cells.groupBy("place").agg(F.sum("amount").alias("amount")).collect():
        out[row["place"]] = row["amount"]
    return out.reshape(shape)


def _triangle(fit: DataFrame, centred: Centred) -> np.ndarray:
    """The triangle R with R'R equal to the sum of all rows' outer products."""
    width = len(centred.sums)
    packed = lambda r: pa.array([r.tobytes()], pa.binary())

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            r = np.linalg.qr(np.concatenate([r, centred.rows(batch["vec"])]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([packed(r)], ["r"])

    def merge(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py()).reshape(-1, width) for x in rows["r"]]
        return pa.table({"r": packed(np.linalg.qr(np.concatenate(parts), mode="r"))})

    grouped = fit.mapInArrow(local, "r binary").groupBy(F.pmod(F.xxhash64("r"), F.lit(MERGES)))
    last = [np.frombuffer(row["r"]).reshape(-1, width) for row in grouped.applyInArrow(merge, "r binary").collect()]
    r = np.linalg.qr(np.concatenate([*last, np.zeros((width, width))]), mode="r")
    return r[:width]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on the leading components of all distinct ones.

    ``vectors`` has vec_id and vec (array of long, all of one length, no nulls);
    other columns are ignored and rows may repeat.  Mean and components come from
    each distinct vector once.  Components are numbered from 1 by falling
    variance; those in which the vectors do not differ are left out, so equal
    vectors and empty tables give no rows.

    Returns per row and component vec_id, component, n (distinct vectors),
    deviation (squared distance of n times the vector from the sum; null if 64
    bits cannot hold it), whitened, explained (the component's share of the
    variance) and identity_error (the largest difference between the covariance
    of the whitened distinct vectors and the identity).
    """
    prepare_python(vectors.sparkSession)
    vectors = vectors.select("vec_id", "vec")
    fit = staged(vectors.select("vec").distinct(), "whitening-distinct")
    n, width = fit.agg(F.count("*"), F.max(F.size("vec"))).first()
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = fit.agg(*[F.sum(F.get("vec", F.lit(i))) for i in range(width)]).first()
    centred = Centred(n, list(sums))
    values, directions = right_vectors(_triangle(fit, centred))
    variance = values ** 2 / n
    used = int((values[:components] > FLAT * max(values[0], np.abs(centred.sums / n).max())).sum())
    weights = directions[:, :used] / np.sqrt(variance[:used])
    explained = variance[:used] / (variance.sum() or 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((used + 1, used + 1))
        for batch in batches:
            w = np.column_stack([centred.rows(batch["vec"]) @ weights, np.ones(len(batch))])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "amount"])

    total = _totals(fit.mapInArrow(products, "place bigint, amount double"), used + 1, used + 1) / n
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    error = float(np.abs(covariance - np.eye(used)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = centred.times_n(as_matrix(batch["vec"], width))
            fits = (away.astype(float) ** 2).sum(1) < 2 ** 63 * (1 - 1e-12)
            whitened, rows = (away / n) @ weights, len(batch)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), used))),
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), rows)), pa.array(np.full(rows * used, n)),
                pa.array(np.repeat((away * away).sum(1), used), mask=np.repeat(~fits, used)), pa.array(whitened.ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * used, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    rows = corpus_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE) + OFFSET)
    return whiten(rows.select("vec_id", scaled.alias("vec")))
