"""Exact top-k search by inner product: a Voronoi join.

Vectors are grouped by their nearest pivot.  A summary of each group (its
radius and its members nearest to the pivot) bounds the scores that a query can
reach there from above, and the k-th best score it will surely reach from
below.  A query is sent only to groups that can still hold one of its k best;
each group is searched on its own, and the partial answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.llm.staging import corpus_table, prepare_python, staged

PIVOTS = 128
# Vectors and queries that one task compares at a time.
BLOCK = 8192
CHUNK = 512
SCALE = 256
HIT = "query_id bigint, vec_id bigint, score double"


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Components as whole numbers, so that inner products are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: Column) -> Column:
    """Neither null nor empty, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _assign(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot and its distance to it."""
    squares = (pivots ** 2).sum(1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = _matrix(frame["vec"], pivots.shape[1])
            cell = (squares - 2 * x @ pivots.T).argmin(1) if len(x) else np.zeros(0, int)
            yield frame.assign(cell=cell, dist=np.sqrt(((x - pivots[cell]) ** 2).sum(1)))

    return vectors.mapInPandas(run, "vec_id bigint, vec array<double>, is_query boolean, cell int, dist double")


def _route(queries: DataFrame, pivots: np.ndarray, near: pd.DataFrame, k: int) -> DataFrame:
    """Send each query to the groups that may hold one of its k best."""
    radius = near.groupby("cell")["radius"].first()
    cells = radius.index.to_numpy()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), CHUNK):
                part = frame.iloc[at:at + CHUNK]
                q = _matrix(part["vec"], pivots.shape[1])
                norm, dots = np.sqrt((q ** 2).sum(1))[:, None], q @ pivots.T
                # One more than k, as the query itself may be among them.
                sure = dots[:, near["cell"]] - norm * near["dist"].to_numpy()
                least = (np.partition(sure, -k - 1, 1)[:, -k - 1] if sure.shape[1] > k
                         else np.full(len(q), -np.inf))
                most = dots[:, cells] + norm * radius.to_numpy()
                slack = 1e-9 * (1 + np.abs(most))
                who, where = np.nonzero(most + slack >= least[:, None])
                yield pd.DataFrame({"cell": cells[where], "query_id": part["vec_id"].to_numpy()[who],
                                    "vec": part["vec"].to_numpy()[who]})

    return queries.mapInPandas(run, "cell int, query_id bigint, vec array<double>")


def _best(k: int, width: int):
    def run(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The k best of one block of vectors for each query."""
        if data.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        data = data.sort_values("vec_id")
        ids, x, found = data["vec_id"].to_numpy(), _matrix(data["vec"], width).T, []
        for at in range(0, len(queries), CHUNK):
            part = queries.iloc[at:at + CHUNK]
            scores = _matrix(part["vec"], width) @ x
            own = part["query_id"].to_numpy()
            scores[own[:, None] == ids] = -np.inf
            # Stable, so of equal scores the smaller id comes first.
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best = np.take_along_axis(scores, top, 1).ravel()
            found.append(pd.DataFrame({"query_id": np.repeat(own, top.shape[1]), "vec_id": ids[top].ravel(),
                                       "score": best})[best > -np.inf])
        return pd.concat(found)
    return run


def top_k(vectors: DataFrame, k: int = 5, n_pivots: int = PIVOTS) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    ``vectors`` has vec_id (long), vec (array of double) and is_query.  All
    vectors but those with the query's own id are candidates; ties go to the
    smaller id.  Vectors that are not ``usable`` and rows without an id take no
    part.  Returns query_id, rank (from 1), vec_id, score; queries without
    candidates have no rows.  Scores are exact for whole components as long as
    they stay below 2**53.
    """
    prepare_python(vectors.sparkSession)
    vectors = (vectors.where(usable(F.col("vec")) & F.col("vec_id").isNotNull())
               .select("vec_id", "vec", F.coalesce("is_query", F.lit(False)).alias("is_query")))
    chosen = [r[0] for r in vectors.select("vec").distinct().orderBy(F.xxhash64("vec"), "vec")
              .limit(n_pivots).collect()]
    width = vectors.agg(F.max(F.size("vec"))).first()[0] or 1
    pivots = _matrix(chosen or [[0.0]], width)
    cells = staged(_assign(vectors, pivots), "knn-cells")

    by_distance = Window.partitionBy("cell").orderBy("dist")
    nearest = cells.select("cell", "dist", F.row_number().over(by_distance).alias("place")).where(F.col("place") <= k + 1)
    radius = cells.groupBy("cell").agg(F.max("dist").alias("radius"), F.count("*").alias("members"))
    near = nearest.join(radius, "cell").toPandas()
    routed = staged(_route(cells.where("is_query"), pivots, near, k), "knn-queries")

    # Large groups are searched in blocks; each query visits every block, and a
    # group with many queries takes them in several lots.
    blocks = {int(c): -(-int(m) // BLOCK) for c, m in zip(near["cell"], near["members"])}
    lots = {r["cell"]: -(-r["n"] // BLOCK) for r in routed.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    number = lambda counts: F.get(F.array(*[F.lit(counts.get(c, 1)) for c in range(len(pivots))]), F.col("cell"))
    every = lambda counts: F.explode(F.sequence(F.lit(0), number(counts) - 1))
    one = lambda counts, key: F.pmod(F.xxhash64(key), number(counts)).cast("int")
    data = cells.select("cell", "vec_id", "vec", one(blocks, "vec_id").alias("block"), every(lots).alias("lot"))
    asked = routed.select("cell", "query_id", "vec", one(lots, "query_id").alias("lot"), every(blocks).alias("block"))
    keys = ["cell", "block", "lot"]
    hits = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_best(k, width), HIT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = corpus_table(spark, tables_dir, "embeddings")
    vectors = (rows.where(usable(F.col("embedding")))
               .select("vec_id", scaled(F.col("embedding")).alias("vec"), (F.col("vec_id") % 50 == 0).alias("is_query")))
    return top_k(vectors).withColumn("score", F.col("score").cast("long"))
