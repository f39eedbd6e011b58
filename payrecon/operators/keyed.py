"""Keyed picks and snapshot updates for tables without in-place UPDATE.

Each update returns the next snapshot of a table as a DataFrame; writing it
to a new location is left to the sinks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key per bucket of the ordering column; bounds the size of any
# window partition so that a key holding a large share of the rows is split
# across many tasks.
DEFAULT_BUCKET_WIDTH = 1 << 20


def earlier_counts(df: DataFrame, keys: Sequence[str], order: str,
                   flags: Mapping[str, Column],
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add, per flag, the number of earlier rows of the same key (by ``order``,
    a unique integer such as an arrival sequence) for which the flag holds.

    Computed in two levels so no single task sees all rows of a hot key:
    per (key, bucket of ``order``) totals are summed over earlier buckets,
    then a window inside each (key, bucket) adds the earlier rows of that
    bucket.
    """
    keys = list(keys)
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    marked = df.withColumn("_bucket", bucket)
    for name, cond in flags.items():
        marked = marked.withColumn(f"_f_{name}", F.coalesce(cond, F.lit(False)).cast("long"))
    totals = (marked.groupBy(*keys, "_bucket")
              .agg(*[F.sum(f"_f_{n}").alias(f"_t_{n}") for n in flags]))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in flags])
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    out = marked.join(offsets, [*keys, "_bucket"], "inner")
    for name in flags:
        out = out.withColumn(name, (F.col(f"_o_{name}") + F.coalesce(
            F.sum(f"_f_{name}").over(within), F.lit(0))).cast("long"))
    helpers = ["_bucket"] + [f"_{p}_{n}" for n in flags for p in ("f", "o")]
    return out.drop(*helpers)


def numbered(df: DataFrame, key: str, order: Sequence[str], name: str, folder: str) -> DataFrame:
    """Number the rows of each key from 1 by ``order`` (a total order within it).

    Rows are dealt into sorted ranges of key and order, so one key may fill many
    ranges; a row's number is its place in its range plus the rows that the key
    has in earlier ranges.  The ranges are stored as ``folder``/ranges, because
    dealing them again might cut them elsewhere.
    """
    path = f"{folder}/ranges"
    dealt = df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    dealt.write.parquet(path)
    dealt = df.sparkSession.read.schema(dealt.schema).parquet(path)
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (dealt.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_rows"))
               .select(F.col(key).alias("_key"), F.col("_range").alias("_at"),
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_earlier")))
    place = F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order))
    return (dealt.withColumn("_place", place)
            .join(earlier, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")))
            .select(*df.columns, (F.col("_place") + F.col("_earlier")).cast("int").alias(name)))


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                  payload: Sequence[str] = (), count_as: str | None = None,
                  descending: bool = False) -> DataFrame:
    """One row per key: the first by ``order`` ascending with NULLs last
    (``descending`` picks the greatest, NULLs still last).

    Written as a min/max over a struct, an aggregation with map-side partial
    combine: a key holding a large share of the rows is reduced before the
    shuffle instead of landing whole in one task, as a window would.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = []
    for i, c in enumerate(order):
        null_rank = F.col(c).isNull() if not descending else F.col(c).isNotNull()
        fields += [null_rank.alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    rest = [c for c in payload if c not in order and c not in keys]
    pick = (F.max if descending else F.min)(F.struct(*fields, *[F.col(c) for c in rest]))
    aggs = [pick.alias("_pick")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"_pick._v{i}").alias(c) for i, c in enumerate(order)]
    cols += [F.col(f"_pick.{c}").alias(c) for c in rest]
    return out.select(*keys, *cols, *([count_as] if count_as else []))


def insert_if_absent(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Next snapshot: the table unchanged plus rows whose key it lacks
    (``rows`` must already hold one row per key)."""
    new = rows.join(table.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return table.unionByName(new, allowMissingColumns=True)


def replace_by_key(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Next snapshot: every table row of a key present in ``rows`` is replaced by
    that key's row (``rows`` holds one row per key)."""
    kept = table.join(rows.select(key).distinct(), key, "left_anti")
    return kept.unionByName(rows, allowMissingColumns=True)


def update_by_key(table: DataFrame, changes: DataFrame, key: str,
                  columns: Sequence[str]) -> DataFrame:
    """Next snapshot: for rows whose key has a change, set ``columns`` from it
    (a NULL in a change column keeps the stored value); other rows and
    columns stay.  ``changes`` holds one row per key and a boolean ``_hit``
    is not needed by callers."""
    renamed = changes.select(key, F.lit(True).alias("_hit"),
                             *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = table.join(renamed, key, "left")
    for c in columns:
        joined = joined.withColumn(
            c, F.when(F.col("_hit"), F.coalesce(F.col(f"_new_{c}"), F.col(c))).otherwise(F.col(c)))
    return joined.select(*table.columns)
