"""Table sinks that are safe to retry.

Tables here are plain Parquet folders.  An append writes only rows whose key
the table does not hold yet, and Spark commits a write job's files
atomically, so re-running a step after a failure adds nothing twice.

Sink tables are partitioned by a column derived from the key (a block of the
arrival sequence, a date, or a hash bucket), so the duplicate check of a
batch reads only the partitions its own keys fall into, not the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Arrival sequences per partition block of a sink table.
SEQ_BLOCK = 1 << 20
# Hash buckets of a text key in a sink table.
KEY_BUCKETS = 64


def seq_block(seq: Column) -> Column:
    return F.floor(seq / F.lit(SEQ_BLOCK)).cast("long")


def key_bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an empty table at ``path`` if none is there yet, so readers and
    anti-joins work before the first rows arrive."""
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Write each table to ``folder/<name>``, which must not exist yet."""
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}")


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def only_partitions(table: DataFrame, values: Sequence[tuple], columns: Sequence[str]
                    ) -> DataFrame:
    """Rows of ``table`` in the listed partitions (static partition pruning)."""
    if len(columns) == 1:
        return table.where(F.col(columns[0]).isin([v[0] for v in values]))
    conds = [reduce(lambda a, b: a & b, [F.col(c) == v for c, v in zip(columns, vals)])
             for vals in values]
    return table.where(reduce(lambda a, b: a | b, conds))


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str],
               schema: T.StructType, partition_by: Sequence[str] = (),
               partitions: Sequence[tuple] | None = None) -> None:
    """Append the rows whose key ``path`` does not hold yet.

    The partitions a batch touches are listed first (their number is bounded
    by the partitioning, not by the data), and only those are read for the
    check.  Each key must map to one partition.  A caller that knows in which
    ``partitions`` its rows fall can name them, so that the rows are read once
    and need not be kept.
    """
    rows = rows.select(*schema.fieldNames())
    if partition_by and partitions is None:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [tuple(r) for r in rows.select(*partition_by).distinct().collect()]
            if touched:
                append_new(spark, rows, path, keys, schema, partition_by, touched)
        finally:
            rows.unpersist()
        return
    existing = read_sink(spark, path, schema)
    if partition_by:
        existing = only_partitions(existing, partitions, partition_by)
    fresh = rows.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    # Let adaptive execution size the output: few files per partition
    # value, and a skewed value split over several tasks.
    fresh = fresh.hint("rebalance", *partition_by)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_log(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append history rows to the log table at ``path``, partitioned by the date
    of ``trans_ts`` (1970-01-01 without one).  Events whose ``seq`` the log
    already holds add nothing, so a step can be run again."""
    dated = rows.withColumn("log_date", F.coalesce(F.to_date("trans_ts"), F.lit("1970-01-01").cast("date")))
    ensure_table(spark, path, dated.schema, ["log_date"])
    append_new(spark, dated, path, ["seq", "log_date"], dated.schema, ["log_date"])
