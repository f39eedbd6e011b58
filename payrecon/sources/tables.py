"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payrecon.schemas import TABLES
from payrecon.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    Selecting ``columns`` here lets the parquet scan read only those columns.
    """
    ensure_utc(spark)
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str]) -> DataFrame:
    """A stored table, declared schema, chosen columns, values exactly as stored."""
    return read_table(spark, root, name, columns)


def scan_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment headers: reference, db, amount and submission time."""
    return scan_table(spark, tables_dir, "payments", ["reference", "db", "amount", "trans_ts"])
