"""Several tables that change together.

A run writes its tables to a folder of its own and, when all are complete, a
small marker table.  Readers only look at folders with a marker, so they see
all changes of a run or none, and a run that stops midway changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.sources.sinks import write_tables

MARKER = "published"
MARKER_SCHEMA = "run string, published_at timestamp"


def stored(folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Write a table of a run and read it back, so that it is computed once."""
    write_tables(folder, {name: rows})
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def publish(folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Write the last tables of the run in ``folder``, then its marker."""
    write_tables(folder, tables)
    spark = next(iter(tables.values())).sparkSession
    run = folder.rstrip("/").rsplit("/", 1)[-1]
    mark = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("published_at"))
    write_tables(folder, {MARKER: mark.coalesce(1)})


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the run below ``root`` that was published last, if any was."""
    try:
        marks = spark.read.schema(MARKER_SCHEMA).parquet(f"{root}/*/{MARKER}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    last = marks.agg(F.max(F.struct("published_at", "run"))["run"]).first()[0]
    return last and f"{root}/{last}"


def read_published(spark: SparkSession, root: str, name: str, otherwise: DataFrame) -> DataFrame:
    """Table ``name`` as the last published run below ``root`` left it, or
    ``otherwise`` (which also gives the schema) before the first one."""
    run = latest_run(spark, root)
    return spark.read.schema(otherwise.schema).parquet(f"{run}/{name}") if run else otherwise
