"""Stream sources, idempotent table sinks and the run loop."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.schemas import TABLES
from payrecon.session import ensure_utc
from payrecon.sources.sinks import append_new, ensure_table, read_sink
from payrecon.sources.tables import table_path

__all__ = ["append_new", "ensure_table", "read_sink", "table_stream", "folder_stream",
           "run_to_end", "max_event_time"]


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``tables_dir``: ``name.parquet``
    may be one file or a folder of them.  A missing table is an error."""
    ensure_utc(spark)
    spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, though it fits only this name: Spark streams a plain path only
    # if it is a folder.
    return reader.parquet(table_path(tables_dir, name).removesuffix("t") + "[t]")


def folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every parquet file of ``folder`` (files arrive over time)."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, checkpoint: str,
               handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available through ``handler`` and stop; a later
    call with the same checkpoint resumes after the last committed batch."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def max_event_time(batch: DataFrame, column: str):
    """Latest event time of a micro-batch (a single collected value)."""
    return batch.select(F.max(column)).first()[0]
