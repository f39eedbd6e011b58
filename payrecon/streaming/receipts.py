"""Receipts from the stream of success callbacks: one per transaction id,
for all time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.plans.gateway import first_successes
from payrecon.schemas import MONEY
from payrecon.session import run_folder
from payrecon.sources.sinks import key_bucket
from payrecon.sources.tables import read_table
from payrecon.streaming.common import append_new, ensure_table, read_sink, run_to_end, table_stream

NEW_RECEIPTS = T.StructType([
    T.StructField("trx_id", T.StringType()), T.StructField("reference", T.StringType()),
    T.StructField("amount", MONEY), T.StructField("first_seq", T.LongType()),
    T.StructField("received_ts", T.TimestampType()), T.StructField("trx_bucket", T.IntegerType())])


def stream_receipts(spark: SparkSession, events: DataFrame, stored: DataFrame, table: str,
                    checkpoint: str) -> DataFrame:
    """Append a receipt for each success-callback id that neither the stored
    receipts nor an earlier batch has; within a batch the lowest-seq event
    wins.  Later repeats never add or change a row."""
    ensure_table(spark, table, NEW_RECEIPTS, ["trx_bucket"])
    known = stored.select("trx_id").where(F.col("trx_id").isNotNull()).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = (first_successes(batch).where(F.col("trx_id") != "")
                  .join(known, "trx_id", "left_anti")
                  .select("trx_id", "reference", "amount", "first_seq",
                          F.col("first_ts").alias("received_ts"),
                          key_bucket(F.col("trx_id")).alias("trx_bucket")))
        append_new(spark, firsts, table, ["trx_id"], NEW_RECEIPTS, ["trx_bucket"])

    run_to_end(events, checkpoint, handle)
    return read_sink(spark, table, NEW_RECEIPTS).drop("trx_bucket")


def stream_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New receipts from the callback stream, one per transaction id."""
    folder = run_folder(spark, "stream_receipts")
    return stream_receipts(spark, table_stream(spark, tables_dir, "gateway_events"),
                           read_table(spark, tables_dir, "receipts", ["trx_id"]),
                           f"{folder}/table", f"{folder}/checkpoint")
