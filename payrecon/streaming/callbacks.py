"""Success callbacks recorded as they stream in, labelled late when the
payment had already failed.  Late successes become receipts too."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.schemas import TABLES
from payrecon.session import run_folder
from payrecon.sources import messages as M
from payrecon.sources.published import publish
from payrecon.sources.sinks import seq_block
from payrecon.sources.tables import read_table
from payrecon.streaming.common import append_new, ensure_table, read_sink, run_to_end, table_stream

S, L, TS = T.StringType(), T.LongType(), T.TimestampType()
RECEIPT_FIELDS = [f for f in TABLES["receipts"].fields if f.name not in ("trx_id", "reference", "flag", "received_date")]
SUCCESSES = T.StructType([T.StructField("seq", L), T.StructField("trx_id", S),
                          T.StructField("reference", S), T.StructField("event_ts", TS),
                          *RECEIPT_FIELDS, T.StructField("seq_block", L)])
FAILURES = T.StructType([T.StructField("seq", L), T.StructField("reference", S),
                         T.StructField("event_ts", TS), T.StructField("seq_block", L)])


def label_late(successes: DataFrame, failed_callbacks: DataFrame, log: DataFrame) -> DataFrame:
    """A success is late when its reference failed earlier: a failed log row
    (status 4) or a failure callback stamped before it."""
    logged = (log.where(F.col("status") == "4").groupBy("reference")
              .agg(F.min("trans_ts").alias("_failed_ts")))
    called = failed_callbacks.groupBy("reference").agg(F.min("event_ts").alias("_failed_ts"))
    first_failure = (logged.unionByName(called).groupBy("reference")
                     .agg(F.min("_failed_ts").alias("_failed_ts")))
    return (successes.join(first_failure, "reference", "left")
            .withColumn("late", F.coalesce(F.col("_failed_ts") < F.col("event_ts"), F.lit(False)))
            .drop("_failed_ts"))


def late_receipts(labelled: DataFrame) -> DataFrame:
    """One receipt per transaction id whose first success came late."""
    rest = [c for c in labelled.columns if c not in ("seq", "trx_id")]
    first = labelled.groupBy("trx_id").agg(F.min(F.struct("seq", *rest)).alias("f")).select("trx_id", "f.*")
    return first.where("late").withColumns({"flag": F.lit("0"), "received_date": F.to_date("event_ts")}).select(
        *TABLES["receipts"].fieldNames())


def late_callbacks(spark: SparkSession, events: DataFrame, log: DataFrame,
                   folder: str) -> DataFrame:
    """Record every success callback (no lateness limit, nothing dropped) and
    every failure callback; the label is computed over both tables, so a
    failure that arrives after a success still labels it."""
    succ_path, fail_path = f"{folder}/successes", f"{folder}/failures"
    ensure_table(spark, succ_path, SUCCESSES, ["seq_block"])
    ensure_table(spark, fail_path, FAILURES, ["seq_block"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        cb = M.callbacks(batch)
        block = seq_block(F.col("seq")).alias("seq_block")
        ok = cb.where(F.col("result_code") == "1").withColumn("seq_block", block)
        bad = cb.where(~F.coalesce(F.col("result_code") == "1", F.lit(False))).select(
            "seq", "reference", "event_ts", block)
        append_new(spark, ok, succ_path, ["seq"], SUCCESSES, ["seq_block"])
        append_new(spark, bad, fail_path, ["seq"], FAILURES, ["seq_block"])

    run_to_end(events, f"{folder}/checkpoint", handle)
    labelled = label_late(read_sink(spark, succ_path, SUCCESSES),
                          read_sink(spark, fail_path, FAILURES), log)
    # Each run gives all late receipts anew, as later input may correct them.
    publish(f"{folder}/late/{uuid.uuid4().hex}", {"receipts": late_receipts(labelled)})
    return labelled.select("seq", "trx_id", "reference", "event_ts", "late")


def late_callbacks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every success callback, labelled late when the payment had failed before."""
    folder = run_folder(spark, "late_callbacks")
    return late_callbacks(spark, table_stream(spark, tables_dir, "gateway_events"),
                          read_table(spark, tables_dir, "payment_log",
                                     ["reference", "status", "trans_ts"]), folder)
