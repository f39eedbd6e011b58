"""Each payment's lifecycle state kept continuously from the event streams.

A micro-batch is reduced to a summary per payment and the few submissions that
can decide anything; both are stored by batch.  Stored parts merge into the
current states in any grouping, so the answer does not depend on how the input
was cut, and no task ever holds all events of a payment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.plans import lifecycle as L
from payrecon.plans.admission import MAX_RESENDS
from payrecon.session import run_folder
from payrecon.sources.tables import read_table
from payrecon.streaming.common import max_event_time, run_to_end, table_stream

TIMEOUT_MINUTES = 20


def with_timeouts(states: DataFrame, now: datetime | None, minutes: int = TIMEOUT_MINUTES) -> DataFrame:
    """States in which an acceptance that nothing followed for ``minutes`` up to
    ``now`` has failed."""
    waited = F.timestamp_diff("SECOND", F.col("last_change_ts"), F.lit(now)) > minutes * 60
    late = F.coalesce((F.col("status") == "2") & waited, F.lit(False))
    return states.select(
        "reference", F.when(late, "4").otherwise(F.col("status")).alias("status"),
        F.when(late, "EOD").otherwise(F.col("error_code")).alias("code"), "trx_id", "resend_count", "paid",
        late.alias("timed_out"), "events", "last_change_ts")


def stream_lifecycle(spark: SparkSession, submissions: DataFrame, events: DataFrame,
                     payments: DataFrame, receipts: DataFrame, folder: str,
                     max_resends: int = MAX_RESENDS) -> DataFrame:
    """Run the lifecycle stream to the end of its input; returns the state of
    each reference after all events read so far, in this run or earlier ones.

    There is no watermark, so events count however late they arrive.  A batch
    that is run again after a failure replaces what it had written.
    """
    merged = L.lifecycle_events(submissions, events)
    parts = {"summaries": L.summaries(merged).schema, "deciding": merged.select("reference", "first_send", "seq", "event_ts").schema}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, rows in (("summaries", L.summaries(batch)), ("deciding", L.deciding_submissions(batch, max_resends))):
                rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    run_to_end(merged, f"{folder}/checkpoint", handle)
    stored = {}
    for name, schema in parts.items():
        # A first run without input has written nothing yet.
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}/batch=-1")
        stored[name] = spark.read.schema(schema).parquet(f"{folder}/{name}")
    summary = L.merged_summaries(stored["summaries"])
    states = L.current_states(summary, L.deciding_submissions(stored["deciding"], max_resends), payments, receipts, max_resends)
    return with_timeouts(states, max_event_time(stored["summaries"], "last_event_ts"))


def stream_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle state, resend count and timeout of every payment, from streams."""
    folder = run_folder(spark, "stream_lifecycle")
    return stream_lifecycle(
        spark, table_stream(spark, tables_dir, "submissions"),
        table_stream(spark, tables_dir, "gateway_events"),
        read_table(spark, tables_dir, "payments", ["reference", "resend_count"]),
        read_table(spark, tables_dir, "receipts", ["reference"]), folder)
