"""Streams that answer an item once its event-time deadline has passed:
gateway acceptances that see no outcome within 20 minutes, and verification
requests that wait up to 140 seconds for their transaction id.

Each micro-batch appends its items, and the events that settle them, to tables.
The answers are derived from all stored rows at the end of a run, so an event
that arrives late, or only in a later run, still counts.  Every run writes its
answers as a new part of the table ``answers``; the part with the latest
``written_at`` holds the current ones.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.session import run_folder
from payrecon.sources import messages as M
from payrecon.sources.sinks import key_bucket, write_tables
from payrecon.streaming.common import append_new, ensure_table, read_sink, run_to_end, table_stream

S, L, TS, D, I = T.StringType(), T.LongType(), T.TimestampType(), T.DateType(), T.IntegerType()
TIMEOUT_MINUTES = 20
VERIFY_WAIT_SECONDS = 140


def week_of(ts) -> F.Column:
    """Monday of the week of a timestamp: the partition block of state tables."""
    return F.to_date(F.date_trunc("week", ts))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


@dataclass
class StateTable:
    schema: T.StructType
    keys: Sequence[str]
    partition_by: Sequence[str]


def run_deadline_stream(spark: SparkSession, stream: DataFrame, folder: str,
                        split: Callable[[DataFrame], Mapping[str, DataFrame]],
                        state: Mapping[str, StateTable],
                        evaluate: Callable[[Mapping[str, DataFrame]], DataFrame]) -> DataFrame:
    """Store the stream's rows up to the end of its input, then write and
    return the answers that follow from everything stored."""
    paths = {name: f"{folder}/{name}" for name in state}
    for name, table in state.items():
        ensure_table(spark, paths[name], table.schema, table.partition_by)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, rows in split(batch).items():
                t = state[name]
                append_new(spark, rows, paths[name], t.keys, t.schema, t.partition_by)
        finally:
            batch.unpersist()

    run_to_end(stream, f"{folder}/checkpoint", handle)
    answers = evaluate({name: read_sink(spark, paths[name], t.schema).dropDuplicates(list(t.keys))
                        for name, t in state.items()})
    part = f"written_at={_dt.datetime.now(_dt.UTC):%Y%m%dT%H%M%S%fZ}"
    write_tables(f"{folder}/answers", {part: answers})
    return read_sink(spark, f"{folder}/answers/{part}", answers.schema)


# ---------------------------------------------------------------- timeouts

ACCEPTANCES = _schema(("accept_seq", L), ("reference", S), ("trx_id", S), ("accepted_ts", TS),
                      ("deadline_ts", TS), ("deadline_week", D))
OUTCOMES = _schema(("seq", L), ("reference", S), ("outcome_ts", TS), ("event_week", D))


def split_gateway_for_timeouts(events: DataFrame, minutes: int = TIMEOUT_MINUTES
                               ) -> dict[str, DataFrame]:
    """Acceptances (responses with code '1' and a reference) and outcomes
    (callbacks of any code, closes) of a batch of gateway events."""
    deadline = F.col("event_ts") + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    acc = (M.responses(events).where((F.col("result_code") == "1")
                                     & F.col("reference").isNotNull())
           .select(F.col("seq").alias("accept_seq"), "reference", "trx_id",
                   F.col("event_ts").alias("accepted_ts"), deadline.alias("deadline_ts"),
                   week_of(deadline).alias("deadline_week")))
    callbacks = M.callbacks(events).select("seq", "reference", "event_ts")
    closes = M.requests(events, "close").select("seq", "reference", "event_ts")
    outcomes = (callbacks.unionByName(closes).where(F.col("reference").isNotNull())
                .select("seq", "reference", F.col("event_ts").alias("outcome_ts"),
                        week_of(F.col("event_ts")).alias("event_week")))
    return {"acceptances": acc, "outcomes": outcomes}


def evaluate_timeouts(tables: Mapping[str, DataFrame], minutes: int = TIMEOUT_MINUTES) -> DataFrame:
    """Acceptances that timed out: no outcome of their reference falls in
    [accepted_ts, deadline_ts].

    Time is cut into slots as long as the deadline, so that span covers the rest
    of one slot and the start of the next.  The latest outcome of the one and the
    earliest of the other decide, so no acceptance meets single outcomes.
    """
    slot = lambda ts: F.floor(F.unix_micros(ts) / (minutes * 60_000_000))
    outcomes = tables["outcomes"].groupBy("reference", slot(F.col("outcome_ts")).alias("slot")).agg(
        F.min("outcome_ts").alias("first"), F.max("outcome_ts").alias("last"))
    accepted = tables["acceptances"].withColumn("slot", slot(F.col("accepted_ts")))
    same, after = outcomes.drop("first"), outcomes.drop("last").withColumn("slot", F.col("slot") - 1)
    return (accepted.join(same, ["reference", "slot"], "left").join(after, ["reference", "slot"], "left")
            .where(~F.coalesce(F.col("last") >= F.col("accepted_ts"), F.lit(False))
                   & ~F.coalesce(F.col("first") <= F.col("deadline_ts"), F.lit(False)))
            .select("accept_seq", "reference", "trx_id", "accepted_ts", "deadline_ts"))


def stream_timeouts(spark: SparkSession, events: DataFrame, folder: str,
                    minutes: int = TIMEOUT_MINUTES) -> DataFrame:
    """Report every acceptance that sees no outcome within ``minutes``."""
    return run_deadline_stream(
        spark, events, folder, lambda b: split_gateway_for_timeouts(b, minutes),
        {"acceptances": StateTable(ACCEPTANCES, ["accept_seq"], ["deadline_week"]),
         "outcomes": StateTable(OUTCOMES, ["seq"], ["event_week"])}, lambda t: evaluate_timeouts(t, minutes))


def stream_timeouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptances with no outcome within 20 minutes of event time."""
    folder = run_folder(spark, "stream_timeouts")
    return stream_timeouts(spark, table_stream(spark, tables_dir, "gateway_events"), folder)


# ---------------------------------------------------------------- verification

REQUESTS = _schema(("seq", L), ("trx_id", S), ("event_ts", TS), ("deadline_ts", TS),
                   ("deadline_week", D))
KNOWN_IDS = _schema(("seq", L), ("trx_id", S), ("reference", S), ("event_ts", TS),
                    ("trx_bucket", I))


def split_gateway_for_verification(events: DataFrame, wait_seconds: int = VERIFY_WAIT_SECONDS
                                   ) -> dict[str, DataFrame]:
    """Verification requests and ids made known by accepting responses."""
    deadline = F.col("event_ts") + F.expr(f"INTERVAL {int(wait_seconds)} SECONDS")
    requests = M.requests(events, "verify").select(
        "seq", "trx_id", "event_ts", deadline.alias("deadline_ts"),
        week_of(deadline).alias("deadline_week"))
    known = (M.responses(events).where((F.col("result_code") == "1")
                                       & F.col("trx_id").isNotNull())
             .select("seq", "trx_id", "reference", "event_ts",
                     key_bucket(F.col("trx_id")).alias("trx_bucket")))
    return {"requests": requests, "known": known}


def evaluate_verification(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Found when an accepting response with the id is no later than the
    deadline; the earliest such response gives the reference and the time
    the request could be answered."""
    first = tables["known"].groupBy("trx_id").agg(
        F.min(F.struct(F.col("event_ts").alias("known_ts"), F.col("seq").alias("known_seq"),
                       F.col("reference").alias("known_ref"))).alias("first"))
    # If the first response of an id is too late, so are all others.
    joined = tables["requests"].join(first, "trx_id", "left").withColumn(
        "k", F.when(F.col("first.known_ts") <= F.col("deadline_ts"), F.col("first")))
    found = F.col("k").isNotNull()
    answered = (F.when(found & (F.col("k.known_ts") <= F.col("event_ts")), F.col("event_ts"))
                .when(found, F.col("k.known_ts")))
    return joined.select("seq", "trx_id", found.alias("found"),
                         F.col("k.known_ref").alias("reference"), answered.alias("answered_ts"))


def stream_verification(spark: SparkSession, events: DataFrame, folder: str,
                        wait_seconds: int = VERIFY_WAIT_SECONDS) -> DataFrame:
    """Answer each verification request once, waiting for its id to be known."""
    return run_deadline_stream(
        spark, events, folder, lambda b: split_gateway_for_verification(b, wait_seconds),
        {"requests": StateTable(REQUESTS, ["seq"], ["deadline_week"]),
         "known": StateTable(KNOWN_IDS, ["seq"], ["trx_bucket"])}, evaluate_verification)


def stream_verification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verification answers that may wait up to 140 seconds for the id."""
    folder = run_folder(spark, "stream_verification")
    return stream_verification(spark, table_stream(spark, tables_dir, "gateway_events"), folder)
