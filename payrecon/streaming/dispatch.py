"""Continuous admission and routing of ERP submissions.

Each micro-batch is decided against the stored headers plus every decision
already committed by earlier batches, so cutting the stream into different
batches, or restarting it, gives the same decisions as one batch job.
Everything that follows is appended idempotently: headers, instructions and
routes by reference and resend number, decisions and history rows by seq,
gateway documents by idempotency key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.operators.changes import latest_headers, log_rows
from payrecon.plans import admission
from payrecon.plans.dispatch import idempotency_key, instruction_payload, route_dispatch
from payrecon.schemas import TABLES
from payrecon.session import run_folder
from payrecon.sources import messages as M
from payrecon.sources.sinks import append_log, key_bucket, only_partitions
from payrecon.sources.tables import read_table
from payrecon.streaming.common import append_new, ensure_table, max_event_time, read_sink, run_to_end, table_stream

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
DECISIONS = T.StructType([T.StructField("seq", L), T.StructField("reference", S),
                          T.StructField("out_type", S), T.StructField("decision", S),
                          T.StructField("resend_no", I), T.StructField("details_dropped", I),
                          T.StructField("ref_bucket", I)])
ROUTES = T.StructType([T.StructField("reference", S), T.StructField("resend_count", I),
                       T.StructField("db", S), T.StructField("transfer_type", S),
                       T.StructField("route", S), T.StructField("ref_bucket", I)])
HEADERS = T.StructType([*TABLES["payments"].fields, T.StructField("ref_bucket", I)])
INSTRUCTIONS = T.StructType([*TABLES["instructions"].fields, T.StructField("resend_count", I), T.StructField("ref_bucket", I)])
OUTBOX = T.StructType([T.StructField("target", S), T.StructField("reference", S),
                       T.StructField("resend_count", I), T.StructField("idempotency_key", S),
                       T.StructField("payload", S), T.StructField("key_bucket", I)])


def known_headers(payments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Stored headers plus those admitted by committed decisions, as
    (reference, resend_count): a resend stores its number, a new header 0."""
    admitted = (decisions.where(F.col("decision").isin("new", "resend"))
                .select("reference", F.coalesce("resend_no", F.lit(0)).cast("int")
                        .alias("resend_count")))
    return payments.select("reference", "resend_count").unionByName(admitted)


def route_admitted(headers: DataFrame, instructions: DataFrame, tenants: DataFrame,
                   replies: DataFrame, as_of) -> DataFrame:
    """Routes of the batch's admitted payments."""
    # Only the ERP totals of this batch's payments are looked up.
    wanted = headers.select(F.col("reference").alias("lookup_key")).distinct()
    totals = (replies.where(F.col("kind") == "total")
              .join(wanted, "lookup_key", "left_semi"))
    routed = route_dispatch(headers, headers.select("reference"),
                            instructions.select("reference", "debit_amount"),
                            tenants, totals, as_of)
    return routed.select("reference", "resend_count", "db", "transfer_type", "route")


def gateway_documents(routes: DataFrame, instructions: DataFrame) -> DataFrame:
    """Gateway documents of the payments routed to 'send'."""
    target = F.lit("gateway")
    sends = (routes.where(F.col("route") == "send").select("reference", "resend_count")
             .join(instructions.drop("resend_count"), "reference", "inner"))
    return sends.select(target.alias("target"), "reference", "resend_count",
                        idempotency_key(target, F.col("reference"), F.col("resend_count"))
                        .alias("idempotency_key"), instruction_payload().alias("payload"))


def stream_dispatch(spark: SparkSession, submissions: DataFrame, payments: DataFrame,
                    receipts: DataFrame, tenants: DataFrame, replies: DataFrame,
                    folder: str, max_resends: int = admission.MAX_RESENDS) -> DataFrame:
    """Admit and route submissions as they arrive; returns all decisions.

    Below ``folder`` grow the tables ``decisions``, ``headers`` and
    ``instructions`` (each admitted version of a payment), ``log`` (history
    rows), ``routes`` and ``outbox``.
    """
    tables = {"decisions": (DECISIONS, ["seq"], ["ref_bucket"]),
              "headers": (HEADERS, ["reference", "resend_count"], ["ref_bucket"]),
              "instructions": (INSTRUCTIONS, ["reference", "resend_count"], ["ref_bucket"]),
              "routes": (ROUTES, ["reference", "resend_count"], ["ref_bucket"]),
              "outbox": (OUTBOX, ["idempotency_key"], ["target", "key_bucket"])}
    for name, (schema, _, partition_by) in tables.items():
        ensure_table(spark, f"{folder}/{name}", schema, partition_by)

    def append(name: str, rows: DataFrame, buckets: list[tuple] | None = None) -> None:
        schema, keys, partition_by = tables[name]
        bucket = key_bucket(F.col("idempotency_key" if name == "outbox" else "reference"))
        append_new(spark, rows.withColumn(partition_by[-1], bucket), f"{folder}/{name}", keys, schema, partition_by, buckets)

    def committed(name: str, buckets: list[tuple]) -> DataFrame:
        """Rows of earlier batches in the partitions of this batch's references."""
        return only_partitions(read_sink(spark, f"{folder}/{name}", tables[name][0]), buckets, ["ref_bucket"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept: list[DataFrame] = []

        def keep(rows: DataFrame) -> DataFrame:
            kept.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
            return kept[-1]

        try:
            step(keep(M.submission_bodies(batch)), keep)
        finally:
            for rows in reversed(kept):
                rows.unpersist()

    def step(parsed: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> None:
        refs = keep(parsed.select(F.when(M.admissible(parsed), F.col("b.referency")).alias("reference")).distinct())
        buckets = [tuple(r) for r in refs.select(key_bucket(F.col("reference"))).distinct().collect()]
        if not buckets:
            return
        before = committed("decisions", buckets)
        fresh = keep(parsed.join(before.select("seq"), "seq", "left_anti"))
        # Stored headers and receipts of other payments are left out before
        # anything is added up.
        mine = lambda table: table.join(refs, "reference", "left_semi")
        stored = keep(mine(payments))
        decided = keep(admission.admit_submissions(fresh, known_headers(stored, before), mine(receipts), max_resends))
        headers = keep(admission.admitted_headers(fresh, decided).drop("seq"))
        given = admission.admitted_instructions(fresh, decided).join(headers.select("reference", "resend_count"), "reference")
        as_of = max_event_time(fresh, "event_ts")
        if as_of is not None:
            routes = keep(route_admitted(headers, keep(given), tenants, replies, as_of))
            append("outbox", gateway_documents(routes, given))
            append("routes", routes, buckets)
        over = before.where("decision = 'over_cap'").select("reference").distinct()
        news = decided.where("decision <> 'over_cap'").unionByName(
            decided.where("decision = 'over_cap'").join(over, "reference", "left_anti"))
        names = [c for c in payments.columns if c in headers.columns]
        known = stored.select(names).unionByName(committed("headers", buckets).select(names)).unionByName(headers.select(names))
        append_log(spark, log_rows(admission.admission_changes(fresh, news), latest_headers(known)), f"{folder}/log")
        append("instructions", given, buckets)
        append("headers", headers, buckets)
        # Decisions are committed last: a batch retried after a failure
        # recomputes the same rows and documents, which the sinks skip.
        append("decisions", decided, buckets)

    run_to_end(submissions, f"{folder}/checkpoint", handle)
    return read_sink(spark, f"{folder}/decisions", DECISIONS).drop("ref_bucket")


def stream_dispatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions for every submission, admitted continuously from the stream."""
    folder = run_folder(spark, "stream_dispatch")
    return stream_dispatch(
        spark, table_stream(spark, tables_dir, "submissions"),
        read_table(spark, tables_dir, "payments"),
        read_table(spark, tables_dir, "receipts", ["reference"]),
        read_table(spark, tables_dir, "tenants", ["db", "cutoff_windows"]),
        read_table(spark, tables_dir, "erp_replies"), folder)
