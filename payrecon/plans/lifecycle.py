"""Payment lifecycle: the current state of each payment derived from its
events, and the transport-timeout log.

State codes: '1' submitted, '3' resubmitted, '2' accepted by the gateway,
'0' paid or closed, '4' failed.  The current state is that of the latest
state-changing event (event time, then source order, then arrival order).

Everything that decides it fits in a small summary per payment, and summaries
of any parts of the events can be merged.  So a payment with a very long
history is reduced by many tasks, and a stream may cut its input anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.operators.keyed import earlier_counts
from payrecon.plans.admission import MAX_RESENDS, stored_resends
from payrecon.session import run_folder
from payrecon.sources import messages as M
from payrecon.sources.sinks import write_tables
from payrecon.sources.tables import read_table

STATE_LABELS = {"1": "submitted", "3": "resubmitted", "2": "accepted", "0": "paid",
                "4": "failed"}
# Order of sources for events stamped at the same instant.
SOURCE_RANK = {"submission": 0, "response": 1, "callback": 2, "close": 3}
MAX_SEND_TIMEOUTS = 5
CHANGE = "struct<event_ts:timestamp,rank:int,seq:bigint,status:string,code:string>"


def state_label(code) -> F.Column:
    expr = F.lit(None).cast("string")
    for k, v in STATE_LABELS.items():
        expr = F.when(code == k, F.lit(v)).otherwise(expr)
    return expr


def submission_events(submissions: DataFrame) -> DataFrame:
    """Admissible submissions as lifecycle events.  What they change is only
    known once all submissions of the payment are (``current_states``)."""
    parsed = M.submission_bodies(submissions)
    null = F.lit(None).cast("string")
    return parsed.where(M.admissible(parsed)).select(
        F.col("b.referency").alias("reference"), "event_ts", F.lit(SOURCE_RANK["submission"]).alias("rank"), "seq",
        null.alias("status"), null.alias("code"), null.alias("trx_id"), F.lit(False).alias("paid"),
        F.coalesce(F.col("b.paymentOutType") == "OUT", F.lit(False)).alias("first_send"))


def gateway_changes(events: DataFrame) -> DataFrame:
    """What responses, callbacks and closes change, each body parsed once.
    Malformed bodies and responses with an unknown code change nothing."""
    known = events.where(F.col("kind").isin("response", "callback", "close"))
    kind, g = F.col("kind"), F.col("g")
    response, callback = kind == "response", kind == "callback"
    result, ok = g["resultCode"], F.coalesce(g["resultCode"] == "1", F.lit(False))
    rank = F.when(response, SOURCE_RANK["response"]).when(callback, SOURCE_RANK["callback"]).otherwise(SOURCE_RANK["close"])
    reference = F.when(response, F.col("ref_column")).when(callback, g["customerReffNumber"]).otherwise(g["referency"])
    return M.gateway_bodies(known).where(F.col("valid") & (~response | F.coalesce(result.isin("1", "0"), F.lit(False)))).select(
        reference.alias("reference"), "event_ts", rank.alias("rank"), "seq",
        F.when(response & ok, "2").when((callback & ok) | (kind == "close"), "0").otherwise("4").alias("status"),
        F.when(response & ~ok, g["errorCode"]).when(callback, F.when(ok, "").otherwise(result)).alias("code"),
        F.when(response & ok, g["data"]["trxId"]).when(callback & (g["trxId"] != ""), g["trxId"]).alias("trx_id"),
        ((callback & ok) | (kind == "close")).alias("paid"), F.lit(None).cast("boolean").alias("first_send"))


def lifecycle_events(submissions: DataFrame, events: DataFrame) -> DataFrame:
    """Every event that may change a payment: reference, event_ts, rank, seq,
    status and code (NULL for submissions), trx_id, paid, and first_send (of
    submissions only)."""
    both = submission_events(submissions).unionByName(gateway_changes(events))
    return both.where(F.col("reference").isNotNull())


def summaries(events: DataFrame) -> DataFrame:
    """One mergeable summary per payment."""
    changing = F.when(F.col("status").isNotNull(), F.struct("event_ts", "rank", "seq", "status", "code"))
    last_id = F.when(F.col("trx_id").isNotNull(), F.struct("event_ts", "rank", "seq", "trx_id"))
    return events.groupBy("reference").agg(
        F.max(changing).alias("last"), F.max(last_id).alias("id"), F.bool_or("paid").alias("paid"),
        F.count(F.lit(1)).alias("events"), F.max("event_ts").alias("last_event_ts"))


def merged_summaries(parts: DataFrame) -> DataFrame:
    """Summaries of the same payments from several parts of the events as one."""
    return parts.groupBy("reference").agg(
        F.max("last").alias("last"), F.max("id").alias("id"), F.bool_or("paid").alias("paid"),
        F.sum("events").alias("events"), F.max("last_event_ts").alias("last_event_ts"))


def deciding_submissions(events: DataFrame, max_resends: int = MAX_RESENDS) -> DataFrame:
    """The submissions that can be admitted, whatever else is known: the first
    first-send and the first ``max_resends`` others of each payment.  Taking them
    of parts, and then of those, gives the same rows."""
    place = F.row_number().over(Window.partitionBy("reference", "first_send").orderBy("seq"))
    return (events.where(F.col("first_send").isNotNull()).select("reference", "first_send", "seq", "event_ts")
            .withColumn("place", place).where(F.col("place") <= max(1, max_resends))
            .where(~F.col("first_send") | (F.col("place") == 1)).drop("place"))


def current_states(summary: DataFrame, deciding: DataFrame, payments: DataFrame, receipts: DataFrame,
                   max_resends: int = MAX_RESENDS) -> DataFrame:
    """Current state per payment from its summary and its deciding submissions.

    As in admission, a payment with a receipt admits nothing, a first send only
    counts if nothing was admitted before, and resends up to the cap.
    """
    sent = F.struct("seq", "event_ts")
    submitted = deciding.groupBy("reference").agg(
        F.min(F.when(F.col("first_send"), sent)).alias("first"),
        F.array_sort(F.collect_list(F.when(~F.col("first_send"), sent))).alias("others"))
    receipted = (receipts.select("reference").where(F.col("reference").isNotNull()).distinct()
                 .withColumn("has_receipt", F.lit(True)))
    stored, has_receipt = F.coalesce("stored_resends", F.lit(0)), F.coalesce("has_receipt", F.lit(False))
    room = F.when(has_receipt, 0).otherwise(F.greatest(F.lit(max_resends) - stored, F.lit(0)))
    admitted = F.coalesce(F.slice("others", F.lit(1), room), F.array().cast("array<struct<seq:bigint,event_ts:timestamp>>"))
    joined = (summary.join(submitted, "reference", "left").join(stored_resends(payments), "reference", "left")
              .join(receipted, "reference", "left").withColumn("admitted", admitted))
    is_new = (F.col("first").isNotNull() & F.col("has_header").isNull() & ~has_receipt
              & F.coalesce(F.col("first.seq") < F.get("admitted", F.lit(0))["seq"], F.lit(True)))
    change = lambda at, status: F.struct(at["event_ts"], F.lit(SOURCE_RANK["submission"]), at["seq"], F.lit(status),
                                         F.lit(None).cast("string")).cast(CHANGE)
    last = F.greatest(F.col("last").cast(CHANGE), F.when(is_new, change(F.col("first"), "1")),
                      F.array_max(F.transform("admitted", lambda x: change(x, "3"))))
    return joined.withColumn("last", last).select(
        "reference", F.col("last.status").alias("status"), state_label(F.col("last.status")).alias("state"),
        F.col("last.code").alias("error_code"), F.col("id.trx_id").alias("trx_id"),
        (stored + F.size("admitted")).cast("int").alias("resend_count"),
        (F.coalesce("paid", F.lit(False)) | has_receipt).alias("paid"), "events", "last_event_ts",
        F.col("last.event_ts").alias("last_change_ts"))


def replay_lifecycle(submissions: DataFrame, events: DataFrame, payments: DataFrame,
                     receipts: DataFrame, max_resends: int = MAX_RESENDS) -> DataFrame:
    """Current state per reference from its ordered events."""
    return replayed(lifecycle_events(submissions, events), payments, receipts, max_resends)


def replayed(events: DataFrame, payments: DataFrame, receipts: DataFrame, max_resends: int = MAX_RESENDS) -> DataFrame:
    """Current state per reference from typed events."""
    states = current_states(summaries(events), deciding_submissions(events, max_resends), payments, receipts, max_resends)
    return states.drop("last_change_ts")


def replay_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's state after replaying submissions, responses, callbacks and
    closes.  The typed events are stored first, so each body is parsed once."""
    events = lifecycle_events(read_table(spark, tables_dir, "submissions"),
                              read_table(spark, tables_dir, "gateway_events"))
    folder = run_folder(spark, "lifecycle")
    write_tables(folder, {"events": events})
    return replayed(spark.read.schema(events.schema).parquet(f"{folder}/events"),
                    read_table(spark, tables_dir, "payments", ["reference", "resend_count"]),
                    read_table(spark, tables_dir, "receipts", ["reference"]))


def send_timeouts(failures: DataFrame) -> DataFrame:
    """Failed tries that timed out, as seq, reference and trans_ts.  A try that
    was reported again under a later seq counts once."""
    return (failures.where("cause = 'timeout'").groupBy("send_id", "attempt", "reference")
            .agg(F.min("seq").alias("seq"), F.min("failed_ts").alias("trans_ts"))
            .select("seq", "reference", "trans_ts"))


def record_send_timeouts(payments: DataFrame, log: DataFrame, failures: DataFrame,
                         cap: int = MAX_SEND_TIMEOUTS) -> DataFrame:
    """'RTO' log rows for transport failures, numbered per reference after the
    RTO rows already logged, while fewer than ``cap`` exist; the one reaching
    the cap also fails the header (interfacing 1, success N).

    ``failures`` holds seq, reference and trans_ts of each failed send.
    """
    logged = (log.where(F.col("error_code") == "RTO").select("seq", "reference").distinct()
              .groupBy("reference").agg(F.count(F.lit(1)).alias("logged_rto")))
    numbered = earlier_counts(failures, ["reference"], "seq", {"earlier": F.lit(True)})
    headers = payments.select("reference").where(F.col("reference").isNotNull()).distinct()
    out = (numbered.join(logged, "reference", "left").join(headers, "reference", "left_semi")
           .withColumn("rto_no", (F.coalesce("logged_rto", F.lit(0)) + F.col("earlier") + 1)
                       .cast("int"))
           .where(F.col("rto_no") <= cap))
    return out.select("reference", "seq", "trans_ts", "rto_no", F.lit("4").alias("log_status"),
                      F.lit("RTO").alias("error_code"),
                      (F.col("rto_no") == cap).alias("fails_header"))


def record_send_timeouts_job(spark: SparkSession, tables_dir: str,
                             cap: int = MAX_SEND_TIMEOUTS) -> DataFrame:
    """RTO log rows for sends that timed out, at most five per reference."""
    log = read_table(spark, tables_dir, "payment_log", ["seq", "reference", "error_code"])
    return record_send_timeouts(read_table(spark, tables_dir, "payments", ["reference"]), log,
                                send_timeouts(read_table(spark, tables_dir, "send_failures")), cap)
