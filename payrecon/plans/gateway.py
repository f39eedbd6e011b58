"""Applying gateway traffic: send responses, callbacks, manual closes, receipt
flags and verification requests.

Every lookup of a header or receipt is an equi-join over all events at once;
per-key aggregates (first success per transaction id, latest response per
reference) are aggregations with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.functions.times import hms, ymd
from payrecon.operators import keyed as K
from payrecon.operators.changes import latest_headers, log_rows
from payrecon.session import run_folder
from payrecon.sources import messages as M
from payrecon.sources.published import publish
from payrecon.sources.sinks import append_log, write_tables
from payrecon.sources.tables import read_table


def parse_gateway_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of all gateway traffic; invalid bodies have valid false and
    are also written to a table ``rejects``."""
    events = read_table(spark, tables_dir, "gateway_events")
    write_tables(run_folder(spark, "gateway-messages"), {"rejects": malformed_gateway_events(events)})
    return M.parse_gateway_messages(events)


def malformed_gateway_events(events: DataFrame) -> DataFrame:
    """Reject table: gateway events whose body is not a JSON object."""
    return events.where(~M.is_json_object(F.col("body")))


def flatten_result_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of every ERP lookup result set."""
    return M.flatten_result_sets(read_table(spark, tables_dir, "erp_replies"))


def _header_references(payments: DataFrame) -> DataFrame:
    return payments.select("reference").where(F.col("reference").isNotNull()).distinct()


# ---------------------------------------------------------------- responses

def apply_responses(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Status change per send response whose reference has a header:
    code '1' accepts (status 2, success Y), code '0' fails (status 4, success N)."""
    resp = M.responses(events).join(_header_references(payments), "reference", "left_semi")
    code = F.col("result_code")
    new_status = F.when(code == "1", F.lit("2")).when(code == "0", F.lit("4"))
    return resp.select(
        "seq", "reference", "result_code", F.coalesce("trx_id", F.lit("")).alias("trx_id"),
        new_status.alias("new_status"),
        F.when(new_status == "2", F.lit("Y")).when(new_status == "4", F.lit("N")).alias("success"),
        F.when(new_status == "4", F.col("error_code")).alias("error_code"))


def record_responses(events: DataFrame, payments: DataFrame, folder: str) -> None:
    """Carry out what the responses change.

    Writes below ``folder`` the next headers (``payments``), the responses with
    an unknown result code (``rejects``) and one history row per applied
    response (``log``), which ``append_log`` adds to the stored history.
    """
    accepted = F.col("result_code") == "1"
    changes = latest_decisive_responses(events).select(
        "reference", F.lit("1").alias("interfacing"),
        F.when(accepted, "Y").otherwise("N").alias("success"),
        F.when(accepted, F.coalesce("new_trx_id", F.lit(""))).alias("trx_id"))
    headers = K.update_by_key(payments, changes, "reference", ["interfacing", "success", "trx_id"])
    write_tables(folder, {"payments": headers, "rejects": unknown_responses(events)})
    status = F.when(F.col("result_code") == "1", "2").when(F.col("result_code") == "0", "4")
    applied = M.responses(events).where(status.isNotNull()).select(
        "seq", "reference", F.col("event_ts").alias("trans_ts"), status.alias("status"),
        F.col("message").alias("reason"),
        F.when(status == "4", F.col("error_code")).otherwise(F.lit("")).alias("error_code"))
    publish(folder, {"log": log_rows(applied, latest_headers(headers))})


def apply_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header status changes caused by the gateway's send responses, which are
    also carried out in tables of this run."""
    events = read_table(spark, tables_dir, "gateway_events")
    payments = read_table(spark, tables_dir, "payments")
    record_responses(events, payments, run_folder(spark, "responses"))
    return apply_responses(events, payments)


def unknown_responses(events: DataFrame) -> DataFrame:
    """Reject table: responses with a result code other than '1' or '0'."""
    return M.responses(events).where(~F.coalesce(F.col("result_code").isin("1", "0"),
                                                 F.lit(False)))


def latest_decisive_responses(events: DataFrame) -> DataFrame:
    """Per reference, the highest-seq response with result code '1' or '0'."""
    latest = F.max(F.struct("seq", "result_code", "trx_id"))
    return (M.responses(events).where(F.col("result_code").isin("1", "0"))
            .groupBy("reference").agg(latest.alias("r"))
            .select("reference", "r.result_code", F.col("r.trx_id").alias("new_trx_id")))


def update_by_key(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Next headers after responses: interfacing 1, success Y and the new id
    on acceptance; interfacing 1 and success N on rejection."""
    changed = payments.join(latest_decisive_responses(events), "reference", "left")
    code = F.col("result_code")
    hit = code.isNotNull()
    return changed.select(
        "reference", "db", "amount",
        F.when(code == "1", F.col("new_trx_id")).otherwise(F.col("trx_id")).alias("trx_id"),
        F.when(hit, F.lit("1")).otherwise(F.col("interfacing")).alias("interfacing"),
        F.when(code == "1", F.lit("Y")).when(code == "0", F.lit("N"))
        .otherwise(F.col("success")).alias("success"))


def update_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment headers with the latest decisive send response applied."""
    return update_by_key(
        read_table(spark, tables_dir, "payments",
                   ["reference", "db", "amount", "trx_id", "interfacing", "success"]),
        read_table(spark, tables_dir, "gateway_events"))


# ---------------------------------------------------------------- callbacks

def first_successes(events: DataFrame) -> DataFrame:
    """Per transaction id (including ''), the lowest-seq success callback."""
    cb = M.callbacks(events).where(F.col("result_code") == "1")
    first = F.min(F.struct("seq", "event_ts", "reference", "amount"))
    return (cb.groupBy("trx_id").agg(first.alias("f"), F.count(F.lit(1)).alias("events"))
            .select("trx_id", F.col("f.seq").alias("first_seq"),
                    F.col("f.event_ts").alias("first_ts"),
                    F.col("f.reference").alias("reference"), F.col("f.amount").alias("amount"),
                    "events"))


def apply_callbacks(events: DataFrame, payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Outcome per callback: the first success of an unstored id makes a
    receipt, later ones repeat; any other code fails the payment."""
    cb = M.callbacks(events)
    stored = receipts.select("trx_id").distinct().withColumn("stored", F.lit(True))
    firsts = first_successes(events).select("trx_id", "first_seq")
    headers = _header_references(payments).withColumn("has_header", F.lit(True))
    joined = (cb.join(stored, "trx_id", "left").join(firsts, "trx_id", "left")
              .join(headers, "reference", "left"))
    success = F.col("result_code") == "1"
    is_receipt = success & F.col("stored").isNull() & (F.col("seq") == F.col("first_seq"))
    outcome = (F.when(is_receipt, F.lit("receipt")).when(success, F.lit("repeat"))
               .otherwise(F.lit("failed")))
    return joined.select("seq", "trx_id", "reference", "result_code", "amount",
                         F.coalesce("has_header", F.lit(False)).alias("has_header"),
                         outcome.alias("outcome"))


def record_callbacks(events: DataFrame, payments: DataFrame, receipts: DataFrame, folder: str
                     ) -> None:
    """Carry out what the callbacks change.

    Writes below ``folder`` the next headers (``payments``) and ``receipts``,
    the payments whose ERP lines need a patch (``patch_queue``), callbacks with
    malformed bodies (``rejects``) and a history row per callback with a header
    (``log``).
    """
    cb = M.callbacks(events)
    failed = ~F.coalesce(F.col("result_code") == "1", F.lit(False))
    last_id = F.max(F.when(F.col("trx_id") != "", F.struct("seq", "trx_id")))
    changes = cb.where(failed).groupBy("reference").agg(last_id["trx_id"].alias("trx_id")).select(
        "reference", F.lit("1").alias("interfacing"), F.lit("N").alias("success"), "trx_id")
    headers = K.update_by_key(payments, changes, "reference", ["interfacing", "success", "trx_id"])
    first = F.min(F.struct("seq", *[c for c in cb.columns if c not in ("seq", "trx_id")]))
    new = (cb.where(~failed).groupBy("trx_id").agg(first.alias("f")).select("trx_id", "f.*")
           .withColumns({"received_date": F.to_date("event_ts"), "flag": F.lit("0")})
           .select(*[c for c in receipts.columns]))
    write_tables(folder, {
        "payments": headers,
        "receipts": K.insert_if_absent(receipts, new, "trx_id"),
        "patch_queue": payments.join(cb.select("reference"), "reference", "left_semi")
                       .select("db", "reference", "out_type").distinct(),
        "rejects": malformed_gateway_events(events.where(F.col("kind") == "callback"))})
    publish(folder, {"log": callback_log_rows(events, payments)})


def apply_callbacks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each gateway callback does: new receipt, repeat, or failure.  The
    changes are also carried out in tables of this run."""
    events, payments, receipts = (read_table(spark, tables_dir, t)
                                  for t in ("gateway_events", "payments", "receipts"))
    record_callbacks(events, payments, receipts, run_folder(spark, "callbacks"))
    return apply_callbacks(events, payments, receipts)


def insert_receipts(receipts: DataFrame, events: DataFrame) -> DataFrame:
    """Next receipts snapshot: stored rows unchanged plus one row per success
    callback id not yet stored (its lowest-seq event; first write wins)."""
    new = (first_successes(events).where(F.col("trx_id") != "")
           .join(receipts.select("trx_id").distinct(), "trx_id", "left_anti")
           .select("trx_id", "reference", "amount",
                   F.to_date("first_ts").alias("received_date"),
                   F.lit("new").alias("source")))
    stored = receipts.select("trx_id", "reference", "amount", "received_date",
                             F.lit("stored").alias("source"))
    return stored.unionByName(new)


def insert_if_absent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts after adding the first success callback of each new id."""
    return insert_receipts(
        read_table(spark, tables_dir, "receipts",
                   ["trx_id", "reference", "amount", "received_date"]),
        read_table(spark, tables_dir, "gateway_events"))


def callback_log_rows(events: DataFrame, payments: DataFrame) -> DataFrame:
    """One history row per callback and distinct header of its reference:
    status 0 for a success, else 4 with the gateway's code; header fields copied."""
    cb = M.callbacks(events)
    ok = F.col("result_code") == "1"
    changes = cb.select(
        "seq", "reference", F.col("event_ts").alias("trans_ts"),
        F.when(ok, F.lit("0")).otherwise(F.lit("4")).alias("status"),
        F.col("message").alias("reason"),
        F.when(ok, F.lit("")).otherwise(F.col("result_code")).alias("error_code"))
    return log_rows(changes, payments.distinct())


def append_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows the callbacks add, also appended to a log table of this run; a
    callback without a header adds none."""
    rows = callback_log_rows(read_table(spark, tables_dir, "gateway_events"),
                             read_table(spark, tables_dir, "payments"))
    append_log(spark, rows, f"{run_folder(spark, 'callback-log')}/log")
    return rows


# ---------------------------------------------------------------- requests

def close_payments(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Close requests for known references: first close time and request count."""
    closes = M.requests(events, "close")
    return (closes.join(_header_references(payments), "reference", "left_semi")
            .groupBy("reference")
            .agg(F.min("event_ts").alias("first_close_ts"),
                 F.count(F.lit(1)).alias("close_events")))


def record_closes(events: DataFrame, payments: DataFrame, receipts: DataFrame, folder: str
                  ) -> None:
    """Carry out close requests: writes below ``folder`` the next
    ``payments`` (sent and successful) and ``receipts`` (handled), and a history
    row with status 0 per closed reference (``log``)."""
    first = F.min(F.struct("seq", "event_ts")).alias("first")
    closed = (M.requests(events, "close").join(_header_references(payments), "reference", "left_semi")
              .groupBy("reference").agg(first))
    done = closed.select("reference", F.lit("1").alias("interfacing"), F.lit("Y").alias("success"),
                         F.lit("1").alias("flag"))
    headers = K.update_by_key(payments, done, "reference", ["interfacing", "success"])
    write_tables(folder, {"payments": headers,
                          "receipts": K.update_by_key(receipts, done, "reference", ["flag"])})
    changes = closed.select("first.seq", "reference", F.col("first.event_ts").alias("trans_ts"),
                            F.lit("0").alias("status"), F.lit("").alias("reason"),
                            F.lit("").alias("error_code"))
    publish(folder, {"log": log_rows(changes, latest_headers(headers))})


def close_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments closed by hand; requests for unknown references are ignored.
    The changes are also carried out in tables of this run."""
    events, payments, receipts = (read_table(spark, tables_dir, t)
                                  for t in ("gateway_events", "payments", "receipts"))
    record_closes(events, payments, receipts, run_folder(spark, "closes"))
    return close_payments(events, payments)


def flag_receipts(receipts: DataFrame, events: DataFrame) -> DataFrame:
    """Next receipts snapshot with flag '1' on ids named by flag requests."""
    flagged = (M.requests(events, "flag").select("trx_id").where(F.col("trx_id").isNotNull())
               .distinct().withColumn("_flagged", F.lit(True)))
    out = receipts.join(flagged, "trx_id", "left")
    return out.select(*[F.when(F.col("_flagged"), F.lit("1")).otherwise(F.col("flag")).alias("flag")
                        if c == "flag" else F.col(c) for c in receipts.columns])


def flag_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with the handled flag set by flag requests, written to a new
    location and read from there."""
    flagged = flag_receipts(read_table(spark, tables_dir, "receipts"),
                            read_table(spark, tables_dir, "gateway_events"))
    folder = run_folder(spark, "flagged-receipts")
    write_tables(folder, {"receipts": flagged})
    return spark.read.schema(flagged.schema).parquet(f"{folder}/receipts")


VERIFY_FIELDS = ["out_type", "payment_no", "reference", "vendor", "account", "amount",
                 "trans_date", "trans_time", "status", "reason", "bank_charge", "flag_udo",
                 "source_account", "transfer_type", "client_id"]


def headers_by_trx(payments: DataFrame) -> DataFrame:
    """One header per non-blank transaction id: greatest reference, then latest time."""
    pick = F.max(F.struct("reference", "trans_ts", *[c for c in payments.columns
                                                    if c not in ("reference", "trans_ts",
                                                                 "trx_id")]))
    return (payments.where(F.col("trx_id").isNotNull() & (F.col("trx_id") != ""))
            .groupBy("trx_id").agg(pick.alias("h")).select("trx_id", "h.*"))


def verify_payments(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Answer verification requests by transaction id from the stored headers."""
    requests = M.requests(events, "verify").select("seq", "trx_id")
    headers = headers_by_trx(payments).withColumn("_found", F.lit(True))
    joined = requests.join(headers, "trx_id", "left")
    return joined.select(
        "seq", "trx_id", F.coalesce("_found", F.lit(False)).alias("found"),
        "out_type", "payment_no", "reference", "vendor", "account", "amount",
        ymd(F.col("trans_ts")).alias("trans_date"), hms(F.col("trans_ts")).alias("trans_time"),
        "status", "reason", "bank_charge", "flag_udo", "source_account", "transfer_type",
        "client_id")


def verify_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verification answers: the stored header of each requested id, or not found."""
    return verify_payments(read_table(spark, tables_dir, "gateway_events"),
                           read_table(spark, tables_dir, "payments"))
