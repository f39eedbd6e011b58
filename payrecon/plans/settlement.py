"""Bring stored payments up to date with a batch of gateway traffic.

Responses, callbacks and closes are applied together in arrival order.  Of each
column only the last event that sets it matters, so a payment is settled by one
aggregation over its events instead of one event after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.functions.money import to_money
from payrecon.operators.changes import change_rows, latest_headers, log_rows
from payrecon.operators.keyed import insert_if_absent
from payrecon.session import run_folder
from payrecon.sources import messages as M
from payrecon.sources.published import publish, stored
from payrecon.sources.tables import read_table


def gateway_traffic(events: DataFrame) -> DataFrame:
    """Typed gateway events, each body parsed once.

    ``status`` and ``success`` tell what an event sets in history and header (NULL
    for nothing), ``sets_id`` whether ``trx_id`` replaces the stored id.
    ``rejected`` marks malformed bodies and responses with an unknown code.
    """
    g, kind, valid = F.col("g"), F.col("kind"), F.col("valid")
    code, ok = g["resultCode"], F.coalesce(g["resultCode"] == "1", F.lit(False))
    response, callback, close = (kind == k for k in ("response", "callback", "close"))
    unknown = response & ~F.coalesce(code.isin("1", "0"), F.lit(False))
    failed = (response | callback) & ~ok
    trx_id = F.when(response, g["data"]["trxId"]).otherwise(F.coalesce(g["trxId"], F.lit("")))
    counts = valid & ~unknown
    return M.gateway_bodies(events).select(
        "seq", "event_ts", "kind", (~counts).alias("rejected"), trx_id.alias("trx_id"),
        F.when(response, F.col("ref_column")).when(callback, g["customerReffNumber"]).when(close, g["referency"]).alias("reference"),
        F.when(counts & failed, "4").when(counts & response, "2").when(counts & (callback | close), "0").alias("status"),
        F.when(counts & failed, "N").when(counts & (response | close), "Y").alias("success"),
        (counts & ((response & ok) | (callback & ~ok & (trx_id != "")))).alias("sets_id"),
        F.when(failed, F.when(response, g["errorCode"]).otherwise(code)).otherwise("").alias("error_code"),
        code.alias("result_code"), g["message"].alias("message"), g["errorMessage"].alias("error_message"),
        g["debitAccount"].alias("debit_account"), g["creditAccount"].alias("credit_account"),
        g["valueCurrency"].alias("currency"), to_money(g["valueAmount"]).alias("amount"))


def new_receipts(traffic: DataFrame, receipts: DataFrame) -> DataFrame:
    """A receipt for each transaction id that is not stored, from its first success."""
    first = F.min(F.struct("seq", *[c for c in traffic.columns if c not in ("seq", "trx_id")]))
    found = traffic.where("kind = 'callback' AND status = '0'").groupBy("trx_id").agg(first.alias("f")).select("trx_id", "f.*")
    known = receipts.select(F.coalesce("trx_id", F.lit("")).alias("trx_id")).distinct()
    return found.join(known, "trx_id", "left_anti").withColumns(
        {"flag": F.lit("0"), "received_date": F.to_date("event_ts")}).select(*receipts.columns)


def settle_gateway_batch(events: DataFrame, payments: DataFrame, receipts: DataFrame, folder: str) -> DataFrame:
    """Apply all events; returns what each touched payment went through: events,
    success and trx_id as last set, and new_receipts.

    Publishes below ``folder`` the next ``payments`` and ``receipts`` (those of
    closed payments and of flag requests count as handled), a history row per
    applied event (``log``), payments whose ERP lines need a patch
    (``patch_queue``) and events that cannot be applied (``rejects``).
    """
    traffic = stored(folder, "traffic", gateway_traffic(events))
    known = payments.select("reference").distinct()
    applied = traffic.where(F.col("status").isNotNull()).join(known, "reference", "left_semi")
    fresh = stored(folder, "new_receipts", new_receipts(traffic, receipts))
    last = lambda name, sets: F.max(F.when(sets, F.struct("seq", name)))
    settled = stored(folder, "settled", applied.groupBy("reference").agg(
        F.count(F.lit(1)).alias("events"), last("success", F.col("success").isNotNull())["success"].alias("success"),
        last("trx_id", F.col("sets_id"))["trx_id"].alias("trx_id"), F.bool_or("sets_id").alias("sets_id"))
        .join(fresh.groupBy("reference").agg(F.count(F.lit(1)).alias("new_receipts")), "reference", "left")
        .withColumn("new_receipts", F.coalesce("new_receipts", F.lit(0))))
    new = {"success": F.coalesce("change.success", "success"),
           "interfacing": F.when(F.col("change.success").isNotNull(), "1").otherwise(F.col("interfacing")),
           "trx_id": F.when(F.col("change.sets_id"), F.col("change.trx_id")).otherwise(F.col("trx_id"))}
    headers = stored(folder, "payments", change_rows(payments, settled, ["reference"], new, F.lit(True)))
    handled = {"flag": F.lit("1")}
    closed = applied.where("kind = 'close'").select("reference").distinct()
    flagged = traffic.where("kind = 'flag' AND NOT rejected AND trx_id <> ''").select("trx_id").distinct()
    all_receipts = change_rows(insert_if_absent(receipts, fresh, "trx_id"), closed, ["reference"], handled, F.lit(True))
    publish(folder, {
        "receipts": change_rows(all_receipts, flagged, ["trx_id"], handled, F.lit(True)),
        "log": log_rows(applied.select("seq", "reference", F.col("event_ts").alias("trans_ts"), "status",
                                       F.col("message").alias("reason"), "error_code"), latest_headers(headers)),
        "patch_queue": payments.join(applied.where("kind = 'callback'").select("reference"), "reference", "left_semi")
                       .select("db", "reference", "out_type").distinct(),
        "rejects": events.join(traffic.where("rejected").select("seq"), "seq", "left_semi")})
    return settled.drop("sets_id")


def settle_gateway_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that the gateway's traffic touched, and how it left them.  The
    changes are written to tables of this run."""
    return settle_gateway_batch(*[read_table(spark, tables_dir, t) for t in ("gateway_events", "payments", "receipts")],
                                run_folder(spark, "settlement"))
