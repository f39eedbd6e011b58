"""The dispatch queue: payments waiting to be sent, first send or resend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon import DEFAULT_AS_OF
from payrecon.functions.times import as_of_literal, hhmm_12, minutes_between
from payrecon.operators.attempts import top_attempt
from payrecon.sources.tables import read_table

QUEUE_COLUMNS = ["reference", "transfer_type", "trans_time", "age_minutes", "db", "action",
                 "cutoff", "payment_no", "out_type", "trx_id"]


def waiting_headers(payments: DataFrame) -> DataFrame:
    """Headers not yet handed to the gateway (interfacing '0'; NULL is not waiting)."""
    return payments.where(F.col("interfacing") == "0")


def pending_queue(payments: DataFrame, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per waiting header that has log rows, with its top attempt.

    The log is first reduced to one attempt per reference (an aggregation),
    then joined to the waiting headers; the header's own action is ignored.
    """
    top = top_attempt(log).select("reference", "trx_id", "action")
    waiting = waiting_headers(payments).select(
        "reference", "transfer_type", "trans_ts", "db", "cutoff", "payment_no", "out_type")
    return (waiting.join(top, "reference", "inner")
            .select("reference", "transfer_type",
                    hhmm_12(F.col("trans_ts")).alias("trans_time"),
                    minutes_between(F.col("trans_ts"), as_of_literal(as_of)).alias("age_minutes"),
                    "db", "action", "cutoff", "payment_no", "out_type", "trx_id")
            .distinct())


def pending_queue_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Payments waiting to be sent, each a first send or a resend, with age."""
    payments = read_table(spark, tables_dir, "payments")
    log = read_table(spark, tables_dir, "payment_log", ["reference", "trx_id"])
    return pending_queue(payments, log, as_of)
