"""Outgoing-payment accounting for settled transactions.

For a transaction the ERP answers three lookups: the payment header, the AP
invoices paid, and the cash-flow lines.  The latest reply of each kind is
combined into one outgoing-payment document; the bank charge is added to the
transfer sum and to the first cash-flow line.  Nested arrays are built with
array functions from the reply itself, so no per-document regrouping shuffle
is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon import DEFAULT_AS_OF
from payrecon.functions.money import to_money
from payrecon.functions.times import as_of_literal
from payrecon.plans.dispatch import write_outbox
from payrecon.schemas import ERP_ENTRY, MONEY
from payrecon.session import run_folder
from payrecon.sources import messages as M
from payrecon.sources.published import publish, stored
from payrecon.sources.tables import read_table

# Outbox target of outgoing payments.
ERP_PAYMENTS = "erp-payments"
PAYMENT_KINDS = ("pay_header", "ap_invoices", "cash_flow")


def invoice_type(doc_type: Column) -> Column:
    """ERP AP document type to the payment's invoice type code:
    'APDP' (down payment) is '204', 'AP' is '18', anything else '19'."""
    return (F.when(doc_type == "APDP", F.lit("204")).when(doc_type == "AP", F.lit("18"))
            .otherwise(F.lit("19")))


def ap_invoice_lines(replies: DataFrame) -> DataFrame:
    """AP invoice entries of the latest reply per (db, transaction id), numbered from 0."""
    e = F.col("e")
    return M.reply_entries(replies, "ap_invoices").select(
        "db", F.col("lookup_key").alias("trx_id"), (F.col("position") - 1).alias("line_num"),
        e["docEntry"].alias("doc_entry"), e["docType"].alias("doc_type"),
        to_money(e["requestedTotal"]).alias("requested_total"),
        e["installment"].alias("installment"))


def number_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AP invoice lines of each transaction numbered from zero."""
    return ap_invoice_lines(read_table(spark, tables_dir, "erp_replies")).select(
        "db", "trx_id", F.col("line_num").cast("int"), "doc_entry", "requested_total")


def map_invoice_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AP document types mapped to payment invoice type codes."""
    return ap_invoice_lines(read_table(spark, tables_dir, "erp_replies")).select(
        "db", "trx_id", "doc_entry", "doc_type", invoice_type(F.col("doc_type"))
        .alias("invoice_type"))


def bank_charges(payments: DataFrame) -> DataFrame:
    """Greatest bank charge per transaction id of the headers."""
    return (payments.where(F.col("trx_id").isNotNull())
            .groupBy("trx_id").agg(F.max("bank_charge").alias("charge")))


def allocate_bank_charge(replies: DataFrame, payments: DataFrame) -> DataFrame:
    """Cash-flow lines with the whole bank charge added to line 1; a
    transaction without a positive charge yields no lines (kept as the ERP
    integration behaves)."""
    e = F.col("e")
    lines = M.reply_entries(replies, "cash_flow").select(
        "db", F.col("lookup_key").alias("trx_id"), "position", e["rowNo"].alias("row_no"),
        e["cashFlowId"].alias("cash_flow_id"), to_money(e["amount"]).alias("entry_amount"))
    charged = lines.join(bank_charges(payments), "trx_id", "inner").where(F.col("charge") > 0)
    amount = F.when(F.col("position") == 1, F.col("entry_amount") + F.col("charge")).otherwise(
        F.col("entry_amount"))
    return charged.select("db", "trx_id", F.col("position").alias("line"), "row_no",
                          "cash_flow_id", amount.cast(MONEY).alias("amount"))


def allocate_bank_charge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash-flow lines carrying the transaction's bank charge."""
    return allocate_bank_charge(read_table(spark, tables_dir, "erp_replies"),
                                read_table(spark, tables_dir, "payments",
                                           ["trx_id", "bank_charge"]))


def build_outgoing_payments(replies: DataFrame, payments: DataFrame,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """One outgoing-payment document per (db, transaction id) with all three
    lookups: vendor and number from the last header entry, transfer sum
    including the charge, invoice lines and cash-flow lines as arrays."""
    latest = lambda kind: F.max(F.when(F.col("kind") == kind, F.struct("seq", "body")))["body"].alias(kind)
    found = (replies.where(F.col("kind").isin(*PAYMENT_KINDS)).groupBy("db", "lookup_key")
             .agg(*map(latest, PAYMENT_KINDS)).dropna(subset=list(PAYMENT_KINDS)))
    entries = lambda kind: M.result_set(F.col(kind), ERP_ENTRY[kind])
    charges = bank_charges(payments).withColumnRenamed("trx_id", "lookup_key")
    joined = (found.select("db", "lookup_key", F.try_element_at(entries("pay_header"), F.lit(-1))["e"].alias("h"),
                           entries("ap_invoices").alias("inv"), entries("cash_flow").alias("cf"))
              .join(charges, "lookup_key", "left")
              .withColumn("charge", F.coalesce("charge", F.lit(0).cast(MONEY))))
    charge = F.col("charge")
    invoices = F.transform("inv", lambda x, i: F.struct(
        x["e"]["docEntry"].alias("doc_entry"),
        invoice_type(x["e"]["docType"]).alias("invoice_type"),
        to_money(x["e"]["requestedTotal"]).alias("sum_applied"),
        x["e"]["installment"].alias("installment"), i.cast("int").alias("line_num")))
    cash_lines = F.transform("cf", lambda x, i: F.struct(
        x["e"]["rowNo"].alias("row_no"), x["e"]["cashFlowId"].alias("cash_flow_id"),
        F.when(i == 0, to_money(x["e"]["amount"]) + charge)
        .otherwise(to_money(x["e"]["amount"])).cast(MONEY).alias("amount")))
    empty = F.filter(cash_lines, lambda x: F.lit(False))
    return joined.select(
        "db", F.col("lookup_key").alias("trx_id"), F.col("h.cardCode").alias("card_code"),
        F.col("h.paymentNo").alias("payment_no"),
        (to_money(F.col("h.amount")) + charge).cast(MONEY).alias("transfer_sum"),
        F.to_date(as_of_literal(as_of)).alias("doc_date"),
        invoices.alias("invoices"),
        F.when(charge > 0, cash_lines).otherwise(empty).alias("cash_flow"))


def payment_documents(outgoing: DataFrame) -> DataFrame:
    """Outbox documents of outgoing payments, one per tenant and transaction."""
    target = F.lit(ERP_PAYMENTS)
    return outgoing.select(
        target.alias("target"), "db", "trx_id",
        F.sha2(F.concat_ws("|", target, "db", "trx_id"), 256).alias("idempotency_key"),
        F.to_json(F.struct(*[c for c in outgoing.columns if c != "db"])).alias("payload"))


def build_outgoing_payments_job(spark: SparkSession, tables_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """ERP outgoing-payment documents for settled transactions.  They are also
    written to an outbox, and their ERP lines to a table of posted lines."""
    replies, folder = read_table(spark, tables_dir, "erp_replies"), run_folder(spark, "outgoing-payments")
    outgoing = stored(folder, "outgoing", build_outgoing_payments(
        replies, read_table(spark, tables_dir, "payments", ["trx_id", "bank_charge"]), as_of))
    write_outbox(spark, payment_documents(outgoing), f"{folder}/outbox")
    publish(folder, {"posted_lines": mark_lines_posted(replies)})
    return outgoing


def posted_transactions(replies: DataFrame) -> DataFrame:
    """(db, transaction id) pairs with replies of all three payment kinds."""
    return (replies.where(F.col("kind").isin(*PAYMENT_KINDS))
            .groupBy("db", "lookup_key")
            .agg(F.count_distinct("kind").alias("kinds"))
            .where(F.col("kinds") == len(PAYMENT_KINDS))
            .select("db", F.col("lookup_key").alias("trx_id")))


def mark_lines_posted(replies: DataFrame) -> DataFrame:
    """ERP lines of posted transactions, marked 'Success'; ``out_type`` routes
    the update ('OUT' lines and other lines go to different targets)."""
    e = F.col("e")
    lines = (M.reply_entries(replies, "lines").where(e["docEntry"].isNotNull())
             .select("db", e["trxId"].alias("trx_id"), e["docEntry"].alias("doc_entry"),
                     e["lineId"].alias("line_id"), e["outType"].alias("out_type")))
    return (lines.join(posted_transactions(replies), ["db", "trx_id"], "inner")
            .select("db", "trx_id", "doc_entry", "line_id", "out_type",
                    F.lit("Success").alias("status")))


def mark_lines_posted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP lines of transactions whose outgoing payment was built."""
    return mark_lines_posted(read_table(spark, tables_dir, "erp_replies"))
