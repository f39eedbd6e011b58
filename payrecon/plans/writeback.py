"""Reporting payment outcomes back to the ERP's document lines.

The ERP lines of a payment are the latest 'lines' lookup reply of its tenant
and reference.  Patches are built as rows and grouped per document for the
outbox; nothing here calls the ERP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon import DEFAULT_AS_OF
from payrecon.functions.times import as_of_literal
from payrecon.plans.dispatch import idempotency_key, write_outbox
from payrecon.session import run_folder
from payrecon.sources import messages as M
from payrecon.sources.published import stored
from payrecon.sources.sinks import append_new, ensure_table, read_sink
from payrecon.sources.tables import read_table

ERP = "erp"


def erp_lines(replies: DataFrame) -> DataFrame:
    """ERP lines per (db, reference) with a document key: db, reference, pos,
    doc_entry, line_id, line_trx_id, line_out_type, process_type,
    payment_means, bank_payment_means, source_payment."""
    e = F.col("e")
    return (M.reply_entries(replies, "lines").where(e["docEntry"].isNotNull())
            .select("db", F.col("lookup_key").alias("reference"), "pos",
                    e["docEntry"].alias("doc_entry"), e["lineId"].alias("line_id"),
                    e["trxId"].alias("line_trx_id"), e["outType"].alias("line_out_type"),
                    e["processType"].alias("process_type"),
                    e["paymentMeans"].alias("payment_means"),
                    e["bankPaymentMeans"].alias("bank_payment_means"),
                    e["sourcePayment"].alias("source_payment")))


def match_erp_lines(payments: DataFrame, replies: DataFrame) -> DataFrame:
    """ERP lines of each payment by tenant, reference and line type."""
    keys = payments.select("db", "reference", "out_type").distinct()
    lines = erp_lines(replies)
    return (keys.join(lines, ["db", "reference"], "inner")
            .where(F.col("line_out_type") == F.col("out_type"))
            .select("db", "reference", "out_type", "doc_entry", "line_id",
                    F.col("line_trx_id").alias("trx_id"), "source_payment"))


def match_erp_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ERP document lines that belong to each payment."""
    return match_erp_lines(read_table(spark, tables_dir, "payments",
                                      ["db", "reference", "out_type"]),
                           read_table(spark, tables_dir, "erp_replies"))


def build_erp_patches(payments: DataFrame, replies: DataFrame) -> DataFrame:
    """Line updates for every handled header (interfacing '1'): id, echoed
    line fields, 'Failed' when the payment failed, and the line label."""
    handled = payments.where(F.col("interfacing") == "1").distinct()
    joined = handled.select("db", "reference", "trx_id", "success", "out_type",
                            "payment_no").join(erp_lines(replies), ["db", "reference"], "inner")
    both_out = (F.col("line_out_type") == "OUT") & (F.col("out_type") == "OUT")
    label = F.when(F.coalesce(both_out, F.lit(False)), F.lit("H2H")).otherwise(
        F.concat(F.col("payment_no"), F.lit(" - Open")))
    return joined.select(
        "db", "reference", "doc_entry", "line_id", "trx_id", "process_type", "payment_means",
        "bank_payment_means", "source_payment",
        F.when(F.col("success") == "N", F.lit("Failed")).alias("status"), label.alias("label"))


def build_erp_patches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP line updates reporting each handled payment's outcome, also written to
    an outbox as one document per payment and ERP document."""
    folder = run_folder(spark, "patches")
    patches = stored(folder, "patches", build_erp_patches(read_table(spark, tables_dir, "payments"),
                                                          read_table(spark, tables_dir, "erp_replies")))
    write_outbox(spark, patch_documents(patches), f"{folder}/outbox")
    return patches


def patch_documents(patches: DataFrame) -> DataFrame:
    """Group line patches into one outbox document per ERP document, keyed by
    target, reference, line set and outcome so a retry is recognised."""
    line = F.struct("line_id", "trx_id", "status", "label", "process_type", "payment_means",
                    "bank_payment_means", "source_payment")
    docs = (patches.groupBy("db", "reference", "doc_entry")
            .agg(F.array_sort(F.collect_list(line)).alias("lines")))
    outcome = F.sha2(F.to_json(F.col("lines")), 256)
    return docs.select(
        F.lit(ERP).alias("target"), "db", "reference", "doc_entry",
        idempotency_key(F.lit(ERP), F.concat_ws("|", "db", "reference", F.col("doc_entry")
                                                .cast("string")), outcome)
        .alias("idempotency_key"),
        F.to_json(F.struct(F.col("doc_entry").alias("docEntry"), "lines")).alias("payload"))


def cascade_failures(payments: DataFrame, replies: DataFrame) -> DataFrame:
    """A resend that failed by cut-off or timeout also fails the original
    'OUT' lines of the payment, with a blank id."""
    failed = (payments.where((F.col("success") == "N") & (F.col("cutoff") == "Y"))
              .select("db", "reference").distinct())
    lines = erp_lines(replies).join(failed, ["db", "reference"], "left_semi")
    # A resend line marks the pair even when it has no document key.
    all_lines = M.reply_entries(replies, "lines").select(
        "db", F.col("lookup_key").alias("reference"), F.col("e.outType").alias("t"))
    with_resend = (all_lines.where(F.col("t") == "OUTSTATUS").select("db", "reference")
                   .distinct().join(failed, ["db", "reference"], "left_semi"))
    return (lines.where(F.col("line_out_type") == "OUT")
            .join(with_resend, ["db", "reference"], "left_semi")
            .select("db", "reference", "doc_entry", "line_id", F.lit("").alias("trx_id"),
                    F.lit("Failed").alias("status")))


def cascade_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original send lines failed along with their failed resend."""
    return cascade_failures(read_table(spark, tables_dir, "payments",
                                       ["db", "reference", "success", "cutoff"]),
                            read_table(spark, tables_dir, "erp_replies"))


def audit_patches(payments: DataFrame, replies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audit row per ERP line touched by a failed payment's write-back; ``pos``
    is the line's place in the ERP's reply."""
    failed = (payments.where(F.col("success") == "N").select("db", "reference").distinct())
    return (erp_lines(replies).join(failed, ["db", "reference"], "inner")
            .select(F.col("line_out_type").alias("out_type"), "doc_entry", "db",
                    F.lit("N").alias("flag"), F.to_date(as_of_literal(as_of)).alias("audit_date"),
                    "reference", "pos"))


def append_audit(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add audit rows to the table at ``path``, partitioned by date.  Lines that
    were audited on that date already add nothing."""
    ensure_table(spark, path, rows.schema, ["audit_date"])
    append_new(spark, rows, path, ["audit_date", "db", "reference", "pos"], rows.schema, ["audit_date"])


def audit_patches_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audit rows for the ERP lines that failed payments update, added to an
    audit table of this run."""
    rows = audit_patches(read_table(spark, tables_dir, "payments", ["db", "reference", "success"]),
                         read_table(spark, tables_dir, "erp_replies"), as_of)
    path = f"{run_folder(spark, 'audit')}/audit"
    append_audit(spark, rows, path)
    # Partition columns are read last; the rows keep the table's order of columns.
    return read_sink(spark, path, rows.schema).select(*[c for c in rows.columns if c != "pos"])
