"""Jobs over the payment log and headers: attempts, counts, timeouts,
history, and header renderings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon import DEFAULT_AS_OF
from payrecon.functions import text as X
from payrecon.functions import times as TM
from payrecon.operators import attempts as A
from payrecon.operators.changes import change_rows, latest_headers, log_rows, own_number
from payrecon.operators.keyed import first_per_key
from payrecon.session import run_folder
from payrecon.sources import messages as M
from payrecon.sources.published import publish, stored
from payrecon.sources.tables import read_table

SWEEP_MINUTES = 20


def _log(spark, tables_dir, *cols):
    return read_table(spark, tables_dir, "payment_log", list(cols) or None)


# ---------------------------------------------------------------- attempts

def distinct_attempts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (reference, transaction id) attempts of the log."""
    return A.distinct_attempts(_log(spark, tables_dir, "reference", "trx_id"))


def classify_action_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged attempt classified as first payment or resend."""
    return A.classify_action(_log(spark, tables_dir, "reference", "trx_id"))


def rank_attempts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts numbered per reference in action order."""
    return A.rank_attempts(_log(spark, tables_dir, "reference", "trx_id"), run_folder(spark, "attempts")).select(
        "reference", "trx_id", "action", F.col("attempt_no").cast("int"))


def top_attempt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest attempt per reference and how many attempts it has."""
    return A.top_attempt(_log(spark, tables_dir, "reference", "trx_id"))


def accepted_attempts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted log rows grouped by reference, id and time."""
    return A.accepted_attempts(_log(spark, tables_dir, "seq", "reference", "trx_id",
                                    "trans_ts", "status"))


# ---------------------------------------------------------------- counts

def error_counts(log: DataFrame) -> DataFrame:
    """Log rows per reference and error code (copies sharing a seq once)."""
    return (A.unique_rows(log, "reference", "error_code")
            .groupBy("reference", "error_code").agg(F.count(F.lit(1)).alias("rows")))


def error_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each reference logged each error code."""
    return error_counts(_log(spark, tables_dir, "seq", "reference", "error_code"))


def error_counts_by_trx(log: DataFrame, code: str = "EOD") -> DataFrame:
    """Rows of one error code per reference and non-blank transaction id."""
    hits = log.where((F.col("error_code") == code) & F.col("trx_id").isNotNull()
                     & (F.col("trx_id") != ""))
    return (A.unique_rows(hits, "reference", "trx_id")
            .groupBy("reference", "trx_id").agg(F.count(F.lit(1)).alias("rows")))


def error_counts_by_trx_job(spark: SparkSession, tables_dir: str, code: str = "EOD") -> DataFrame:
    """End-of-day failures per reference and transaction id."""
    return error_counts_by_trx(_log(spark, tables_dir, "seq", "reference", "trx_id",
                                    "error_code"), code)


# ---------------------------------------------------------------- resolution

def _refs_with_status(log: DataFrame, *statuses: str) -> DataFrame:
    return (log.where(F.col("status").isin(*statuses) & F.col("reference").isNotNull())
            .select("reference").distinct())


def exclude_resolved(payments: DataFrame, log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Header references neither settled (receipt and a paid log row) nor ever failed.

    Written as anti-joins, so a NULL key on either side never empties the result.
    """
    refs = payments.select("reference").where(F.col("reference").isNotNull()).distinct()
    settled = (receipts.select("reference").where(F.col("reference").isNotNull()).distinct()
               .join(_refs_with_status(log, "0"), "reference", "inner"))
    failed = _refs_with_status(log, "4")
    return refs.join(settled, "reference", "left_anti").join(failed, "reference", "left_anti")


def exclude_resolved_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References still open: not settled and never failed."""
    return exclude_resolved(read_table(spark, tables_dir, "payments", ["reference"]),
                            _log(spark, tables_dir, "reference", "status"),
                            read_table(spark, tables_dir, "receipts", ["reference"]))


def sweep_timeouts(payments: DataFrame, log: DataFrame, receipts: DataFrame,
                   as_of=DEFAULT_AS_OF, minutes: int = SWEEP_MINUTES,
                   per_attempt: bool = False) -> DataFrame:
    """Acceptances with no outcome ``minutes`` after they were stamped.

    Default: a reference is exempt once settled (receipt plus paid log row)
    or after any failure.  ``per_attempt`` exempts an acceptance only when a
    paid or failed row follows it.
    """
    now = TM.as_of_literal(as_of)
    accepted = (log.where((F.col("status") == "2") & F.col("reference").isNotNull())
                .select("reference", "trx_id", F.col("trans_ts").alias("accepted_ts"))
                .distinct()
                .where(F.col("accepted_ts") <= now - F.expr(f"INTERVAL {int(minutes)} MINUTES")))
    handled = (payments.where(F.col("interfacing") == "1").select("reference").distinct())
    accepted = accepted.join(handled, "reference", "left_semi")
    if per_attempt:
        outcomes = (log.where(F.col("status").isin("0", "4"))
                    .groupBy("reference").agg(F.max("trans_ts").alias("last_outcome_ts")))
        accepted = (accepted.join(outcomes, "reference", "left")
                    .where(F.col("last_outcome_ts").isNull()
                           | (F.col("last_outcome_ts") < F.col("accepted_ts")))
                    .drop("last_outcome_ts"))
    else:
        settled = (receipts.select("reference").where(F.col("reference").isNotNull())
                   .distinct().join(_refs_with_status(log, "0"), "reference", "inner"))
        accepted = (accepted.join(settled, "reference", "left_anti")
                    .join(_refs_with_status(log, "4"), "reference", "left_anti"))
    return accepted.select("reference", "trx_id", "accepted_ts",
                           TM.minutes_between(F.col("accepted_ts"), now).alias("age_minutes"))


def record_timeouts(timeouts: DataFrame, payments: DataFrame, folder: str, as_of=DEFAULT_AS_OF) -> None:
    """Fail the payments of timed-out acceptances, as one published run below
    ``folder``: the next headers (``payments``), one history row per reference
    (``log``), and the payments whose ERP lines need a patch (``patch_queue``;
    a resend also fails the original lines of its payment)."""
    late = timeouts.select("reference").distinct()
    new = {"interfacing": F.lit("1"), "success": F.lit("N"), "cutoff": F.lit("Y")}
    headers = stored(folder, "payments", change_rows(payments, late, ["reference"], new, F.lit(True)))
    now = TM.as_of_literal(as_of)
    changes = late.select(own_number(F.col("reference"), F.lit("EOD"), now).alias("seq"), "reference",
                          now.alias("trans_ts"), F.lit("4").alias("status"),
                          F.lit("No callback within the deadline").alias("reason"), F.lit("EOD").alias("error_code"))
    queue = payments.join(late, "reference", "left_semi").select("db", "reference", "out_type").distinct()
    publish(folder, {"log": log_rows(changes, latest_headers(headers)),
                     "patch_queue": queue.withColumn("fails_original", F.coalesce(F.col("out_type") != "OUT", F.lit(False)))})


def sweep_timeouts_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       minutes: int = SWEEP_MINUTES, per_attempt: bool = False) -> DataFrame:
    """Gateway acceptances that timed out waiting for an outcome.  Their payments
    are failed in tables of this run."""
    payments, folder = read_table(spark, tables_dir, "payments"), run_folder(spark, "timeouts")
    timeouts = stored(folder, "timeouts", sweep_timeouts(
        payments, _log(spark, tables_dir, "reference", "trx_id", "trans_ts", "status"),
        read_table(spark, tables_dir, "receipts", ["reference"]), as_of, minutes, per_attempt))
    record_timeouts(timeouts, payments, folder, as_of)
    return timeouts


def unconfirmed_payments(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Headers with a gateway id that no receipt confirms."""
    ids = receipts.select("trx_id").where(F.col("trx_id").isNotNull()).distinct()
    return (payments.where(F.col("trx_id").isNotNull() & (F.col("trx_id") != ""))
            .select("reference", "trx_id", "db").distinct()
            .join(ids, "trx_id", "left_anti").select("reference", "trx_id", "db"))


def unconfirmed_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments the gateway accepted that have no receipt yet."""
    return unconfirmed_payments(read_table(spark, tables_dir, "payments",
                                           ["reference", "trx_id", "db"]),
                                read_table(spark, tables_dir, "receipts", ["trx_id"]))


def lookup_tenant(payments: DataFrame, tenants: DataFrame) -> DataFrame:
    """Tenant code and client id per database name in use; never the secret."""
    dbs = payments.select("db").where(F.col("db").isNotNull()).distinct()
    known = tenants.select("db", "db_code", "client_id", F.lit(True).alias("_known"))
    return dbs.join(known, "db", "left").select(
        "db", F.coalesce("_known", F.lit(False)).alias("known"), "db_code", "client_id")


def lookup_tenant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each database name used by payments resolved to its tenant."""
    return lookup_tenant(read_table(spark, tables_dir, "payments", ["db"]),
                         read_table(spark, tables_dir, "tenants", ["db", "db_code", "client_id"]))


# ---------------------------------------------------------------- history

HISTORY_COLUMNS = ["out_type", "payment_no", "trx_id", "reference", "vendor", "account",
                   "amount", "trans_date", "trans_time", "status", "reason", "bank_charge",
                   "flag_udo", "source_account", "transfer_type", "client_id", "error_code"]


def payment_history(log: DataFrame, references: Sequence[str] | DataFrame | None = None
                    ) -> DataFrame:
    """Distinct history rows rendered to the second, for the given references
    (a list or a one-column DataFrame of references; None means all)."""
    rows = log
    if isinstance(references, DataFrame):
        rows = rows.join(references.select("reference").distinct(), "reference", "left_semi")
    elif references is not None:
        rows = rows.where(F.col("reference").isin(list(references)))
    return rows.select(
        *[TM.ymd(F.col("trans_ts")).alias(c) if c == "trans_date"
          else TM.hms(F.col("trans_ts")).alias(c) if c == "trans_time" else F.col(c)
          for c in HISTORY_COLUMNS]).distinct()


def payment_history_job(spark: SparkSession, tables_dir: str, references=None) -> DataFrame:
    """History of payment references as distinct rows with text times."""
    return payment_history(_log(spark, tables_dir), references)


# ---------------------------------------------------------------- header renderings

def age_minutes_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Minutes elapsed since each header's submission time."""
    p = read_table(spark, tables_dir, "payments", ["reference", "trans_ts"])
    return p.select("reference", "trans_ts",
                    TM.minutes_between(F.col("trans_ts"), TM.as_of_literal(as_of))
                    .alias("age_minutes"))


def format_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header times rendered in the gateway's and the ERP's text formats."""
    ts = F.col("trans_ts")
    p = read_table(spark, tables_dir, "payments", ["reference", "trans_ts"])
    return p.select("reference", TM.ymd(ts).alias("ymd"), TM.hms(ts).alias("hms"),
                    TM.hhmm_12(ts).alias("hhmi"), TM.iso_date(ts).alias("iso_date"),
                    TM.iso_ts(ts).alias("iso_ts"))


def split_reference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment references split into type, document number and line number."""
    refs = read_table(spark, tables_dir, "payments", ["reference"]).distinct()
    ref_type, doc_num, line = X.reference_parts(F.col("reference"))
    return refs.select("reference", ref_type.alias("ref_type"), doc_num.alias("doc_num"),
                       line.alias("line_num"))


def compose_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status remark and line label sent back to the ERP per header."""
    p = read_table(spark, tables_dir, "payments", ["reference", "payment_no", "reason",
                                                    "out_type"])
    return p.select("reference", X.status_remark(F.col("payment_no"), F.col("reason"))
                    .alias("remark"),
                    X.line_label(F.col("out_type"), F.col("payment_no")).alias("label"))


def not_yet_cut_off(payments: DataFrame) -> DataFrame:
    """Headers whose cut-off flag is 'N' or missing."""
    return payments.where(F.coalesce(F.col("cutoff"), F.lit("N")) == "N")


def not_yet_cut_off_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers not yet stopped by a channel cut-off."""
    return not_yet_cut_off(read_table(spark, tables_dir, "payments",
                                      ["reference", "db", "transfer_type", "cutoff"]))


# ---------------------------------------------------------------- keyed picks

def first_receipts(receipts: DataFrame) -> DataFrame:
    """The earliest receipt per transaction id (then smallest reference, then
    smallest amount; NULLs last) and how many rows the id has."""
    return first_per_key(receipts, "trx_id", ["received_date", "reference", "amount"],
                         count_as="rows").select(
        "trx_id", "reference", "amount", "received_date", F.col("rows").cast("long"))


def first_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest receipt of each transaction id."""
    return first_receipts(read_table(spark, tables_dir, "receipts",
                                     ["trx_id", "reference", "amount", "received_date"]))


def last_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ERP-approved total per tenant and reference."""
    return M.last_totals(read_table(spark, tables_dir, "erp_replies"), by_db=True).select(
        "db", "reference", F.col("erp_total").alias("total_amount"), "entries", "replies")


def filter_by_state(df: DataFrame, column: str, include: Sequence[str] | None = None,
                    exclude: Sequence[str] | None = None) -> DataFrame:
    """Rows whose flag is in ``include`` and not in ``exclude``; a NULL flag
    passes neither test, as in SQL."""
    cond = F.col(column).isNotNull()
    if include is not None:
        cond = cond & F.col(column).isin(list(include))
    if exclude is not None:
        cond = cond & ~F.col(column).isin(list(exclude))
    return df.where(cond)


def filter_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers handed to the gateway (interfacing '1') that are not marked successful."""
    p = read_table(spark, tables_dir, "payments",
                   ["reference", "db", "interfacing", "success", "cutoff"])
    handled = filter_by_state(p, "interfacing", include=["1"])
    return filter_by_state(handled, "success", exclude=["Y"])


def join_attempts(payments: DataFrame, log: DataFrame) -> DataFrame:
    """Headers joined to their reference's top attempt (the log grouped first)."""
    return payments.join(A.top_attempt(log), "reference", "inner")


def join_attempts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each header with the top logged attempt of its reference."""
    p = read_table(spark, tables_dir, "payments", ["reference", "db", "interfacing"])
    return join_attempts(p, _log(spark, tables_dir, "reference", "trx_id")).select(
        "reference", "db", "interfacing", "trx_id", "action", "attempts")


def sort_output(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the keys with NULLs last, as the ERP's SQL orders."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def sort_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners ordered by card code (NULLs last)."""
    p = read_table(spark, tables_dir, "partners", ["card_code", "card_name", "update_date"])
    return sort_output(p, ["card_code"])
