"""One dispatch pass: channel cut-off, instruction building, amount
reconciliation against the ERP, routing, and gateway documents.

The queue is every waiting header with log rows.  Tenants and their cut-off
windows are a small fixed dimension; Spark's planner broadcasts them from
their measured size, the large sides are joined by reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon import DEFAULT_AS_OF
from payrecon.functions import times as TM
from payrecon.operators.attempts import top_attempt
from payrecon.operators.changes import change_rows, latest_headers, log_rows, own_number
from payrecon.schemas import INSTRUCTION_FIELDS, INSTRUCTION_REFERENCE_WIRE, camel
from payrecon.sources import messages as M
from payrecon.session import run_folder
from payrecon.sources.published import publish, stored
from payrecon.sources.sinks import append_new, ensure_table, key_bucket, read_sink
from payrecon.sources.tables import read_table

GATEWAY = "gateway"
CLOSED, MISMATCH = "Channel in cut-off", "Amount differs from the ERP total"


def dispatch_queue(payments: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct waiting header rows (interfacing '0') whose reference has log rows."""
    logged = log.select("reference").where(F.col("reference").isNotNull()).distinct()
    return (payments.where(F.col("interfacing") == "0").distinct()
            .join(logged, "reference", "left_semi"))


def cutoff_state(keys: DataFrame, tenants: DataFrame, as_of=DEFAULT_AS_OF,
                 hhmm: Column | None = None) -> DataFrame:
    """Add ``closed`` to rows keyed by (db, transfer_type): NULL when unknown
    (no tenant, no window list, or no window for the channel), false when
    the time of day (UTC ``HHmm``; by default that of ``as_of``) lies in some
    window [open, close), else true."""
    if hhmm is None:
        hhmm = TM.hhmm_24(TM.as_of_literal(as_of))
    windows = tenants.select("db", F.col("cutoff_windows").alias("_windows"))
    joined = keys.join(windows, "db", "left")
    mine = F.filter("_windows", lambda w: w["transfer_type"] == F.col("transfer_type"))
    is_open = F.exists(mine, lambda w: (hhmm >= w["open_hhmm"]) & (hhmm < w["close_hhmm"]))
    closed = F.when(F.coalesce(F.size(mine), F.lit(0)) > 0, ~is_open)
    return joined.withColumn("closed", closed).drop("_windows")


def cutoff_schedule(payments: DataFrame, tenants: DataFrame) -> DataFrame:
    """For each tenant channel with waiting payments and each hour of the day
    (at minute 00, UTC): whether the channel is closed (NULL unknown) and how
    many waiting payments it holds, to plan dispatch around cut-offs."""
    waiting = (payments.where(F.col("interfacing") == "0")
               .groupBy("db", "transfer_type").agg(F.count(F.lit(1)).alias("waiting")))
    hours = waiting.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    hhmm = F.concat(F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit("00"))
    return (cutoff_state(hours, tenants, hhmm=hhmm)
            .select("db", "transfer_type", F.col("hour").cast("int"), "closed", "waiting"))


def cutoff_schedule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-by-hour cut-off state of every tenant channel with waiting payments."""
    return cutoff_schedule(read_table(spark, tables_dir, "payments",
                                      ["db", "transfer_type", "interfacing"]),
                           read_table(spark, tables_dir, "tenants", ["db", "cutoff_windows"]))


def check_cutoff(payments: DataFrame, tenants: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cut-off state of every (tenant, channel) in use: true, false or NULL (unknown)."""
    keys = payments.select("db", "transfer_type").distinct()
    return cutoff_state(keys, tenants, as_of).select("db", "transfer_type", "closed")


def check_cutoff_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each tenant channel in use is in cut-off at the given time."""
    return check_cutoff(read_table(spark, tables_dir, "payments", ["db", "transfer_type"]),
                        read_table(spark, tables_dir, "tenants", ["db", "cutoff_windows"]), as_of)


def apply_cutoff(payments: DataFrame, log: DataFrame, tenants: DataFrame,
                 as_of=DEFAULT_AS_OF, mode: str = "fail") -> DataFrame:
    """Header and log changes that cut-off causes for the queue.

    ``fail`` ends closed payments (interfacing 1, success N, cutoff Y, log 4 EOD).
    ``defer`` flags closed payments once (cutoff Y, log 4 EOD) and keeps them
    queued, and clears the flag of open ones that carry it.
    """
    if mode not in ("fail", "defer"):
        raise ValueError(f"mode must be 'fail' or 'defer', not {mode!r}")
    queue = dispatch_queue(payments, log).select("reference", "db", "transfer_type", "cutoff")
    state = cutoff_state(queue, tenants, as_of)
    closed = F.coalesce(F.col("closed"), F.lit(False))
    is_open = F.coalesce(~F.col("closed"), F.lit(False))
    null = F.lit(None).cast("string")
    if mode == "fail":
        out = state.where(closed).select(
            "reference", "db", "transfer_type", F.lit("1").alias("new_interfacing"),
            F.lit("N").alias("new_success"), F.lit("Y").alias("new_cutoff"),
            F.lit("4").alias("log_status"), F.lit("EOD").alias("error_code"))
    else:
        not_flagged = F.coalesce(F.col("cutoff"), F.lit("N")) == "N"
        flag = closed & not_flagged
        clear = is_open & (F.col("cutoff") == "Y")
        out = state.where(flag | clear).select(
            "reference", "db", "transfer_type", F.lit("0").alias("new_interfacing"),
            null.alias("new_success"),
            F.when(flag, F.lit("Y")).otherwise(F.lit("N")).alias("new_cutoff"),
            F.when(flag, F.lit("4")).alias("log_status"),
            F.when(flag, F.lit("EOD")).alias("error_code"))
    return out


def record_failures(payments: DataFrame, failed: DataFrame, folder: str, as_of=DEFAULT_AS_OF) -> None:
    """Carry out header changes of queued payments, as one published run.

    ``failed`` has reference, db, transfer_type, new_interfacing, new_success,
    new_cutoff (NULL keeps a stored value), log_status, error_code and reason.
    Writes the next headers (``payments``) and a history row (``log``) for each
    payment with a log_status below ``folder``.
    """
    keys = ["reference", "db", "transfer_type"]
    value = lambda name: F.coalesce(F.col(f"change.new_{name}"), F.col(name))
    headers = stored(folder, "payments", change_rows(
        payments, failed.dropDuplicates(keys), keys, {c: value(c) for c in ("interfacing", "success", "cutoff")},
        F.col("interfacing") == "0"))
    now = TM.as_of_literal(as_of)
    logged = failed.where(F.col("log_status").isNotNull()).select(
        "reference", F.col("log_status").alias("status"), "error_code", "reason").distinct()
    changes = logged.select(own_number(F.col("reference"), F.col("reason"), now).alias("seq"), "*", now.alias("trans_ts"))
    publish(folder, {"log": log_rows(changes, latest_headers(headers))})


def apply_cutoff_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     mode: str = "fail") -> DataFrame:
    """Changes channel cut-off makes to the dispatch queue, which are also
    carried out in tables of this run."""
    payments, folder = read_table(spark, tables_dir, "payments"), run_folder(spark, "cutoff")
    changes = stored(folder, "changes", apply_cutoff(
        payments, read_table(spark, tables_dir, "payment_log", ["reference"]),
        read_table(spark, tables_dir, "tenants", ["db", "cutoff_windows"]), as_of, mode))
    record_failures(payments, changes.withColumn("reason", F.lit(CLOSED)), folder, as_of)
    return changes


def roll_date(value_date: Column, as_of=DEFAULT_AS_OF) -> Column:
    """A value date before the as-of date becomes that date; NULL stays NULL."""
    today = F.to_date(TM.as_of_literal(as_of))
    return F.when(value_date < today, today).otherwise(value_date)


def roll_value_date_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Instruction value dates moved forward to the dispatch date when past."""
    i = read_table(spark, tables_dir, "instructions", ["reference", "value_date"])
    return i.select("reference", "value_date", roll_date(F.col("value_date"), as_of)
                    .alias("rolled_date"))


def queue_actions(log: DataFrame) -> DataFrame:
    """Per logged reference: 'RESEND_PAYMENT' if any logged id is not '' (NULL
    included), else 'PAYMENT'."""
    return top_attempt(log).select("reference", "action")


def build_instructions(payments: DataFrame, log: DataFrame, instructions: DataFrame,
                       tenants: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gateway instruction per queued payment whose header status is not '0'."""
    queue = dispatch_queue(payments.where(F.col("status").isNotNull()
                                          & (F.col("status") != "0")), log)
    best = F.max(F.struct("debit_amount", "value_date", "debit_account", "credit_account"))
    chosen = (instructions.groupBy("reference").agg(best.alias("i"))
              .select("reference", "i.*"))
    keys = tenants.select("db", "client_id")
    return (queue.select("reference", "db", "client_id")
            .join(chosen, "reference", "inner")
            .join(keys, ["db", "client_id"], "inner")
            .join(queue_actions(log), "reference", "inner")
            .select("reference", "db", "client_id", "action", "debit_account",
                    "credit_account", "debit_amount",
                    roll_date(F.col("value_date"), as_of).alias("value_date"),
                    TM.iso_ts(TM.as_of_literal(as_of)).alias("timestamp")))


def build_instructions_job(spark: SparkSession, tables_dir: str,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transfer instructions ready for the gateway, one per queued payment."""
    return build_instructions(
        read_table(spark, tables_dir, "payments"),
        read_table(spark, tables_dir, "payment_log", ["reference", "trx_id"]),
        read_table(spark, tables_dir, "instructions",
                   ["reference", "debit_account", "credit_account", "debit_amount",
                    "value_date"]),
        read_table(spark, tables_dir, "tenants", ["db", "client_id"]), as_of)


def reconcile_amounts(instructions: DataFrame, replies: DataFrame) -> DataFrame:
    """Instruction debit amounts against the latest ERP total of the reference
    (any tenant); a missing total never matches."""
    totals = M.last_totals(replies, by_db=False).select("reference", "erp_total")
    pairs = instructions.select("reference", "debit_amount").distinct()
    return (pairs.join(totals, "reference", "left")
            .select("reference", "debit_amount", "erp_total",
                    F.coalesce(F.col("debit_amount") == F.col("erp_total"), F.lit(False))
                    .alias("matched")))


def reconcile_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instruction amount compared with the ERP's approved total."""
    return reconcile_amounts(
        read_table(spark, tables_dir, "instructions", ["reference", "debit_amount"]),
        read_table(spark, tables_dir, "erp_replies"))


def route_dispatch(payments: DataFrame, log: DataFrame, instructions: DataFrame,
                   tenants: DataFrame, replies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Route of every queued header, first match wins: hold (cut-off state
    unknown), cutoff, no_instruction, mismatch (no instruction amount equals
    the tenant's latest ERP total), send.  Nothing is written."""
    queue = dispatch_queue(payments, log)
    state = cutoff_state(queue, tenants, as_of)
    keys = queue.select("db", "reference").distinct()
    totals = M.last_totals(replies, by_db=True).select("db", "reference", "erp_total")
    checks = (keys.join(instructions.select("reference", "debit_amount"), "reference", "inner")
              .join(totals, ["db", "reference"], "left")
              .groupBy("db", "reference")
              .agg(F.lit(True).alias("has_instruction"),
                   F.bool_or(F.coalesce(F.col("debit_amount") == F.col("erp_total"),
                                        F.lit(False))).alias("amount_ok")))
    routed = state.join(checks, ["db", "reference"], "left")
    route = (F.when(F.col("closed").isNull(), F.lit("hold"))
             .when(F.col("closed"), F.lit("cutoff"))
             .when(F.col("has_instruction").isNull(), F.lit("no_instruction"))
             .when(~F.col("amount_ok"), F.lit("mismatch"))
             .otherwise(F.lit("send")))
    return routed.withColumn("route", route)


def _dispatch_inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "payments"),
            read_table(spark, tables_dir, "payment_log", ["reference", "trx_id"]),
            read_table(spark, tables_dir, "instructions", ["reference", "debit_amount"]),
            read_table(spark, tables_dir, "tenants", ["db", "cutoff_windows"]),
            read_table(spark, tables_dir, "erp_replies"))


def route_dispatch_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The route each queued payment would take now, without side effects."""
    routed = route_dispatch(*_dispatch_inputs(spark, tables_dir), as_of=as_of)
    return routed.select("reference", "db", "transfer_type", "route")


def dispatch_tick(payments: DataFrame, log: DataFrame, instructions: DataFrame,
                  tenants: DataFrame, replies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Routed queue with each payment's action; feeds the outbox and the log."""
    routed = route_dispatch(payments, log, instructions, tenants, replies, as_of)
    # The header's own action column is the submitter's; the log decides.
    return routed.drop("action").join(queue_actions(log), "reference", "left")


def dispatch_failures(ticked: DataFrame) -> DataFrame:
    """Header and log changes of a tick: cut-off and mismatch fail the payment
    (log 4 EOD, interfacing 1; cutoff Y for a cut-off).  Held rows stay queued."""
    closed = F.col("route") == "cutoff"
    return ticked.where(F.col("route").isin("cutoff", "mismatch")).select(
        "reference", "db", "transfer_type", F.lit("1").alias("new_interfacing"),
        F.when(closed, "N").alias("new_success"), F.when(closed, "Y").alias("new_cutoff"),
        F.lit("4").alias("log_status"), F.lit("EOD").alias("error_code"),
        F.when(closed, CLOSED).otherwise(MISMATCH).alias("reason"))


def record_dispatch(payments: DataFrame, log: DataFrame, instructions: DataFrame, tenants: DataFrame,
                    replies: DataFrame, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One dispatch pass, carried out below ``folder``; returns the routed queue.

    Writes an ``outbox`` document per payment to send (payment and resend count
    name it, so a repeated pass sends nothing twice) and what ``record_failures``
    writes for payments in cut-off or with the wrong amount.
    """
    ticked = stored(folder, "queue", dispatch_tick(payments, log, instructions, tenants, replies, as_of))
    sent = ticked.where("route = 'send'")
    write_outbox(payments.sparkSession, outbox_documents(sent, instructions), f"{folder}/outbox")
    record_failures(payments, dispatch_failures(ticked), folder, as_of)
    return ticked


def dispatch_tick_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One dispatch pass: every queued payment with its action and route.  Its
    documents and changes are written to tables of this run."""
    payments, log, _, tenants, replies = _dispatch_inputs(spark, tables_dir)
    ticked = record_dispatch(payments, log, read_table(spark, tables_dir, "instructions"), tenants, replies,
                             run_folder(spark, "dispatch"), as_of)
    return ticked.select("reference", "db", "transfer_type",
                         F.coalesce("action", F.lit("PAYMENT")).alias("action"), "route")


# ---------------------------------------------------------------- documents

def instruction_payload(row_struct_cols: list[Column] | None = None) -> Column:
    """The instruction as the gateway's JSON document: camelCase keys, every
    key present, NULL as null, dates as yyyy-MM-dd, money as numbers."""
    cols = [F.col("reference").alias(INSTRUCTION_REFERENCE_WIRE)]
    cols += [F.col(n).alias(camel(n)) for n in INSTRUCTION_FIELDS]
    return F.to_json(F.struct(*(row_struct_cols or cols)), {"ignoreNullFields": "false"})


def encode_payload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored instruction encoded as the gateway's JSON document."""
    i = read_table(spark, tables_dir, "instructions")
    return i.select("reference", instruction_payload().alias("payload"))


def idempotency_key(target: Column, reference: Column, resend_count: Column) -> Column:
    """Hex SHA-256 of 'target|reference|resend count'."""
    return F.sha2(F.concat_ws("|", target, reference, resend_count.cast("string")), 256)


def outbox_documents(payments: DataFrame, instructions: DataFrame) -> DataFrame:
    """One gateway document per waiting (reference, resend count) that has an
    instruction; a retry of the same send has the same key."""
    waiting = (payments.where(F.col("interfacing") == "0")
               .select("reference", F.coalesce("resend_count", F.lit(0)).cast("int")
                       .alias("resend_count")).distinct())
    fields = [n for n in INSTRUCTION_FIELDS]
    one = (instructions.groupBy("reference").agg(F.max(F.struct(*fields)).alias("i"))
           .select("reference", "i.*"))
    target = F.lit(GATEWAY)
    return (waiting.join(one, "reference", "inner")
            .select(target.alias("target"), "reference", "resend_count",
                    idempotency_key(target, F.col("reference"), F.col("resend_count"))
                    .alias("idempotency_key"),
                    instruction_payload().alias("payload")))


def signing_input(payments: DataFrame, instructions: DataFrame, tenants: DataFrame,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hash of the text the gateway signature covers: client id, secret,
    timestamp, debit account, credit account, amount and reference with no
    separator.  The text holds the secret, so only its SHA-1 leaves the job."""
    queue = (payments.where(F.col("interfacing") == "0")
             .select("reference", "db", "client_id").distinct())
    joined = (queue.join(instructions.select("reference", "debit_account", "credit_account",
                                             "debit_amount"), "reference", "inner")
              .join(tenants.select("db", "client_id", "client_secret"), ["db", "client_id"],
                    "inner"))
    text = F.concat(F.col("client_id"), F.col("client_secret"),
                    TM.iso_ts(TM.as_of_literal(as_of)), F.col("debit_account"),
                    F.col("credit_account"), F.col("debit_amount").cast("string"),
                    F.col("reference"))
    return (joined.where(text.isNotNull())
            .select("reference", "db", F.sha1(F.encode(text, "UTF-8")).alias("sign_hash")))


def signing_input_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Signature-input hashes for queued payments."""
    return signing_input(
        read_table(spark, tables_dir, "payments", ["reference", "db", "client_id",
                                                   "interfacing"]),
        read_table(spark, tables_dir, "instructions"),
        read_table(spark, tables_dir, "tenants", ["db", "client_id", "client_secret"]), as_of)


def write_outbox(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Append documents to the outbox table at ``path``, skipping any whose
    idempotency key is already there; returns the outbox.  The table is
    partitioned by target and a hash bucket of the key, so the check reads
    only the buckets a batch of documents falls into.  No task ever calls a
    bank or an ERP: delivery reads the outbox."""
    rows = documents.withColumn("key_bucket", key_bucket(F.col("idempotency_key")))
    ensure_table(spark, path, rows.schema, ["target", "key_bucket"])
    append_new(spark, rows, path, ["idempotency_key"], rows.schema, ["target", "key_bucket"])
    return read_sink(spark, path, rows.schema).drop("key_bucket")


def write_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway documents of the waiting payments written to a fresh outbox."""
    docs = outbox_documents(read_table(spark, tables_dir, "payments",
                                       ["reference", "resend_count", "interfacing"]),
                            read_table(spark, tables_dir, "instructions"))
    out = write_outbox(spark, docs, f"{run_folder(spark, 'outbox')}/outbox")
    return out.select("target", "reference", "resend_count", "idempotency_key", "payload")


def join_instruction_tenant(instructions: DataFrame, payments: DataFrame,
                            tenants: DataFrame) -> DataFrame:
    """Instruction, header and tenant joined: reference, then database name
    plus client id (all exact)."""
    keys = payments.select("reference", "db", "client_id").distinct()
    return (instructions.join(keys, "reference", "inner")
            .join(tenants.select("db", "client_id", "db_code"), ["db", "client_id"], "inner"))


def join_instruction_tenant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instructions with their header's tenant code and client id."""
    out = join_instruction_tenant(
        read_table(spark, tables_dir, "instructions", ["reference", "debit_amount"]),
        read_table(spark, tables_dir, "payments", ["reference", "db", "client_id"]),
        read_table(spark, tables_dir, "tenants", ["db", "client_id", "db_code"]))
    return out.select("reference", "db", "client_id", "db_code", "debit_amount")
