"""Reconciliation and operations reports over payments, receipts and the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon import DEFAULT_AS_OF
from payrecon.functions.money import to_money
from payrecon.functions.times import as_of_literal, minutes_between
from payrecon.operators.attempts import unique_rows
from payrecon.plans.history import first_receipts
from payrecon.sources import messages as M
from payrecon.sources.tables import read_table

SUM_MONEY = "decimal(28,2)"
# Relative accuracy of the quantile sketch: 1/10,000 keeps every estimate's
# rank well within 1% of the exact rank.
QUANTILE_ACCURACY = 10_000
# Target relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
TOP_VENDORS = 10


def three_way_match(payments: DataFrame, receipts: DataFrame, replies: DataFrame) -> DataFrame:
    """Header amount, receipt amount and ERP total per reference, with a status."""
    headers = (payments.where(F.col("reference").isNotNull()).groupBy("reference")
               .agg(F.max("amount").alias("header_amount")))
    paid = receipts.groupBy("reference").agg(F.max("amount").alias("receipt_amount"))
    totals = M.last_totals(replies, by_db=False).select("reference", "erp_total")
    joined = headers.join(paid, "reference", "left").join(totals, "reference", "left")
    equal = ((F.col("header_amount") == F.col("receipt_amount"))
             & (F.col("receipt_amount") == F.col("erp_total")))
    status = (F.when(F.col("receipt_amount").isNull(), F.lit("no_receipt"))
              .when(F.col("erp_total").isNull(), F.lit("no_total"))
              .when(F.coalesce(equal, F.lit(False)), F.lit("matched"))
              .otherwise(F.lit("amount_diff")))
    return joined.select("reference", "header_amount", "receipt_amount", "erp_total",
                         status.alias("status"))


def three_way_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment reconciled across header, bank receipt and ERP total."""
    return three_way_match(read_table(spark, tables_dir, "payments", ["reference", "amount"]),
                           read_table(spark, tables_dir, "receipts", ["reference", "amount"]),
                           read_table(spark, tables_dir, "erp_replies"))


def _tenant_of_reference(payments: DataFrame) -> DataFrame:
    return payments.groupBy("reference").agg(F.min("db").alias("db"))


def daily_settlement_report(receipts: DataFrame, payments: DataFrame) -> DataFrame:
    """Settled receipts and amounts per tenant and day (one receipt per id)."""
    firsts = first_receipts(receipts)
    tenant = _tenant_of_reference(payments)
    return (firsts.join(tenant, "reference", "left")
            .groupBy("db", "received_date")
            .agg(F.count(F.lit(1)).alias("settled"),
                 F.sum("amount").cast(SUM_MONEY).alias("amount")))


def daily_settlement_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled payments and amounts per tenant and day."""
    return daily_settlement_report(
        read_table(spark, tables_dir, "receipts",
                   ["trx_id", "reference", "amount", "received_date"]),
        read_table(spark, tables_dir, "payments", ["reference", "db"]))


def aging_buckets(payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Waiting payments per tenant in age buckets as of a time."""
    now = as_of_literal(as_of)
    waiting = payments.where((F.col("interfacing") == "0") & F.col("trans_ts").isNotNull())
    age = F.unix_micros(now) - F.unix_micros(F.col("trans_ts"))
    hour = 3_600_000_000
    bucket = (F.when(age < 0, F.lit("future")).when(age < hour, F.lit("<1h"))
              .when(age < 24 * hour, F.lit("1h-1d")).when(age < 7 * 24 * hour, F.lit("1d-7d"))
              .otherwise(F.lit(">=7d")))
    return (waiting.groupBy("db", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast(SUM_MONEY).alias("amount")))


def aging_buckets_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age profile of the payments still waiting to be sent, per tenant."""
    return aging_buckets(read_table(spark, tables_dir, "payments",
                                    ["db", "interfacing", "trans_ts", "amount"]), as_of)


def duplicate_callbacks(events: DataFrame) -> DataFrame:
    """Transaction ids whose success callback arrived more than once."""
    ok = M.success_callbacks(events)
    return (ok.groupBy("trx_id")
            .agg(F.count(F.lit(1)).alias("events"), F.min("event_ts").alias("first_ts"),
                 F.max("event_ts").alias("last_ts"),
                 F.count_distinct("reference").alias("references"))
            .where(F.col("events") >= 2))


def duplicate_callbacks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success callbacks delivered more than once."""
    return duplicate_callbacks(read_table(spark, tables_dir, "gateway_events"))


def acceptance_latencies(log: DataFrame) -> DataFrame:
    """Minutes from the first acceptance of each (reference, id) to the first
    paid or failed row at or after it; pairs without outcome are left out."""
    rows = unique_rows(log, "reference", "trx_id", "status", "trans_ts")
    keyed = rows.where(F.col("trx_id").isNotNull() & (F.col("trx_id") != ""))
    accepted = (keyed.where(F.col("status") == "2").groupBy("reference", "trx_id")
                .agg(F.min("trans_ts").alias("accepted_ts")))
    outcomes = (keyed.where(F.col("status").isin("0", "4"))
                .select("reference", "trx_id", F.col("trans_ts").alias("outcome_ts")).distinct())
    first = (accepted.join(outcomes, ["reference", "trx_id"], "inner")
             .where(F.col("outcome_ts") >= F.col("accepted_ts"))
             .groupBy("reference", "trx_id", "accepted_ts")
             .agg(F.min("outcome_ts").alias("outcome_ts")))
    return first.select("reference", "trx_id",
                        minutes_between(F.col("accepted_ts"), F.col("outcome_ts"))
                        .alias("latency"))


def callback_latency_quantiles(log: DataFrame, payments: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile acceptance-to-outcome minutes per tenant,
    from a mergeable quantile sketch (partial per task, merged per tenant)."""
    lat = acceptance_latencies(log).join(_tenant_of_reference(payments), "reference", "left")
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lat.groupBy("db").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
            .select("db", "pairs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def callback_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance-to-outcome latency quantiles per tenant."""
    return callback_latency_quantiles(
        read_table(spark, tables_dir, "payment_log",
                   ["seq", "reference", "trx_id", "status", "trans_ts"]),
        read_table(spark, tables_dir, "payments", ["reference", "db"]))


def approx_distinct_vendors(payments: DataFrame) -> DataFrame:
    """Estimated distinct vendors per tenant and month (HyperLogLog++ sketch),
    vendor compared trimmed and case-folded."""
    dated = payments.where(F.col("trans_ts").isNotNull())
    key = F.lower(F.trim(F.col("vendor")))
    vendor = F.when(key != "", key)
    grouped = (dated.groupBy("db", F.date_format("trans_ts", "yyyy-MM").alias("month"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.approx_count_distinct(vendor, DISTINCT_RSD).alias("vendors")))
    return grouped.select("db", "month", "rows",
                          F.least(F.col("vendors"), F.col("rows")).alias("vendors"))


def approx_distinct_vendors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vendors paid per tenant and month, estimated."""
    return approx_distinct_vendors(read_table(spark, tables_dir, "payments",
                                              ["db", "vendor", "trans_ts"]))


def tenant_failure_rates(log: DataFrame, payments: DataFrame) -> DataFrame:
    """Failed share of payments per tenant and channel, with the most frequent
    error code of their failures (ties to the smallest code)."""
    pays = payments.select("db", "transfer_type", "reference").distinct()
    fails = unique_rows(log.where(F.col("status") == "4"), "reference", "error_code")
    per_ref = fails.groupBy("reference", "error_code").agg(F.count(F.lit(1)).alias("n"))
    failed_refs = per_ref.select("reference").distinct().withColumn("failed", F.lit(1))
    counts = (pays.join(failed_refs, "reference", "left")
              .groupBy("db", "transfer_type")
              .agg(F.count(F.lit(1)).alias("payments"),
                   F.sum(F.coalesce("failed", F.lit(0))).cast("long").alias("failed")))
    codes = (pays.join(per_ref.where(F.col("error_code").isNotNull()
                                     & (F.col("error_code") != "")), "reference", "inner")
             .groupBy("db", "transfer_type", "error_code").agg(F.sum("n").alias("n"))
             .groupBy("db", "transfer_type")
             .agg(F.min(F.struct((-F.col("n")).alias("neg"), "error_code")).alias("top")))
    # NULL tenant or channel is a group of its own, so match keys null-safely.
    codes = codes.withColumnRenamed("db", "_db").withColumnRenamed("transfer_type", "_tt")
    same = (counts["db"].eqNullSafe(codes["_db"])
            & counts["transfer_type"].eqNullSafe(codes["_tt"]))
    return (counts.join(codes, same, "left")
            .select("db", "transfer_type", "payments", "failed",
                    (F.col("failed") / F.col("payments")).cast("double").alias("failure_rate"),
                    F.col("top.error_code").alias("top_error")))


def tenant_failure_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate and dominant error per tenant and channel."""
    return tenant_failure_rates(
        read_table(spark, tables_dir, "payment_log", ["seq", "reference", "status",
                                                      "error_code"]),
        read_table(spark, tables_dir, "payments", ["db", "transfer_type", "reference"]))


def top_vendors_by_amount(receipts: DataFrame, payments: DataFrame,
                          k: int = TOP_VENDORS) -> DataFrame:
    """The k vendors with the largest settled amount per tenant.

    The ranking window runs over per-(tenant, vendor) totals, and Spark plans
    ``row_number() <= k`` as a per-partition group limit before the sort."""
    firsts = first_receipts(receipts)
    owner = (payments.groupBy("reference")
             .agg(F.min(F.struct("db", "vendor")).alias("o"))
             .select("reference", F.col("o.db").alias("db"),
                     F.upper(F.trim(F.col("o.vendor"))).alias("vendor")))
    totals = (firsts.join(owner, "reference", "inner")
              .groupBy("db", "vendor")
              .agg(F.sum("amount").cast(SUM_MONEY).alias("settled"),
                   F.count(F.lit(1)).alias("receipts")))
    rank = Window.partitionBy("db").orderBy(F.col("settled").desc_nulls_last(),
                                            F.col("vendor").asc_nulls_last())
    return (totals.withColumn("position", F.row_number().over(rank))
            .where(F.col("position") <= k)
            .select("db", "vendor", "settled", "receipts", F.col("position").cast("int")))


def top_vendors_by_amount_job(spark: SparkSession, tables_dir: str,
                              k: int = TOP_VENDORS) -> DataFrame:
    """Ten vendors with the largest settled amounts in each tenant."""
    return top_vendors_by_amount(
        read_table(spark, tables_dir, "receipts",
                   ["trx_id", "reference", "amount", "received_date"]),
        read_table(spark, tables_dir, "payments", ["reference", "db", "vendor"]), k)


def orphan_receipts(receipts: DataFrame, payments: DataFrame, log: DataFrame) -> DataFrame:
    """Receipts that no header or no paid log row explains."""
    pairs = receipts.select("trx_id", "reference").distinct()
    headers = (payments.select("reference").where(F.col("reference").isNotNull()).distinct()
               .withColumn("has_header", F.lit(True)))
    paid = (log.where(F.col("status") == "0").select("reference").distinct()
            .withColumn("has_paid_log", F.lit(True)))
    out = (pairs.join(headers, "reference", "left").join(paid, "reference", "left")
           .select("trx_id", "reference",
                   F.coalesce("has_header", F.lit(False)).alias("has_header"),
                   F.coalesce("has_paid_log", F.lit(False)).alias("has_paid_log")))
    return out.where(~F.col("has_header") | ~F.col("has_paid_log"))


def orphan_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts the payment records cannot explain."""
    return orphan_receipts(read_table(spark, tables_dir, "receipts", ["trx_id", "reference"]),
                           read_table(spark, tables_dir, "payments", ["reference"]),
                           read_table(spark, tables_dir, "payment_log", ["reference", "status"]))


HOTSPOTS = 20


def resend_hotspots(log: DataFrame, payments: DataFrame, k: int = HOTSPOTS) -> DataFrame:
    """The ``k`` references with the most log rows: their attempts, resends
    and failures and their share of the whole log.  A reference stuck in a
    resend loop shows up here long before it shows up in a queue.

    Counting is a partial aggregation per reference, so the hot reference
    itself is reduced on the map side; the share uses the log size as a
    scalar subquery, and only the per-reference totals are ranked."""
    rows = unique_rows(log, "reference", "trx_id", "status")
    total = rows.select(F.count(F.lit(1))).scalar()
    per_ref = rows.groupBy("reference").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_distinct(F.coalesce("trx_id", F.lit("0"))).alias("attempts"),
        F.count(F.when(F.col("status") == "3", True)).alias("resends"),
        F.count(F.when(F.col("status") == "4", True)).alias("failures"))
    ranked = (per_ref.join(_tenant_of_reference(payments), "reference", "left")
              .withColumn("share", (F.col("log_rows") / total).cast("double")))
    order = Window.orderBy(F.col("log_rows").desc(), F.col("reference").asc_nulls_last())
    top = ranked.orderBy(F.col("log_rows").desc(), F.col("reference").asc_nulls_last()).limit(k)
    return top.select("reference", "db", "log_rows", "attempts", "resends", "failures", "share",
                      F.row_number().over(order).cast("int").alias("position"))


def resend_hotspots_job(spark: SparkSession, tables_dir: str, k: int = HOTSPOTS) -> DataFrame:
    """References that dominate the payment log, with their resend churn."""
    return resend_hotspots(read_table(spark, tables_dir, "payment_log",
                                      ["seq", "reference", "trx_id", "status"]),
                           read_table(spark, tables_dir, "payments", ["reference", "db"]), k)


REPEAT_DAYS = 30


def double_payments(payments: DataFrame, submissions: DataFrame, receipts: DataFrame,
                    days: int = REPEAT_DAYS) -> DataFrame:
    """Payments that may be asked for twice: one vendor, account and amount
    under different references, each request at most ``days`` (1 or more) after
    the one before.

    Requests of a day always belong together, so only the days of a vendor,
    account and amount are put in order, however many requests they had.  The
    requests themselves then meet only the days of groups with several references."""
    b = F.col("b")
    sent = M.submission_bodies(submissions).where("valid").select(
        b["referency"].alias("reference"), b["vendor"].alias("vendor"), b["account"].alias("account"),
        to_money(b["amount"]).alias("amount"), F.col("event_ts").alias("at"))
    asked = payments.select("reference", "vendor", "account", "amount", F.col("trans_ts").alias("at")).unionByName(sent)
    given = lambda name: F.trim(name) != ""
    same = ["vendor", "account", "amount"]
    requests = (asked.where(given("reference") & given("vendor") & given("account")
                            & F.col("amount").isNotNull() & F.col("at").isNotNull())
                .select(F.lower(F.trim("vendor")).alias("vendor"), "account", "amount", F.to_date("at").alias("day"), "at", "reference"))

    by_day, all_days = Window.partitionBy(*same).orderBy("day"), Window.partitionBy(*same)
    continues = F.col("first") <= F.lag("last").over(by_day) + F.expr(f"INTERVAL {int(days)} DAYS")
    active = (requests.groupBy(*same, "day")
              .agg(F.min("at").alias("first"), F.max("at").alias("last"),
                   F.min("reference").alias("low"), F.max("reference").alias("high"))
              .withColumn("several", F.min("low").over(all_days) < F.max("high").over(all_days))
              .withColumn("start", F.when(F.coalesce(continues, F.lit(False)), None).otherwise(F.col("first")))
              .select(*same, "day", "several", F.last("start", ignorenulls=True).over(by_day).alias("first_ts"))
              .where("several").drop("several"))
    each = (requests.join(active, [*same, "day"]).groupBy(*same, "first_ts", "reference")
            .agg(F.max("at").alias("last")))
    known = receipts.select("reference").distinct().withColumn("has_receipt", F.lit(True))
    groups = each.join(known, "reference", "left").groupBy(*same, "first_ts").agg(
        F.max("last").alias("last_ts"), F.count(F.lit(1)).alias("payments"), F.count("has_receipt").alias("paid"))
    return groups.where("payments > 1").select(
        *same, "first_ts", "last_ts", "payments", "paid",
        (F.col("amount") * (F.col("payments") - 1)).cast(SUM_MONEY).alias("excess"))


def double_payments_job(spark: SparkSession, tables_dir: str, days: int = REPEAT_DAYS) -> DataFrame:
    """Vendors, accounts and amounts requested under several references within weeks."""
    return double_payments(
        read_table(spark, tables_dir, "payments", ["reference", "vendor", "account", "amount", "trans_ts"]),
        read_table(spark, tables_dir, "submissions", ["seq", "event_ts", "body"]),
        read_table(spark, tables_dir, "receipts", ["reference"]), days)
