"""How payments move through the log over time, and keeping that log short.

One payment may hold a large share of all history rows.  Its rows are therefore
reduced per day first; only one row a day meets the others of the payment.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon import DEFAULT_AS_OF
from payrecon.functions.times import as_of_literal
from payrecon.operators.attempts import unique_rows
from payrecon.session import run_folder
from payrecon.sources.published import publish, stored
from payrecon.sources.tables import read_table

SUM_MONEY = "decimal(28,2)"
ARCHIVE_DAYS = 30


def status_transitions(log: DataFrame) -> DataFrame:
    """Steps from each logged status to the payment's next one, by time, then
    seq: how many, of how many payments, and how long they took."""
    rows = unique_rows(log, "reference", "status", "trans_ts").withColumn("day", F.to_date("trans_ts"))
    at = F.struct("trans_ts", "seq", "status")
    within = rows.select("reference", at.alias("a"), F.lead(at).over(
        Window.partitionBy("reference", "day").orderBy("trans_ts", "seq")).alias("b"))
    days = rows.groupBy("reference", "day").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    between = days.select("reference", F.col("last").alias("a"), F.lead("first").over(
        Window.partitionBy("reference").orderBy("day")).alias("b"))
    steps = within.unionByName(between).where(F.col("b").isNotNull())
    micros = F.unix_micros("b.trans_ts") - F.unix_micros("a.trans_ts")
    per_payment = steps.groupBy(F.col("a.status").alias("from_status"), F.col("b.status").alias("to_status"), "reference").agg(
        F.count(F.lit(1)).alias("steps"), F.sum(micros).alias("total"), F.max(micros).alias("longest"))
    return per_payment.groupBy("from_status", "to_status").agg(
        F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("payments"),
        (F.sum("total") / F.sum("steps") / 6e7).alias("avg_minutes"), (F.max("longest") / 6e7).alias("max_minutes"))


def status_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where payments go next from each status, how often and how fast."""
    return status_transitions(read_table(spark, tables_dir, "payment_log", ["seq", "reference", "status", "trans_ts"]))


def daily_positions(log: DataFrame) -> DataFrame:
    """Payments and money in each status at the end of every day, per client.

    A payment stands in one position from the day of its last row there until the
    day before its next one.  Positions count their arrivals and departures by
    day; running sums over the days give who stands there.
    """
    rows = unique_rows(log, "reference", "status", "trans_ts", "client_id", "amount")
    last = F.max(F.struct("trans_ts", "seq", "client_id", "status", "amount")).alias("r")
    ends = rows.groupBy("reference", F.to_date("trans_ts").alias("day")).agg(last)
    held = ends.select("day", F.lead("day").over(Window.partitionBy("reference").orderBy("day")).alias("until"), "r")
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("payments"),
                                        (F.coalesce("r.amount", F.lit(0)) * sign).cast(SUM_MONEY).alias("amount"))
    moves = held.select("r.client_id", "r.status", F.inline(F.array(change(F.col("day"), 1), change(F.col("until"), -1))))
    sums = moves.where(F.col("day").isNotNull()).groupBy("client_id", "status", "day").agg(
        F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    by_day = Window.partitionBy("client_id", "status").orderBy("day")
    end = rows.select(F.to_date(F.max("trans_ts"))).scalar()
    standing = sums.select("client_id", "status", "day", F.coalesce(F.lead("day").over(by_day), F.date_add(end, 1)).alias("until"),
                           F.sum("payments").over(by_day).alias("payments"), F.sum("amount").over(by_day).cast(SUM_MONEY).alias("amount"))
    return standing.where("payments > 0").select(
        F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "client_id", "status", "payments", "amount")


def daily_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payments, and how much money, stood in each status on each day."""
    return daily_positions(read_table(spark, tables_dir, "payment_log",
                                      ["seq", "reference", "status", "trans_ts", "client_id", "amount"]))


def settled_histories(log: DataFrame, receipts: DataFrame, as_of=DEFAULT_AS_OF, days: int = ARCHIVE_DAYS) -> DataFrame:
    """References with a receipt whose last history row says paid and is at
    least ``days`` old, with the size and span of their history."""
    last = F.max(F.struct("trans_ts", "seq", "status")).alias("last")
    histories = unique_rows(log, "reference", "status", "trans_ts").groupBy("reference").agg(
        F.count(F.lit(1)).alias("log_rows"), F.min("trans_ts").alias("first_ts"), last)
    old = F.col("last.trans_ts") <= as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (histories.where((F.col("last.status") == "0") & old)
            .join(receipts.select("reference").distinct(), "reference", "left_semi")
            .select("reference", "log_rows", "first_ts", F.col("last.trans_ts").alias("last_ts")))


def archive_log(log: DataFrame, receipts: DataFrame, folder: str, as_of=DEFAULT_AS_OF, days: int = ARCHIVE_DAYS) -> DataFrame:
    """Split the log into the histories of long settled payments (``archived``)
    and the rest (``payment_log``), published together below ``folder``, so that a
    run stopped midway loses and doubles no row.  Copies of a row are dropped.
    Returns the archived references.

    Only numbers are looked up by reference.  Whole rows are dealt once, by seq,
    however many of them one payment has, and then serve both tables."""
    done = stored(folder, "references", settled_histories(log, receipts, as_of, days))
    settled = (log.select("seq", "reference").join(done.select("reference"), "reference", "left_semi")
               .select("seq", F.col("reference").alias("_settled")))
    # Should rows of several payments share a seq, the least reference stays, as
    # it does among the settled ones.
    row = F.struct("reference", *[c for c in log.columns if c not in ("seq", "reference")])
    rows = (log.select("seq", row.alias("_row")).unionByName(settled, allowMissingColumns=True)
            .groupBy("seq").agg(F.min("_row").alias("_row"), F.min("_settled").alias("_settled"))
            .select("seq", "_row.*", F.coalesce(F.col("_settled") == F.col("_row.reference"), F.lit(False)).alias("_moved"))
            .persist(StorageLevel.DISK_ONLY))
    try:
        publish(folder, {"archived": rows.where("_moved").select(*log.columns),
                         "payment_log": rows.where("NOT _moved").select(*log.columns)})
    finally:
        rows.unpersist()
    return done


def archive_log_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = ARCHIVE_DAYS) -> DataFrame:
    """References whose complete history left the payment log for the archive."""
    return archive_log(read_table(spark, tables_dir, "payment_log"), read_table(spark, tables_dir, "receipts", ["reference"]),
                       run_folder(spark, "log-archive"), as_of, days)


def funding_plan(payments: DataFrame, instructions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Money each source account needs per day for the payments still waiting."""
    waiting = payments.where("interfacing = '0'").select("reference").distinct()
    chosen = instructions.groupBy("reference").agg(F.max(F.struct("debit_amount", "value_date", "debit_account")).alias("i"))
    today = F.to_date(as_of_literal(as_of))
    days = (chosen.join(waiting, "reference", "left_semi")
            .groupBy("i.debit_account", F.greatest(F.coalesce("i.value_date", today), today).alias("pay_date"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum(F.coalesce("i.debit_amount", F.lit(0))).cast(SUM_MONEY).alias("amount")))
    so_far = Window.partitionBy("debit_account").orderBy("pay_date")
    return days.withColumn("cumulative", F.sum("amount").over(so_far).cast(SUM_MONEY))


def funding_plan_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily need of every source account, from the date of planning on."""
    return funding_plan(read_table(spark, tables_dir, "payments", ["reference", "interfacing"]),
                        read_table(spark, tables_dir, "instructions", ["reference", "debit_amount", "value_date", "debit_account"]), as_of)
