"""Send attempts derived from the payment log.

An attempt is a distinct (reference, transaction id) pair of the log.  A
blank id marks the first send ('PAYMENT'); any other id, including a missing
one (read as '0'), marks a resend ('RESEND_PAYMENT').

All groupings here are aggregations with map-side partial combine, so a
reference that holds a large share of the log (a resend loop) is reduced on
the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.operators.keyed import numbered

PAYMENT = "PAYMENT"
RESEND = "RESEND_PAYMENT"


def action_of(trx_id: Column) -> Column:
    return F.when(trx_id == "", F.lit(PAYMENT)).otherwise(F.lit(RESEND))


def distinct_attempts(log: DataFrame) -> DataFrame:
    """Distinct (reference, trx_id); a NULL id is its own value."""
    return log.select("reference", "trx_id").distinct()


def classify_action(log: DataFrame) -> DataFrame:
    """Distinct attempts with a NULL id read as '0', each classified."""
    trx = F.coalesce(F.col("trx_id"), F.lit("0"))
    return (log.select("reference", trx.alias("trx_id")).distinct()
            .withColumn("action", action_of(F.col("trx_id"))))


def rank_attempts(log: DataFrame, folder: str) -> DataFrame:
    """Number each reference's attempts by action, then id (a total order)."""
    return numbered(classify_action(log), "reference", ["action", "trx_id"], "attempt_no", folder)


def top_attempt(log: DataFrame) -> DataFrame:
    """The highest attempt of each reference (a resend if any, then the
    greatest id) and the number of distinct attempts.  Computed as a max over
    a struct, so no window or self-join is needed."""
    best = F.max(F.struct("action", "trx_id"))
    return (classify_action(log).groupBy("reference")
            .agg(best.alias("top"), F.count(F.lit(1)).alias("attempts"))
            .select("reference", F.col("top.trx_id").alias("trx_id"),
                    F.col("top.action").alias("action"), "attempts"))


def unique_rows(log: DataFrame, *columns: str) -> DataFrame:
    """Log rows reduced to ``columns`` plus ``seq``, copies sharing a seq once."""
    return log.select(*columns, "seq").distinct()


def accepted_attempts(log: DataFrame) -> DataFrame:
    """Accepted (status '2') log rows grouped by reference, id and time."""
    accepted = unique_rows(log.where(F.col("status") == "2"),
                           "reference", "trx_id", "trans_ts", "status")
    return (accepted.groupBy("reference", "trx_id", "trans_ts")
            .agg(F.max("status").alias("max_status"), F.count(F.lit(1)).alias("rows")))
