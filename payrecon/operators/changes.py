"""What a change of payments does to headers and history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# History rows that no message caused are numbered from here on.
OWN_NUMBERS = 1 << 62


def own_number(*keys: Column) -> Column:
    """Arrival number for a history row that no message caused: above all numbers
    of messages, and the same whenever the same step is run again."""
    return F.xxhash64(*keys).bitwiseAND(F.lit(OWN_NUMBERS - 1)) + F.lit(OWN_NUMBERS)


def latest_headers(payments: DataFrame) -> DataFrame:
    """One header per reference: the one with the latest time."""
    rest = [c for c in payments.columns if c not in ("reference", "trans_ts")]
    return (payments.groupBy("reference").agg(F.max(F.struct("trans_ts", *rest)).alias("h"))
            .select("reference", "h.*"))


def log_rows(changes: DataFrame, headers: DataFrame) -> DataFrame:
    """History rows of changes (seq, reference, trans_ts, status, reason,
    error_code), with the other fields copied from the header."""
    copied = headers.select(
        "reference", "out_type", "payment_no", "trx_id", "vendor", "account", "amount",
        "bank_charge", "flag_udo", "source_account", "transfer_type", "client_id")
    return changes.join(copied, "reference", "inner").select(
        "seq", "reference", "out_type", "payment_no", "trx_id", "vendor", "account", "amount",
        "trans_ts", "status", "reason", "bank_charge", "flag_udo", "source_account",
        "transfer_type", "client_id", "error_code")


def change_rows(table: DataFrame, changes: DataFrame, keys: Sequence[str], values: Mapping[str, Column],
                only: Column) -> DataFrame:
    """Next snapshot: rows that satisfy ``only`` and whose keys are in ``changes``
    (one row per key) get new values.  These may use all columns of the table,
    and other columns of ``changes`` as fields of ``change``."""
    rest = [c for c in changes.columns if c not in keys]
    marked = changes.select(*keys, F.struct(*rest, F.lit(True).alias("hit")).alias("change"))
    hit = F.coalesce(F.col("change.hit") & only, F.lit(False))
    return table.join(marked, list(keys), "left").select(
        *[F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in table.columns])
