"""Payment history ingested as a stream into a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.schemas import TABLES
from payrecon.session import run_folder
from payrecon.streaming.common import append_new, ensure_table, read_sink, run_to_end, table_stream

LOG_TABLE = T.StructType(TABLES["payment_log"].fields + [T.StructField("log_date", T.DateType())])


def ingest_log(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append every log row once per seq (replays share a seq and are dropped),
    partitioned by the UTC date of ``trans_ts``.  No lateness limit: a row
    arriving hours late lands in its own date's partition, and the
    duplicate check reads only the partitions a batch touches."""
    ensure_table(spark, table, LOG_TABLE, ["log_date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["seq"]).withColumn("log_date", F.to_date("trans_ts"))
        append_new(spark, rows, table, ["seq"], LOG_TABLE, ["log_date"])

    run_to_end(stream, checkpoint, handle)
    return read_sink(spark, table, LOG_TABLE)


def stream_payment_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payment log into a date-partitioned table; one row per seq."""
    folder = run_folder(spark, "stream_payment_log")
    out = ingest_log(spark, table_stream(spark, tables_dir, "payment_log"),
                     f"{folder}/table", f"{folder}/checkpoint")
    return out.select("seq", "reference", "trx_id", "status", "error_code", "amount",
                      "trans_ts", "log_date")
