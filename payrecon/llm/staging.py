"""Corpus tables and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrecon.session import run_folder, ship_package

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


# Texts run from a word to whole books, so what a Python worker gets at a time is
# limited in bytes, not only in rows.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def prepare_python(spark: SparkSession) -> None:
    """Make this package importable on all workers and keep their batches small."""
    ship_package(spark)
    if int(spark.conf.get(BATCH_SETTING).removesuffix("b")) > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Once a table is written, the shuffles that led to it are of no more use.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from stored files: nothing before this point is
    computed twice, a lost executor costs only its own tasks, and the shuffle
    files behind the table are deleted at once.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, job)}/table"
    before = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)
