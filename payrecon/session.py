"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of times, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast
# promotion of sides that turn out small), and no web UI.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "payrecon",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All text renderings of times in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set to a shared file system.  Only when it is unset
    (a local session, as in tests) do we pick a fresh local folder and
    register it, so later calls in the same session reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="payrecon-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


_SHIPPED_FLAG = "payrecon.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (the equivalent of
    ``--py-files``), for the jobs that run Python per group.  Done once per
    session."""
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import shutil
    from pathlib import Path

    package_dir = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="payrecon-pkg-")
    archive = shutil.make_archive(f"{folder}/payrecon", "zip", root_dir=package_dir.parent,
                                  base_dir=package_dir.name)
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
