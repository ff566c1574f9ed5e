"""Spark session helpers."""

from __future__ import annotations

import hashlib
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession


def get_spark(master: str | None = None, app_name: str = "loanscope",
              shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with settings the operators rely on.

    ANSI mode stays on (division by zero raises, so operators use
    ``try_divide``); adaptive query execution re-plans joins and coalesces
    shuffle partitions at run time and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, which run its kernels wherever the session was started."""
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='loanscope-package-')}/{package.name}", "zip",
                                  package.parent, package.name)
    spark.sparkContext.addPyFile(archive)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh scratch folder of its own; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    current = jdir.get() if jdir.isDefined() else None
    if not path:
        path = current
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session runs in one process, so its own scratch folder is shared by all tasks.
        path = tempfile.mkdtemp(prefix="loanscope-checkpoints-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if current is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


OUTPUT_DIR_CONF = "spark.loanscope.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables.

    ``spark.loanscope.output.dir`` when set, else a folder inside the shared
    checkpoint folder.
    """
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    return path.rstrip("/") if path else f"{shared_dir(spark)}/loanscope-output"


def source_output(spark: SparkSession, source: str) -> str:
    """Where a job that continues from earlier runs keeps its state for one source."""
    return f"{output_root(spark)}/source-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
