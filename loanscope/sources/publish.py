"""Versioned table publishing: replace whole tables without partial reads.

Parquet has no multi-table commit, so a job writes every table of a run to
a new version folder and only then appends a commit record.  Readers take
the newest committed version, so they see either all tables of a run or
none of them; a failed or interrupted run leaves an uncommitted folder that
no reader uses.  Commit records are tiny JSON datasets read back with Spark,
so the scheme works on any Hadoop-compatible file system.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, group: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/{group}/v={version}/{table}"


class KeyViolation(RuntimeError):
    """A table to publish has a NULL or repeated key."""


def check_unique(df: DataFrame, keys: list[str], table: str) -> None:
    """Fail when a key column is NULL or a key occurs twice."""
    nulls = F.lit(False)
    for k in keys:
        nulls = nulls | F.col(k).isNull()
    bad = (df.groupBy(*keys).agg(F.count("*").alias("_c"), F.max(nulls).alias("_null"))
           .filter((F.col("_c") > 1) | F.col("_null")).limit(1).collect())
    if bad:
        raise KeyViolation(f"{table}: key {keys} is NULL or repeated, e.g. {bad[0].asDict()}")


def publish(spark: SparkSession, root: str, group: str, tables: dict[str, DataFrame],
            keys: dict[str, list[str]] | None = None, version: str | None = None,
            fmt: str | dict[str, str] = "parquet", options: dict[str, str] | None = None, note: str = "",
            read_options: dict[str, str] | None = None, partition_by: dict[str, list[str]] | None = None) -> str:
    """Write ``tables`` as one new version of ``group`` and commit it.

    Each table with an entry in ``keys`` is checked on its written copy
    before the commit; a violation raises and nothing becomes visible.
    ``note`` is stored in the commit record (jobs keep their progress there).
    ``fmt`` is one format for all tables, or one by table (Parquet for the rest).
    ``partition_by`` names the columns that split a table into folders.
    """
    version = version or new_version()
    keys = keys or {}
    options = options or {}
    formats = {name: fmt if isinstance(fmt, str) else fmt.get(name, "parquet") for name in tables}
    for name, df in tables.items():
        df.write.mode("errorifexists").format(formats[name]).options(**options).partitionBy((partition_by or {}).get(name, [])).save(
            version_path(root, group, version, name))
    for name, cols in keys.items():
        written = (spark.read.format(formats[name]).options(**(read_options or options)).schema(tables[name].schema)
                   .load(version_path(root, group, version, name)))
        check_unique(written, cols, name)
    record = spark.createDataFrame(
        [(version, ",".join(sorted(tables)), ",".join(formats[t] for t in sorted(tables)), note)],
        "version string, tables string, format string, note string")
    record.coalesce(1).write.mode("errorifexists").json(
        f"{root.rstrip('/')}/{group}/{COMMITS}/{version}")
    return version


def commit_log(spark: SparkSession, root: str, group: str) -> DataFrame:
    """All commit records of ``group`` (version, tables, format, note)."""
    path = f"{root.rstrip('/')}/{group}/{COMMITS}"
    return (spark.read.schema("version string, tables string, format string, note string")
            .option("recursiveFileLookup", "true").json(path))


def latest_commit(spark: SparkSession, root: str, group: str):
    """Newest commit record of ``group`` as a Row, or None."""
    try:
        return commit_log(spark, root, group).orderBy(F.col("version").desc()).limit(1).first()
    except Exception as err:  # the folder does not exist before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def latest_version(spark: SparkSession, root: str, group: str) -> str | None:
    """Newest committed version of ``group``, or None when nothing was committed."""
    row = latest_commit(spark, root, group)
    return row["version"] if row else None


def read_published(spark: SparkSession, root: str, group: str, table: str,
                   fmt: str = "parquet", schema=None, options: dict[str, str] | None = None) -> DataFrame:
    """The table as of the newest committed version of its group."""
    version = latest_version(spark, root, group)
    if version is None:
        raise FileNotFoundError(f"nothing committed in {root}/{group}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(root, group, version, table))
