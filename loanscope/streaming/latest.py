"""Streaming "latest row per key wins" with an append-only change log.

A streaming aggregation keeps the current row of every key in Spark's state
store and passes on each key that a micro-batch touched.  Every batch is
appended to a log of Parquet files; readers take the latest row per key from
it.  A batch that is replayed after a failure appends rows that the log has
already, which changes no result, so no record of applied batches is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators.current import latest_per_key


def log_latest(stream: DataFrame, keys: list[str], ts: str, log: str, checkpoint: str, available_now: bool = True):
    """Start (or resume) a stream that appends the current row of every changed key to ``log``.

    No watermark is set, since a late restatement must still count: the state
    holds one row per key.
    """
    row = F.struct(*stream.columns)
    current = stream.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max_by(row, F.col(ts)).alias("_row"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select("_row.*").write.mode("append").parquet(log)

    writer = current.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_latest(spark: SparkSession, log: str, schema: str, keys: list[str], ts: str) -> DataFrame:
    """The current row of every key in ``log``."""
    return latest_per_key(spark.read.schema(schema).parquet(log), keys, ts)


def stream_source(spark: SparkSession, path: str, ddl: str, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, with the declared schema.

    A path without glob characters is turned into a one-match glob (its
    last character as a class), so a single file and a folder of arriving
    files are both valid sources.
    """
    if not any(ch in path for ch in "*?[{"):
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
