"""Reading input tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanscope.session import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The result does not depend on the executors that computed it, its plan is
    a plain scan, and Spark knows its size when it chooses joins.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sorted_runs(batches: Iterator[pa.RecordBatch], key: list[str], most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Regroup a task's rows, sorted by ``key``, into tables that hold whole keys.

    Yields ``(rows, whole)``.  A key with more than ``most`` rows comes in
    several tables, all but the last with ``whole`` false.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tail = [batch.column(k)[batch.num_rows - 1].as_py() for k in key]
        cut = batch.num_rows
        if [batch.column(k)[0].as_py() for k in key] != tail:
            low, high = 0, batch.num_rows - 1  # the first row that has the last row's key
            while low < high:
                middle = (low + high) // 2
                if [batch.column(k)[middle].as_py() for k in key] == tail:
                    high = middle
                else:
                    low = middle + 1
            cut = low
        elif held and [held[-1].column(k)[held[-1].num_rows - 1].as_py() for k in key] == tail:
            held.append(batch)
            if sum(b.num_rows for b in held) > most:
                yield pa.Table.from_batches(held), False
                held = []
            continue
        else:
            cut = 0
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]), True
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held), True
