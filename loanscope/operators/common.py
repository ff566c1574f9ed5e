"""Small DataFrame helpers shared by operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither repeat its work nor depend on executors."""
    path = f"{shared_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unpivot(df: DataFrame, ids: list[str], columns: list[str], name: str = "variable",
            value: str = "value", cast: str = "double") -> DataFrame:
    """Long form (ids..., name, value) of ``columns``, values cast to one type."""
    wide = df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in columns])
    return wide.unpivot(ids, columns, name, value)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
