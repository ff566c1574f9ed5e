"""Current cluster label per loan and algorithm kept up to date as deliveries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.schemas import ASSIGNMENT_DDL
from loanscope.streaming.latest import log_latest, read_latest, stream_source

KEYS = ["algorithm", "sk_loan_fact"]


def _log(out_root: str) -> str:
    return f"{out_root}/assignment_changes"


def start_assignment_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                            available_now: bool = True, max_files: int | None = None):
    """Start (or resume) the stream of deliveries."""
    stream = stream_source(spark, source, ASSIGNMENT_DDL, max_files)
    return log_latest(stream, KEYS, "created_at", _log(out_root), checkpoint, available_now)


def current_from_stream(spark: SparkSession, out_root: str) -> DataFrame:
    """Latest logged delivery per (algorithm, loan)."""
    return read_latest(spark, _log(out_root), ASSIGNMENT_DDL, KEYS, "created_at")
