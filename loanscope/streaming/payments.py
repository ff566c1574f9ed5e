"""Per-loan default flags kept current while payment extracts stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.labels import OVERDUE_STATUS
from loanscope.schemas import PAYMENT_DDL
from loanscope.streaming.latest import log_latest, read_latest, stream_source

COLUMNS = ["sk_payment_fact", "sk_loan_fact", "sk_payment_status", "days_late", "extract_ts"]


def _log(out_root: str) -> str:
    return f"{out_root}/payment_changes"


def start_payment_flags(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                        available_now: bool = True, max_files: int | None = None):
    """Start (or resume) the stream of payment extracts."""
    stream = stream_source(spark, source, PAYMENT_DDL, max_files).select(*COLUMNS)
    return log_latest(stream, ["sk_payment_fact"], "extract_ts", _log(out_root), checkpoint, available_now)


def payment_flags(spark: SparkSession, out_root: str) -> DataFrame:
    """Current per-loan flags, from the latest logged row of every payment."""
    rows = read_latest(spark, _log(out_root), PAYMENT_DDL, ["sk_payment_fact"], "extract_ts").select(*COLUMNS)
    overdue = F.coalesce(F.col("sk_payment_status") == OVERDUE_STATUS, F.lit(False))
    return rows.groupBy("sk_loan_fact").agg(
        F.count("*").alias("payments"), F.count_if(overdue).alias("overdue_payments"),
        F.max(overdue | (F.coalesce("days_late", F.lit(0)) > 90)).alias("is_default"))
