"""Streaming jobs over the warehouse extracts, run to completion of the available files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.session import source_output
from loanscope.sources.tables import Warehouse
from loanscope.streaming.assignments import current_from_stream, start_assignment_stream
from loanscope.streaming.payments import payment_flags, start_payment_flags


def payment_stream_default_flags(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per-loan payment counts, overdue counts and default flags maintained by a stream."""
    out = out_root or source_output(spark, Warehouse(spark, root).path("fact_loan_payment"))
    start_payment_flags(spark, Warehouse(spark, root).path("fact_loan_payment"), out,
                        f"{out}/_checkpoints/payment_flags")
    return payment_flags(spark, out)


PAYMENT_STREAM_DEFAULT_FLAGS_SQL = """
WITH cur AS (
  SELECT * FROM fact_loan_payment
  QUALIFY row_number() OVER (PARTITION BY sk_payment_fact ORDER BY extract_ts DESC) = 1)
SELECT sk_loan_fact, count(*) AS payments,
       count(*) FILTER (WHERE sk_payment_status = 1) AS overdue_payments,
       bool_or(coalesce(sk_payment_status = 1, false) OR coalesce(days_late, 0) > 90) AS is_default
FROM cur GROUP BY sk_loan_fact"""


def assignment_stream_current(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Current cluster label per loan and algorithm maintained by a stream of deliveries."""
    out = out_root or source_output(spark, Warehouse(spark, root).path("cluster_assignment"))
    start_assignment_stream(spark, Warehouse(spark, root).path("cluster_assignment"), out,
                            f"{out}/_checkpoints/assignments")
    return current_from_stream(spark, out)


ASSIGNMENT_STREAM_CURRENT_SQL = """
SELECT * FROM cluster_assignment
QUALIFY row_number() OVER (PARTITION BY algorithm, sk_loan_fact ORDER BY created_at DESC) = 1"""
