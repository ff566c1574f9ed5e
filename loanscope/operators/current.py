"""Reduce appended extracts and deliveries to their current rows.

Payments arrive in overlapping extracts and restatements; cluster labels
arrive in repeated deliveries.  The current row of a key is the one with
the latest timestamp; rows equal in key and timestamp are copies.

The reductions are hash aggregations with ``max_by`` per column, so Spark
combines map-side before the shuffle and never sorts whole rows.  A key's
copies are few, so no key is hot here even when one customer owns a large
share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.labels import PRIMARY_ALGORITHM


def latest_per_key(df: DataFrame, keys: list[str], ts: str,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``ts``.

    Every output column comes from that same row (``max_by`` with one
    ordering), so values are never mixed across extracts.  Columns keep
    their input order.
    """
    columns = columns or df.columns
    aggs = [F.max(ts).alias(ts)] + [
        F.max_by(c, ts).alias(c) for c in columns if c not in keys and c != ts]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*[c for c in columns])


def current_payments(payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per ``sk_payment_fact`` the row of the latest extract, columns unchanged."""
    return latest_per_key(payments, ["sk_payment_fact"], "extract_ts", columns)


def current_assignments(assignments: DataFrame) -> DataFrame:
    """Per (algorithm, loan) the latest cluster-label delivery, all columns unchanged."""
    return latest_per_key(assignments, ["algorithm", "sk_loan_fact"], "created_at")


def primary_assignment(assignments: DataFrame, loans: DataFrame | None = None,
                       algorithm: str = PRIMARY_ALGORITHM) -> DataFrame:
    """Current assignment of one algorithm, one row per loan.

    The algorithm filter is applied before the reduction so it reaches the
    Parquet scan.  With ``loans`` given, assignments of loans missing from
    the loan table are dropped (a semi join that reads only the key).
    """
    cols = [c for c in assignments.columns if c != "algorithm"]
    cur = latest_per_key(assignments.filter(F.col("algorithm") == algorithm),
                         ["sk_loan_fact"], "created_at", cols)
    if loans is not None:
        cur = cur.join(loans.select("sk_loan_fact"), "sk_loan_fact", "left_semi")
    return cur
