"""Default flags, loan economics and credit tiers.

Money stays in exact decimals until the last projection: interest, loss
and profit are decimal expressions over one common denominator and are only
turned into doubles for output, so grouped sums of them are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import first_match
from loanscope.functions.labels import OVERDUE_STATUS, TIER_BOUNDS, TIER_NAMES
from loanscope.operators.current import current_payments

DEFAULT_LGD = Decimal("0.45")
DEFAULT_DAYS = 90


def default_events(payments: DataFrame, overdue_status: int = OVERDUE_STATUS,
                   days: int = DEFAULT_DAYS) -> Column:
    """True when a payment is overdue or more than ``days`` late (NULL days count as 0)."""
    return (F.coalesce(F.col("sk_payment_status") == overdue_status, F.lit(False))
            | (F.coalesce(F.col("days_late"), F.lit(0)) > days))


def loan_payment_flags(payments: DataFrame, overdue_status: int = OVERDUE_STATUS,
                       days: int = DEFAULT_DAYS) -> DataFrame:
    """Per loan with current payments: ``has_default`` and the payment counts.

    Payments are first reduced to their current rows, so repeated and
    restated extracts never change a flag; the per-loan aggregate is then a
    hash aggregation with map-side combine.
    """
    cur = current_payments(payments, ["sk_payment_fact", "sk_loan_fact",
                                      "sk_payment_status", "days_late", "extract_ts"])
    return (cur.groupBy("sk_loan_fact")
            .agg(F.bool_or(default_events(cur, overdue_status, days)).alias("has_default"),
                 F.count("*").alias("payments"),
                 F.count_if(F.coalesce(F.col("sk_payment_status") == overdue_status,
                                       F.lit(False))).alias("overdue_payments")))


def default_flags(loans: DataFrame, payments: DataFrame, overdue_status: int = OVERDUE_STATUS,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """One row per loan with ``is_default``; loans without payments are not in default."""
    flags = loan_payment_flags(payments, overdue_status, days).select("sk_loan_fact", "has_default")
    return (loans.select("sk_loan_fact")
            .join(flags, "sk_loan_fact", "left")
            .select("sk_loan_fact", F.coalesce("has_default", F.lit(False)).alias("is_default")))


def credit_tier(score: Column, closed: str = "left", null_tier: str = TIER_NAMES[-1]) -> Column:
    """Tier of a credit score.

    ``closed="left"``: a score on a bound belongs to the higher tier;
    ``closed="right"`` puts it in the lower one.  A NULL score gets
    ``null_tier`` (the highest tier by default, as the reports count it).
    """
    cases = []
    for bound, name in zip(TIER_BOUNDS, TIER_NAMES):
        cond = score < bound if closed == "left" else score <= bound
        cases.append((cond, F.lit(name)))
    return F.when(score.isNull(), F.lit(null_tier)).otherwise(first_match(cases, F.lit(TIER_NAMES[-1])))


def credit_tiers(loans: DataFrame, closed: str = "left") -> DataFrame:
    return loans.select("sk_loan_fact", credit_tier(F.col("credit_score"), closed).alias("customer_segment"))


def economics_columns(lgd: Decimal = DEFAULT_LGD) -> dict[str, Column]:
    """Exact decimal numerators of interest, loss, profit and return per loan.

    With D the disbursed amount: interest = D * rate/100 * tenor/12 (flat),
    loss = PD * LGD * D, profit = interest - loss and roi = profit / D for
    D > 0.  Interest, profit and roi are kept over the common denominator
    1200 (``*_num``), so grouped sums stay exact and are divided once;
    ``1200 * lgd`` is one exact literal.
    """
    d = F.col("disbursed_amount")
    rate_tenor = F.col("final_rate") * F.col("tenor_months").cast("decimal(10,0)")
    margin = rate_tenor - F.lit(Decimal(1200) * lgd) * F.col("pd_score")
    return {
        "gross_num": d * rate_tenor,
        "loss_dec": F.col("pd_score") * F.lit(lgd) * d,
        "profit_num": d * margin,
        "roi_num": F.when(d > 0, margin),
    }


def per_1200(num: Column) -> Column:
    """A ``*_num`` numerator (or a sum of them) as a double amount."""
    return num.cast("double") / F.lit(1200.0)


def loan_economics_wide(loans: DataFrame, payments: DataFrame, lgd: Decimal = DEFAULT_LGD,
                        keep: list[str] | None = None) -> DataFrame:
    """Loans with default flag, tier and the exact decimal economics.

    ``keep`` lists the loan columns carried along for later grouping; only
    those are read from the scan.  Reports aggregate the exact ``*_num`` and ``loss_dec`` columns.
    """
    keep = keep or []
    need = ["sk_loan_fact", "disbursed_amount", "final_rate", "tenor_months", "pd_score",
            "credit_score"]
    cols = list(dict.fromkeys(need + keep))
    flags = loan_payment_flags(payments).select("sk_loan_fact", "has_default")
    base = loans.select(*cols).join(flags, "sk_loan_fact", "left")
    econ = economics_columns(lgd)
    return base.select(
        *cols,
        F.coalesce("has_default", F.lit(False)).alias("is_default"),
        *[e.alias(n) for n, e in econ.items()],
        credit_tier(F.col("credit_score")).alias("customer_segment"))


def loan_economics(loans: DataFrame, payments: DataFrame, lgd: Decimal = DEFAULT_LGD) -> DataFrame:
    """One row per loan: default flag, interest, expected loss, profit, ROI and tier."""
    wide = loan_economics_wide(loans, payments, lgd)
    return wide.select(
        "sk_loan_fact", "is_default",
        per_1200(F.col("gross_num")).alias("gross_interest"),
        F.col("loss_dec").cast("double").alias("expected_loss"),
        per_1200(F.col("profit_num")).alias("net_profit"),
        per_1200(F.col("roi_num")).alias("roi"),
        "customer_segment")
