import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators.portfolio_loss import loss_distribution
from loanscope.sources.tables import Warehouse


def simulated(loans, years=200_000):
    """Losses of a plain simulation, borrower by borrower."""
    rng, total = np.random.default_rng(3), np.zeros(years)
    z = rng.standard_normal(years)
    own = loans.sk_customer.fillna(-1 - loans.sk_loan_fact)
    for _, part in loans.groupby(own):
        standing = math.sqrt(0.15) * z + math.sqrt(0.85) * rng.standard_normal(years)
        for amount, p in zip(part.disbursed_amount.astype(float), part.pd_score.astype(float)):
            total += 0.45 * amount * (standing < (NormalDist().inv_cdf(p) if 0 < p < 1 else math.copysign(99, p - 0.5)))
    return total


@pytest.mark.parametrize("many", [False, True])
def test_levels_agree_with_a_plain_simulation(spark, small, many):
    loans = Warehouse(spark, small).loans().select("sk_loan_fact", "sk_customer", "disbursed_amount", "pd_score")
    if many:  # made-up book of 3,000 small borrowers of up to three loans each, and one borrower with a third of the exposure
        loans = spark.range(6000).select(
            F.col("id").alias("sk_loan_fact"), F.when(F.col("id") % 7 > 0, F.col("id") % 3001).alias("sk_customer"),
            F.when(F.col("id") == 5, 900_000).otherwise(100 + F.col("id") % 400).cast("decimal(15,2)").alias("disbursed_amount"),
            ((F.col("id") % 50) / 1000).cast("decimal(5,4)").alias("pd_score"))
    used = loans.where("disbursed_amount > 0 and pd_score is not null").toPandas()
    plain = simulated(used)
    got = loss_distribution(loans).orderBy("level").collect()
    assert got[0].expected_loss == pytest.approx(0.45 * float((used.disbursed_amount * used.pd_score).sum()))
    assert [r.loss for r in got] == sorted(r.loss for r in got)
    for r in got:
        slack = (1 - r.level) / 3
        assert (plain <= r.loss * (1 + 1e-9)).mean() >= r.level - slack and (plain < r.loss * (1 - 1e-9)).mean() <= r.level + slack
        assert r.unexpected_loss == pytest.approx(r.loss - r.expected_loss)


def test_amounts_scale_and_empty_books_lose_nothing(spark, small):
    loans = Warehouse(spark, small).loans()
    once, twice = (loss_distribution(df).collect() for df in (loans, loans.withColumn("disbursed_amount", F.col("disbursed_amount") * 2)))
    for a, b in zip(once, twice):
        assert tuple(b)[1:] == pytest.approx([2 * x for x in tuple(a)[1:]])
    assert [tuple(r)[1:] for r in loss_distribution(loans.limit(0)).collect()] == [(0, 0, 0)] * 3


def test_one_loan_is_lost_whole_or_not_at_all(spark):
    # Made-up loans of one borrower: they default together, the riskier one first.
    loans = spark.createDataFrame([(1, 1, 100, 0.05), (2, 1, 300, 0.005), (3, 2, 50, 0.0), (4, 2, None, 0.9)], "a int, b int, c int, d double").selectExpr(
        "cast(a as long) sk_loan_fact", "cast(b as long) sk_customer", "cast(c as decimal(15,2)) disbursed_amount", "cast(d as decimal(5,4)) pd_score")
    assert [r.loss for r in loss_distribution(loans).orderBy("level").collect()] == pytest.approx([0, 45, 180])
