import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators.default_model import default_model, fit_folds
from loanscope.plans import credit
from loanscope.sources.tables import Warehouse


def ranked_right(score, bad):
    """Share of pairs of a defaulted and a sound loan in which the defaulted one scores higher."""
    ranks = score.rank().to_numpy()
    n = bad.sum()
    return (ranks[bad].sum() - n * (n + 1) / 2) / (n * (len(bad) - n))


def test_learnt_probabilities_rank_as_well_as_the_score_and_meet_the_default_rate(spark, medium):
    got = credit.default_model(spark, medium).join(Warehouse(spark, medium).loans().select("sk_loan_fact", "pd_score"), "sk_loan_fact").toPandas()
    assert got.default_probability.between(0, 1).all() and got.sk_loan_fact.is_unique and len(got) == 6000
    known = got[got.is_default.notna()]
    bad = known.is_default.astype(bool)
    assert known.default_probability.mean() == pytest.approx(bad.mean(), rel=0.1)
    scored = known.pd_score.notna()
    assert ranked_right(known.default_probability[scored], bad[scored].to_numpy()) > \
        ranked_right(known.pd_score[scored].astype(float), bad[scored].to_numpy()) - 0.05


def made_up(spark, n):
    """Made-up loans whose risk grows with x, each with one payment."""
    loans = spark.range(n).select(F.col("id").alias("sk_loan_fact"), ((F.col("id") * 37 % 101) / 50 - 1).alias("x"))
    payments = loans.select(F.col("sk_loan_fact").alias("sk_payment_fact"), "sk_loan_fact",
                            F.when(F.col("sk_loan_fact") * 53 % 97 / 97 < 0.5 + F.col("x") * 0.4, 1).otherwise(2).cast("long").alias("sk_payment_status"),
                            F.lit(0).alias("days_late"), F.lit("2024-05-01").cast("timestamp_ntz").alias("extract_ts"))
    return loans, payments


def test_own_and_repeated_payments_change_nothing(spark):
    loans, payments = made_up(spark, 400)
    flipped = payments.withColumn("sk_payment_status", F.when(F.col("sk_loan_fact") == 7, 3 - F.col("sk_payment_status")).otherwise(F.col("sk_payment_status")))
    def probabilities(rows):
        return {r.sk_loan_fact: r.default_probability for r in default_model(loans, rows, ["x"]).collect()}

    before = probabilities(payments)
    changed = probabilities(flipped)
    assert changed[7] == pytest.approx(before[7], abs=2e-9) and changed != before
    assert probabilities(payments.unionByName(payments)) == pytest.approx(before, abs=2e-9)


def test_few_outcomes(spark):
    loans, payments = made_up(spark, 30)
    for known in (0, 1, 2):
        got = default_model(loans, payments.where(f"sk_loan_fact < {known}"), ["x"]).collect()
        for r in got:
            assert (r.is_default is None) == (r.sk_loan_fact >= known)
            assert (r.default_probability is None) == (known - (r.sk_loan_fact < known) == 0)


def test_weights_solve_the_likelihood_equations(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 2))
    bad = (rng.random(300) < 1 / (1 + np.exp(1 - x @ [1.5, -0.5]))).astype(float)
    rows = spark.createDataFrame([(i % 3, float(b), [float(v) for v in r]) for i, (b, r) in enumerate(zip(bad, x))], "fold int, bad double, x array<double>")
    for fold, w in enumerate(fit_folds(rows, 2, 3)):
        others = np.arange(300) % 3 != fold
        ones = np.column_stack([x, np.ones(300)])[others]
        left = ones.T @ (bad[others] - 1 / (1 + np.exp(-ones @ w))) - np.array([1, 1, 0.01]) * w
        assert np.abs(left).max() < 1e-6
