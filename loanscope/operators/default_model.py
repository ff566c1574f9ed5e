"""A default probability for every loan, learnt from how other loans were paid.

Loans are dealt into folds by a hash of their key.  One logistic regression per
fold is fitted on the loans of all other folds, and gives the fold its
probabilities.  So no loan's own payments take part in its probability.  All folds are
fitted in the same passes over the table; a pass sends only sums to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.operators.common import stored
from loanscope.operators.economics import loan_payment_flags

FOLDS = 5
MAX_PASSES, SETTLED = 25, 1e-8
#: Weight penalties of the features and of the constant, for tables with few or perfectly separable loans.
RIDGE, CONSTANT_RIDGE = 1.0, 0.01


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))


def _slopes(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of each fold's log-likelihood over the other folds' rows (fold, bad, x)."""
    folds, size = weights.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((folds, size, size + 1))
        for batch in batches:
            own, bad = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            x = np.column_stack([batch.column(2).flatten().to_numpy().reshape(len(own), size - 1), np.ones(len(own))])
            for fold in range(folds):
                others = own != fold
                part = x[others]
                p = _chance(part @ weights[fold])
                sums[fold, :, 0] += part.T @ (bad[others] - p)
                sums[fold, :, 1:] += (part * (p * (1 - p))[:, None]).T @ part
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size)), pa.array(sums.ravel())], names=["place", "value"])

    added = rows.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros(folds * size * (size + 1))
    sums[added.place] = added.value
    sums = sums.reshape(folds, size, size + 1)
    return sums[:, :, 0], sums[:, :, 1:]


def fit_folds(rows: DataFrame, size: int, folds: int = FOLDS) -> np.ndarray:
    """Weights of each fold's regression, the constant last, by Newton's method."""
    weights, penalty = np.zeros((folds, size + 1)), np.append(np.full(size, RIDGE), CONSTANT_RIDGE)
    for _ in range(MAX_PASSES):
        gradient, curvature = _slopes(rows, weights)
        step = np.linalg.solve(curvature + np.diag(penalty), (gradient - penalty * weights)[:, :, None])[:, :, 0]
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < SETTLED:
            break
    return weights


def default_model(features: DataFrame, payments: DataFrame, cols: list[str], folds: int = FOLDS) -> DataFrame:
    """``sk_loan_fact, is_default, default_probability`` of every loan in ``features``.

    ``is_default`` is NULL for loans without payments.  If only loans of its own
    fold have payments, a loan gets the default rate of the others among them.
    """
    outcomes = loan_payment_flags(payments).select("sk_loan_fact", F.col("has_default").alias("is_default"))
    fold = F.pmod(F.xxhash64("sk_loan_fact", F.lit(17)), F.lit(folds)).cast("int")
    rows = stored(features.select("sk_loan_fact", *cols).join(outcomes, "sk_loan_fact", "left").withColumn("fold", fold))
    known = rows.where("is_default is not null")
    counts = {r.fold: (r.n, r.bad) for r in known.groupBy("fold").agg(F.count("*").alias("n"), F.count_if("is_default").alias("bad")).collect()}
    weights = fit_folds(known.select("fold", F.col("is_default").cast("double"), F.array(*cols)), len(cols), folds)
    chance = F.lit(None).cast("double")
    for number, own in enumerate(weights):
        score = sum((F.col(c) * float(w) for c, w in zip(cols, own)), F.lit(float(own[-1])))
        given = 1 / (1 + F.exp(-score)) if counts.keys() - {number} else _rate_of_others(*counts.get(number, (0, 0)))
        chance = F.when(F.col("fold") == number, given).otherwise(chance)
    # Sums over tasks differ in their last digits from run to run.
    return rows.select("sk_loan_fact", "is_default", F.round(chance, 9).alias("default_probability"))


def _rate_of_others(loans: int, defaults: int) -> Column:
    """Default rate of ``loans`` without the row itself; NULL if none are left."""
    own = F.col("is_default").isNotNull().cast("int")
    return F.try_divide((F.lit(defaults) - F.coalesce(F.col("is_default").cast("int"), F.lit(0))).cast("double"), F.lit(loans) - own)
