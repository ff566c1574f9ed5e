"""How much a loan book could lose, with borrowers that fail together in bad years.

A borrower's standing is ``sqrt(r) Z + sqrt(1 - r) e``: Z is one standard normal
value for the whole book, e one of its own.  Each of its loans defaults if the
standing is below the point that a standard normal value undercuts with the loan's PD.

The losses of many years are simulated.  Borrowers with over a thousandth of
the exposure are drawn one by one; there can be at most a thousand.  All
others are summed up on Spark: given Z they are independent and small, so
their joint loss follows from its mean, variance and third moment, which are added up
over all of them for a row of values of Z.  The rule is the same for every book.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators.common import stored
from loanscope.operators.economics import DEFAULT_LGD

CORRELATION, LEVELS = 0.15, (0.9, 0.99, 0.999)
LARGE_SHARE = 0.001
#: Simulated years, and the tasks that share them.
YEARS, BLOCKS = 409_600, 64
#: Values of Z for which the small borrowers' moments are measured.
NODES = np.linspace(-6, 6, 121)


@cache
def _normal() -> tuple[np.ndarray, np.ndarray]:
    points = np.linspace(-8, 8, 32_001)
    return points, np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in points])


def probability_below(x: np.ndarray) -> np.ndarray:
    return np.interp(x, *_normal())


def normal_point(p: np.ndarray) -> np.ndarray:
    """The point that a standard normal value undercuts with probability ``p``; infinite for 0 and 1."""
    points, below = _normal()
    return np.where(p <= 0, -np.inf, np.where(p >= 1, np.inf, np.interp(p, below, points)))


def borrowers(loans: DataFrame) -> DataFrame:
    """``borrower, total, steps``: exposure per borrower and PD, riskiest first.  PDs have four digits, so steps are bounded."""
    own = F.coalesce(F.concat(F.lit("customer "), "sk_customer"), F.concat(F.lit("loan "), "sk_loan_fact"))
    pd = F.least(F.greatest(F.col("pd_score").cast("double"), F.lit(0.0)), F.lit(1.0))
    per = loans.where("disbursed_amount > 0 and pd_score is not null").groupBy(own.alias("borrower"), pd.alias("pd")).agg(
        F.sum("disbursed_amount").cast("double").alias("amount"))
    return per.groupBy("borrower").agg(F.sum("amount").alias("total"), F.sort_array(F.collect_list(F.struct("pd", "amount")), asc=False).alias("steps"))


def small_moments(small: DataFrame, correlation: float) -> np.ndarray:
    """Mean, variance and third central moment of the joint loss, given each of ``NODES``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(NODES)))
        for batch in batches:
            lists = batch.column(0)
            first = (lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()).astype(int)
            flat = lists.flatten()
            pds, amount = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(pds):
                continue
            size = np.diff(np.append(first, len(pds)))
            before = np.cumsum(amount) - amount
            before -= np.repeat(before[first], size)
            after = before + amount
            kinds, kind = np.unique(pds, return_inverse=True)
            defaults = probability_below((normal_point(kinds)[:, None] - math.sqrt(correlation) * NODES) / math.sqrt(1 - correlation))
            for start in range(0, len(first), 5000):  # bounds the matrix of loans and nodes
                part = slice(first[start], first[start + 5000] if start + 5000 < len(first) else len(pds))
                q, at = defaults[kind[part]], first[start:start + 5000] - first[start]
                raw = [np.add.reduceat(q * (after[part] ** k - before[part] ** k)[:, None], at) for k in (1, 2, 3)]
                sums += [raw[0].sum(0), (raw[1] - raw[0] ** 2).sum(0), (raw[2] - 3 * raw[1] * raw[0] + 2 * raw[0] ** 3).sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(NODES))), *map(pa.array, sums)], names=["node", "m1", "m2", "m3"])

    rows = (small.select("steps").mapInArrow(measure, "node long, m1 double, m2 double, m3 double")
            .groupBy("node").agg(*[F.sum(m).alias(m) for m in ("m1", "m2", "m3")]).orderBy("node").toPandas())
    return rows[["m1", "m2", "m3"]].to_numpy().T if len(rows) else np.zeros((3, len(NODES)))


def joint_loss(z: np.ndarray, moments: np.ndarray, most: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the small borrowers' loss for each ``z`` from a shifted gamma distribution with the given moments."""
    mean, variance, third = (np.interp(z, NODES, m) for m in moments)
    spread = np.sqrt(np.maximum(variance, 0))
    skew = np.divide(third, spread ** 3, out=np.zeros_like(third), where=spread > 0)
    lean = np.maximum(np.abs(skew), 1e-3)
    drawn = (rng.gamma(4 / lean ** 2) * lean / 2 - 2 / lean) * np.where(skew < 0, -1, 1)
    return np.clip(mean + spread * drawn, 0, most)


def loss_distribution(loans: DataFrame, levels: tuple[float, ...] = LEVELS, correlation: float = CORRELATION,
                      lgd: float = float(DEFAULT_LGD), seed: int = 11) -> DataFrame:
    """Per level the loss that a year stays within with that probability, and how far it exceeds the expected loss.

    Loans without a disbursed amount or PD take no part; without any others all amounts are 0.
    """
    spark = loans.sparkSession
    held = stored(borrowers(loans))
    total, expected = held.agg(F.sum("total"), F.sum(F.aggregate("steps", F.lit(0.0), lambda s, x: s + x.pd * x.amount))).first()
    if total is None:
        return spark.createDataFrame([(level, 0.0, 0.0, 0.0) for level in levels], "level double, loss double, expected_loss double, unexpected_loss double")
    small = F.col("total") <= total * LARGE_SHARE
    moments = small_moments(held.where(small), correlation)
    most = held.where(small).agg(F.sum("total")).first()[0] or 0.0
    large = [np.array(r.steps, dtype=float).T for r in held.where(~small).orderBy("borrower").select("steps").collect()]

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in batch.column(0).to_pylist()):
            rng = np.random.default_rng([seed, block])
            # Every block covers the whole range of Z evenly.
            z = normal_point((np.arange(block, YEARS, BLOCKS) + rng.random(YEARS // BLOCKS)) / YEARS)
            loss = joint_loss(z, moments, most, rng)
            for pds, amounts in large:
                standing = math.sqrt(correlation) * z + math.sqrt(1 - correlation) * rng.standard_normal(len(z))
                loss += np.append(0, np.cumsum(amounts))[np.searchsorted(-normal_point(pds), -standing)]
            yield pa.RecordBatch.from_arrays([pa.array(loss)], names=["loss"])

    years = np.sort(spark.range(0, BLOCKS, 1, BLOCKS).mapInArrow(simulate, "loss double").toArrow()["loss"].to_numpy())
    rows = []
    for level in levels:
        loss = lgd * float(years[math.ceil(level * YEARS - 1e-6) - 1])
        rows.append((level, loss, lgd * expected, loss - lgd * expected))
    return spark.createDataFrame(rows, "level double, loss double, expected_loss double, unexpected_loss double")
