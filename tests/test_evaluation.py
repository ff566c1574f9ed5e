import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanscope.operators import evaluation as ev


def test_missing_metrics_count_as_worst(spark):
    # Made-up run: "a" is best in all that was measured, but lacks both metrics of which less is better.
    rows = [("a", 3.0, 0.9, 0.8, float("nan"), 900.0, None), ("b", 1.0, 0.5, 0.2, 1.0, 100.0, 10.0), ("c", 1.0, 0.5, 0.2, 2.0, 100.0, 30.0)]
    run = spark.createDataFrame(rows, "algorithm string, business_separation double, cluster_stability double, silhouette_score double, "
                                      "davies_bouldin double, calinski_harabasz double, noise_rate double")
    got = {r.algorithm: (r.score, r.composite_rank) for r in ev.rank_algorithms(run.withColumn("run_id", F.lit(1))).collect()}
    assert got == {"a": (0.83, 1), "b": (0.17, 2), "c": (0.0, 3)}


def line_points(spark):
    # Points 0, 1, 4, 5 on a line with labels 0, 0, 1, 1.
    return spark.createDataFrame([(1, 0, 0.0, 0.0), (2, 0, 1.0, 0.0), (3, 1, 4.0, 0.0), (4, 1, 5.0, 0.0)],
                                 "sk_loan_fact long, label int, x double, y double")


def test_adjusted_rand_examples(spark):
    def ari(a, b):
        rows = [(i, x, y) for i, (x, y) in enumerate(zip(a, b))]
        df = spark.createDataFrame(rows, "sk_loan_fact long, label_a int, label_b int")
        return ev.adjusted_rand(df).first()["ari"]
    assert ari([0, 0, 1, 1], [1, 1, 0, 0]) == pytest.approx(1.0)
    assert ari([0, 0, 1, 1], [0, 1, 0, 1]) == pytest.approx(-0.5)
    assert ari([0, 0, 1, 1, -1], [0, 1, 0, 1, 1]) == pytest.approx(-0.5)


def test_silhouette_compares_few_pairs(spark):
    # Made-up overlapping clusters, one of a single point, with some points repeated.
    rng = np.random.default_rng(3)
    label = np.append(rng.integers(0, 4, 4999), 9)
    xy = (rng.normal(size=(5000, 2)) + label[:, None] * [1.5, 0.7]).round(2)
    away = np.sqrt(((xy[:, None] - xy) ** 2).sum(-1)) @ np.eye(10)[label]
    sizes, rows = np.bincount(label), np.arange(5000)
    inner = away[rows, label] / np.maximum(sizes[label] - 1, 1)
    means = np.where(sizes > 0, away / np.maximum(sizes, 1), np.inf)
    means[rows, label] = np.inf
    outer = means.min(axis=1)
    expected = np.where(sizes[label] > 1, (outer - inner) / np.maximum(inner, outer), 0).mean()
    pairs = spark.sparkContext.accumulator(0)
    points = spark.createDataFrame(pd.DataFrame({"sk_loan_fact": rows, "label": label, "x": xy[:, 0], "y": xy[:, 1]}))
    got = ev.silhouette(points, block=50, compared=pairs).first()
    assert got.n == 5000 and got.silhouette == pytest.approx(expected, rel=1e-9)
    assert pairs.value < 0.2 * 5000 ** 2
