import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanscope.operators.quantiles import ntile_of_rank, qcut_of_rank, quantile_buckets


def tiles(n, k):
    """Tile numbers of n sorted rows: sizes differ by at most one, larger tiles first."""
    return np.repeat(np.arange(1, k + 1), [len(part) for part in np.array_split(np.arange(n), k)])


def loans_of(root):
    return pd.read_parquet(f"{root}/fact_loan_lending.parquet")


def expected_grades(root):
    loans = loans_of(root).assign(pd_score=lambda d: d.pd_score.astype(float))
    grades = loans.groupby("sk_customer", dropna=False).pd_score.mean().round(12).reset_index()
    grades = grades.sort_values(["pd_score", "sk_customer"], na_position="last")
    return grades.assign(segment=tiles(len(grades), 5))


def test_ntile_rule_small_sizes(spark):
    # NTILE(n) and the rank-then-cut rule on 7 rows, 5 tiles.
    df = spark.range(1, 8).select(F.col("id").alias("r"), F.lit(7).alias("n"))
    got = df.select(ntile_of_rank(F.col("r"), F.col("n"), 5).alias("t"),
                    qcut_of_rank(F.col("r"), F.col("n"), 5).alias("q")).orderBy("t", "q").collect()
    assert [r.t for r in got] == [1, 1, 2, 2, 3, 4, 5]
    assert sorted(r.q for r in got) == [1, 1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize("n_rows", [1, 4, 99, 100, 101, 399])
@pytest.mark.parametrize("parts", [1, 3, 8])
def test_buckets_match_window_ntile(spark, n_rows, parts):
    # Heavy ties (value = id % 3) and NULL values; any partitioning gives NTILE's answer.
    df = spark.range(n_rows).select(
        F.col("id").alias("k"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 3).alias("v"))
    got = quantile_buckets(df, "v", "k", 5, partitions=parts).select("k", "bucket")
    from pyspark.sql import Window
    want = df.select("k", F.ntile(5).over(Window.orderBy(F.col("v").asc_nulls_last(), "k")).alias("bucket"))
    assert sorted(got.collect()) == sorted(want.collect())
