import numpy as np
import pandas as pd
import pytest

from loanscope.functions.labels import FEATURES
from loanscope.operators import risk
from loanscope.plans import mining
from loanscope.plans.clustering import feature_space
from tests.oracle import run_sql


def clustered(spark, n, seed=4, copies=0):
    """Made-up points in 30 groups; the first ``copies`` are all equal."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(30, 4))[rng.integers(30, size=n)] * 20 + rng.normal(size=(n, 4))
    x[:n // 3] = np.round(x[:n // 3])
    x[:copies] = x[0]
    ids = rng.permutation(n) * 3
    frame = pd.DataFrame(x, columns=list("abcd")).assign(sk_loan_fact=ids)
    return spark.createDataFrame(frame), ids, x


def closest(ids, x, other_ids, other, k):
    rows = []
    for i, v in zip(ids, x):
        away = np.sqrt(((v - other) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((other_ids, away)) if other_ids[j] != i][:k]
        rows += [(i, rank, other_ids[j]) for rank, j in enumerate(order, 1)]
    return sorted(rows)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_new_loans_follow_their_nearest_loan(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = mining.segment_new_loans(spark, root).toPandas().sort_values("sk_loan_fact")
    labels = run_sql(root, """SELECT sk_loan_fact, cluster_label FROM cluster_assignment WHERE algorithm = 'UMAP + HDBSCAN'
        AND sk_loan_fact IN (SELECT sk_loan_fact FROM fact_loan_lending)
        QUALIFY row_number() OVER (PARTITION BY sk_loan_fact ORDER BY created_at DESC) = 1""").set_index("sk_loan_fact").cluster_label
    space = feature_space(spark, root).toPandas()
    ids, x, known = space.sk_loan_fact.to_numpy(), space[FEATURES].to_numpy(float), space.sk_loan_fact.isin(labels.index).to_numpy()
    want = closest(ids[~known], x[~known], ids[known], x[known], 1)
    assert len(want) and [(r.sk_loan_fact, 1, r.nearest_loan) for r in got.itertuples()] == want
    assert (labels[got.nearest_loan].to_numpy() == got.cluster_label).all()
    assert got.cluster_name.notna().all() and (got[got.cluster_label == -1].cluster_name == "Anomali / Noise").all()


def test_new_loans_without_any_segments(spark):
    df, ids, _ = clustered(spark, 20)
    labels = spark.createDataFrame([], "sk_loan_fact long, cluster_label int")
    names = spark.createDataFrame([], "cluster_label int, cluster_name string, risk_band string")
    got = risk.segment_new_loans(df, list("abcd"), labels, names).toPandas()
    assert len(got) == 20 and got.drop(columns="sk_loan_fact").isna().all().all()
