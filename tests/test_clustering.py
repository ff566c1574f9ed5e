import numpy as np
import pytest

from loanscope.functions.labels import FEATURES
from loanscope.operators import evaluation as ev
from loanscope.plans import clustering as C


def blobs(spark, n_per=60, d=3, seed=5, spread=0.3):
    # Made-up points: three well separated groups.
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0] * d, [10.0] * d, [-10.0] + [10.0] * (d - 1)])
    rows, truth = [], []
    for g, c in enumerate(centres):
        for _ in range(n_per):
            rows.append(c + rng.normal(0, spread, d))
            truth.append(g)
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)],
                               ", ".join(["sk_loan_fact long"] + [f"f{j} double" for j in range(d)]))
    return df, np.array(truth), [f"f{j}" for j in range(d)]


def _ari(spark, a, b):
    pairs = spark.createDataFrame([(i, int(x), int(y)) for i, (x, y) in enumerate(zip(a, b))],
                                  "sk_loan_fact long, label_a int, label_b int")
    return ev.adjusted_rand(pairs).first()["ari"]


def _is_fixed_point(x, labels, k):
    means = np.array([x[labels == j].mean(axis=0) for j in range(k)])
    d2 = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    best = d2.min(axis=1)
    own = d2[np.arange(len(x)), labels]
    return np.all(own <= best * (1 + 1e-6) + 1e-12)


def test_kmeans_segments_is_a_fixed_point(spark, small, scratch_dir):
    labels = C.kmeans_segments(spark, small, out_root=scratch_dir).toPandas()
    space = C.feature_space(spark, small).toPandas()
    m = space.merge(labels, on="sk_loan_fact").sort_values("sk_loan_fact")
    assert len(m) == len(space) == len(labels)
    assert set(m["cluster_label"]) == set(range(5))
    assert _is_fixed_point(m[FEATURES].to_numpy(float), m["cluster_label"].to_numpy(), 5)


def test_gmm_and_information_criteria(spark, small):
    labels = C.gmm_segments(spark, small)
    assert labels.count() == C.feature_space(spark, small).count()
    ic = C.information_criteria(spark, small).first()
    d, k = len(FEATURES), 5
    p = k * d + k * d * (d + 1) / 2 + k - 1
    assert ic.params == p
    assert ic.bic == pytest.approx(-2 * ic.log_likelihood + p * np.log(ic.n))
    assert ic.aic == pytest.approx(-2 * ic.log_likelihood + 2 * p)


def _brute_knn(x, ids, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = {}
    for i in range(len(x)):
        order = sorted((d[i, j], ids[j]) for j in range(len(x)) if j != i)[:k]
        out[ids[i]] = order
    return out


def _brute_dbscan(x, ids, eps, min_samples):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    near = d <= eps
    core = near.sum(axis=1) >= min_samples
    comp = {}
    for i in np.argsort(ids):
        if core[i] and i not in comp:
            stack, comp[i] = [i], i
            while stack:
                u = stack.pop()
                for v in np.nonzero(near[u] & core)[0]:
                    if v not in comp:
                        comp[v] = i
                        stack.append(v)
    member = dict(comp)
    for i in range(len(x)):
        if not core[i]:
            cands = [(d[i, j], ids[j], j) for j in np.nonzero(near[i] & core)[0]]
            if cands:
                member[i] = comp[min(cands)[2]]
    groups = {}
    for i, c in member.items():
        groups.setdefault(c, []).append(ids[i])
    order = sorted(groups, key=lambda c: min(groups[c]))
    label = {c: n for n, c in enumerate(order)}
    return {ids[i]: (label[member[i]] if i in member else -1, bool(core[i])) for i in range(len(x))}
