import numpy as np
import pytest
from loanscope.plans import mining as M
from loanscope.sources.publish import KeyViolation, read_published


def _brute_ward(x, k):
    groups = [[i] for i in range(len(x))]
    while len(groups) > k:
        best = None
        for a in range(len(groups)):
            for b in range(a + 1, len(groups)):
                ga, gb = x[groups[a]], x[groups[b]]
                cost = len(ga) * len(gb) / (len(ga) + len(gb)) * ((ga.mean(0) - gb.mean(0)) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, a, b)
        _, a, b = best
        groups[a] += groups.pop(b)
    out = np.zeros(len(x), dtype=int)
    for label, g in enumerate(sorted(groups, key=min)):
        out[g] = label
    return out


def test_mining_run_is_one_release(spark, small, scratch_dir, monkeypatch):
    settings = {"n_refits": 1, "epochs": 2, "n_neighbors": (15,), "n_components": (2,), "min_share": (0.05,)}
    got = M.mining_run(spark, small, out_root=scratch_dir, **settings).toPandas()
    assert len(got) == 8 and got.algorithm.is_unique
    assert got.cluster_stability.between(-1, 1).all() and got.noise_rate.between(0, 100).all()
    assert got.bic.notna().sum() == 1 and got.composite_rank.min() == 1

    def table(name):
        return read_published(spark, scratch_dir, M.RELEASE, name).toPandas()

    loans = spark.read.parquet(f"{small}/fact_loan_lending.parquet").count()
    assigned, profile = table("loan_cluster_assignment"), table("segment_profile")
    assert len(assigned) == loans == profile.cluster_size.sum()
    primary = got[got.algorithm == "UMAP + HDBSCAN"].iloc[0]
    assert primary.n_clusters == assigned[assigned.cluster_label != -1].cluster_label.nunique()
    assert primary.noise_rate == pytest.approx(100 * assigned.is_noise.mean(), abs=0.05)

    # A run that fails near its end leaves the whole old release in place.
    monkeypatch.setattr(M, "chosen_segments", lambda *a, **k: (assigned_frame, spark.range(loans).selectExpr("id sk_loan_fact", "0D x", "0D y")))
    assigned_frame = spark.createDataFrame(assigned[["sk_loan_fact", "cluster_label", "probability"]])
    comparison = read_published(spark, scratch_dir, M.RELEASE, "algo_comparison")
    monkeypatch.setattr(M, "compared_algorithms", lambda *a, **k: (comparison.unionByName(comparison), {}))
    with pytest.raises(KeyViolation):
        M.mining_run(spark, small, out_root=scratch_dir)
    assert table("algo_comparison").equals(got) and table("loan_cluster_assignment").equals(assigned)
