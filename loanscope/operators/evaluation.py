"""Cluster-quality metrics and algorithm ranking.

Metrics that decompose over clusters (Calinski-Harabasz, Davies-Bouldin's
centroids, noise coverage, adjusted Rand) are computed from per-cluster or
per-label-pair aggregates, so only K or K x K' rows ever reach a single
task.  The silhouette needs distance sums from each scored point to every
cluster; it is computed over a partition tree of the plane or, in other
dimensions, over blocks of points (exact), or over a bounded, broadcast hash sample scored against all points.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.accumulators import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.columns import clean_double, round_stored
from loanscope.functions.labels import KMEANS_ALGORITHM, PRIMARY_ALGORITHM
from loanscope.operators.cluster_distances import silhouette_sum

# Weights of the min-max scaled metrics in the composite algorithm score;
# Davies-Bouldin and noise enter as (1 - scaled value).
RANK_WEIGHTS = {"business_separation": 0.35, "cluster_stability": 0.22, "silhouette_score": 0.18,
                "davies_bouldin": 0.12, "calinski_harabasz": 0.08, "noise_rate": 0.05}
LOWER_IS_BETTER = {"davies_bouldin", "noise_rate"}


def noise_coverage(current: DataFrame) -> DataFrame:
    """Per algorithm: clusters, noise rows, rows and noise percentage of the current labels."""
    label = F.col("cluster_label")
    return current.groupBy("algorithm").agg(
        F.count_distinct(F.when(label != -1, label)).alias("n_clusters"),
        F.count_if(label == -1).alias("noise_rows"),
        F.count("*").alias("rows"),
    ).select("algorithm", "n_clusters", "noise_rows", "rows",
             F.round(F.try_divide(F.lit(100.0) * F.col("noise_rows"), F.col("rows")), 1)
             .alias("noise_pct"))


def rank_algorithms(comparison: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Composite score and rank of each algorithm within its clustering run.

    Each metric is min-max scaled within the run, NULL and NaN left out.  A
    missing metric adds nothing to the score, also where lower is better:
    what could not be measured counts as the worst.
    """
    weights = weights or RANK_WEIGHTS
    rows = comparison.dropDuplicates(["run_id", "algorithm"])
    run = Window.partitionBy("run_id")
    score = None
    for metric, weight in weights.items():
        v = F.col(metric).cast("double")
        v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
        lo, hi = F.min(v).over(run), F.max(v).over(run)
        scaled = (v - lo) / (hi - lo + F.lit(1e-9))
        if metric in LOWER_IS_BETTER:
            scaled = F.lit(1.0) - scaled
        term = F.lit(weight) * F.coalesce(scaled, F.lit(0.0))
        score = term if score is None else score + term
    scored = rows.select("run_id", "algorithm", F.round(score, 4).alias("score"))
    rank = F.rank().over(Window.partitionBy("run_id").orderBy(F.col("score").desc()))
    return scored.select("run_id", "algorithm", "score", rank.cast("int").alias("composite_rank"))


def latest_run(comparison: DataFrame, prefer_larger_id: bool = True) -> DataFrame:
    """One-row frame with the run id of the newest run (ties by run id)."""
    tie = F.col("run_id").desc() if prefer_larger_id else F.col("run_id").asc()
    return comparison.select("run_id", "created_at").orderBy(F.col("created_at").desc(), tie).limit(1)


def segmentation_kpis(primary: DataFrame, comparison: DataFrame) -> DataFrame:
    """Clusters, noise share and the silhouette of the best-ranked UMAP/HDBSCAN method."""
    label = F.col("cluster_label")
    kpi = primary.agg(F.count_distinct(F.when(label != -1, label)).alias("n_clusters"),
                      F.count_if(label == -1).alias("noise"), F.count("*").alias("rows"))
    ranked = rank_algorithms(comparison).join(latest_run(comparison, True).select("run_id"), "run_id")
    best = (ranked.filter(F.col("algorithm").ilike("UMAP%HDBSCAN%"))
            .join(comparison.dropDuplicates(["run_id", "algorithm"])
                  .select("run_id", "algorithm", "silhouette_score"), ["run_id", "algorithm"])
            .orderBy(F.col("composite_rank").asc_nulls_last(), F.col("algorithm").asc())
            .select(round_stored(clean_double(F.col("silhouette_score")), 4).alias("sil"))
            .limit(1))
    sil = F.coalesce(best.scalar(), F.lit(0.0))
    return kpi.select(
        "n_clusters",
        F.coalesce(F.round(F.try_divide(F.lit(100.0) * F.col("noise"), F.col("rows")), 2),
                   F.lit(0.0)).alias("noise_rate"),
        sil.cast("double").alias("silhouette_umap_hdbscan"))


def paired_labels(assignments: DataFrame, a: str = PRIMARY_ALGORITHM,
                  b: str = KMEANS_ALGORITHM) -> DataFrame:
    """Each loan's current label under algorithms ``a`` and ``b``, in one aggregation.

    ``max_by`` with an ordering that is NULL for the other algorithm picks
    the latest delivery of each algorithm without a self-join.
    """
    algo, ts, label = F.col("algorithm"), F.col("created_at"), F.col("cluster_label")
    return (assignments.filter(algo.isin(a, b)).groupBy("sk_loan_fact").agg(
        F.max_by(label, F.when(algo == a, ts)).alias("label_a"),
        F.max_by(label, F.when(algo == b, ts)).alias("label_b"),
        F.count_if(algo == a).alias("n_a"), F.count_if(algo == b).alias("n_b"))
        .filter((F.col("n_a") > 0) & (F.col("n_b") > 0)).select("sk_loan_fact", "label_a", "label_b"))


def adjusted_rand(pairs: DataFrame) -> DataFrame:
    """Adjusted Rand index of two labellings, over rows that are noise in neither.

    ``pairs`` has ``label_a`` and ``label_b``.  Only the contingency table
    (one row per label pair) is aggregated further; pair counts are doubles.
    """
    kept = pairs.filter((F.col("label_a") != -1) & (F.col("label_b") != -1))
    cont = kept.groupBy("label_a", "label_b").agg(F.count("*").alias("nij"))

    def c2(x: Column) -> Column:
        return x.cast("double") * (x.cast("double") - 1) / 2

    rows_a = cont.groupBy("label_a").agg(F.sum("nij").alias("ai")).agg(F.sum(c2(F.col("ai"))).alias("sa"))
    rows_b = cont.groupBy("label_b").agg(F.sum("nij").alias("bj")).agg(F.sum(c2(F.col("bj"))).alias("sb"))
    tot = cont.agg(F.sum(c2(F.col("nij"))).alias("sij"), F.sum("nij").alias("n"))
    sa, sb = rows_a.scalar(), rows_b.scalar()
    n = F.coalesce(F.col("n"), F.lit(0))
    expected = F.try_divide(F.lit(sa) * F.lit(sb), c2(n))
    denom = (F.lit(sa) + F.lit(sb)) / 2 - expected
    ari = F.when(denom.isNull() | (denom == 0), F.lit(1.0)).otherwise(
        (F.coalesce(F.col("sij"), F.lit(0.0)) - expected) / denom)
    return tot.select(ari.cast("double").alias("ari"), n.cast("bigint").alias("n"))


def business_separation(labelled_risk: DataFrame) -> DataFrame:
    """Highest minus lowest cluster mean of the risk index, noise excluded.

    ``labelled_risk`` has ``cluster_label`` and ``risk_index`` per loan.
    0 when fewer than 3 rows or 2 clusters remain.
    """
    kept = labelled_risk.filter(F.col("cluster_label") != -1)
    per = kept.groupBy("cluster_label").agg(F.avg("risk_index").alias("m"), F.count("*").alias("rows"))
    agg = per.agg(F.sum("rows").alias("rows"), F.count("*").alias("k"),
                  F.count("m").alias("k_mean"), F.max("m").alias("hi"), F.min("m").alias("lo"))
    ok = (F.coalesce(F.col("rows"), F.lit(0)) >= 3) & (F.col("k") >= 2)
    return agg.select(F.when(ok, F.coalesce(F.col("hi") - F.col("lo"), F.lit(0.0)))
                      .otherwise(F.lit(0.0)).alias("separation"),
                      F.col("k_mean").cast("bigint").alias("n_clusters"))


def space_points(primary: DataFrame, x: str = "umap_x", y: str = "umap_y") -> DataFrame:
    """Non-noise points with both coordinates: (sk_loan_fact, label, x, y)."""
    return (primary.filter((F.col("cluster_label") != -1) & F.col(x).isNotNull() & F.col(y).isNotNull())
            .select("sk_loan_fact", F.col("cluster_label").alias("label"),
                    F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")))


def cluster_moments(points: DataFrame, dims: list[str]) -> DataFrame:
    """Per label: size, centroid and population variance of each coordinate."""
    return points.groupBy("label").agg(
        F.count("*").alias("n"),
        *[F.avg(d).alias(f"c_{d}") for d in dims],
        *[F.var_pop(d).alias(f"v_{d}") for d in dims])


def calinski_harabasz(points: DataFrame, dims: list[str] = ("x", "y")) -> DataFrame:
    """Variance ratio from per-cluster moments: no pass over point pairs.

    B = sum of n_k |c_k - c|^2 and W = sum of n_k * var_k; the overall
    centroid is a scalar subquery over the K cluster rows.
    """
    dims = list(dims)
    mom = cluster_moments(points, dims)
    centre = {d: mom.agg(F.sum(F.col("n") * F.col(f"c_{d}")) / F.sum("n")).scalar() for d in dims}
    parts = mom.select(
        "n",
        (F.col("n") * sum((F.col(f"c_{d}") - centre[d]) ** 2 for d in dims)).alias("b"),
        (F.col("n") * sum(F.col(f"v_{d}") for d in dims)).alias("w"))
    r = parts.agg(F.sum("n").alias("N"), F.count("*").alias("K"), F.sum("b").alias("B"),
                  F.sum("w").alias("W"))
    ok = (F.col("N") >= 3) & (F.col("K") >= 2) & (F.col("W") > 0)
    ch = F.when(ok, (F.col("B") / (F.col("K") - 1)) / (F.col("W") / (F.col("N") - F.col("K"))))
    return r.select(ch.cast("double").alias("calinski_harabasz"))


def davies_bouldin(points: DataFrame, dims: list[str] = ("x", "y")) -> DataFrame:
    """Mean over clusters of the worst (s_i + s_j) / |c_i - c_j|.

    Centroids are joined back to the points to get each cluster's mean distance s_i; the K x K
    comparison runs on one array of K cluster summaries with higher-order
    functions.
    """
    dims = list(dims)
    cent = points.groupBy("label").agg(*[F.avg(d).alias(f"c_{d}") for d in dims])
    dist = F.sqrt(sum((F.col(d) - F.col(f"c_{d}")) ** 2 for d in dims))
    spread = (points.join(cent, "label")
              .groupBy("label").agg(F.avg(dist).alias("s"), *[F.first(f"c_{d}").alias(f"c_{d}") for d in dims],
                                    F.count("*").alias("n")))
    summary = spread.agg(F.collect_list(F.struct("label", "s", *[f"c_{d}" for d in dims])).alias("cl"),
                         F.sum("n").alias("N"))

    def worst(a):
        others = F.filter(F.col("cl"), lambda b: b["label"] != a["label"])
        ratios = F.transform(others, lambda b: F.try_divide(
            a["s"] + b["s"], F.sqrt(sum((a[f"c_{d}"] - b[f"c_{d}"]) ** 2 for d in dims))))
        return F.array_max(ratios)

    per = F.transform(F.col("cl"), worst)
    mean = F.try_divide(F.aggregate(per, F.lit(0.0), lambda acc, v: acc + v), F.size(per).cast("double"))
    ok = (F.col("N") >= 3) & (F.size("cl") >= 2)
    return summary.select(F.when(ok, mean).cast("double").alias("davies_bouldin"))


# ---------------------------------------------------------------- silhouette

SUMS_SCHEMA = "sk_loan_fact long, label int, ref_label int, dist_sum double"


def _accumulate(sums: np.ndarray, qxy: np.ndarray, ref_xy: np.ndarray, ref_idx: np.ndarray,
                cells: int = 4_000_000) -> None:
    """Add to ``sums[i, k]`` the distances from query point i to reference points of label k.

    Reference points are taken in chunks so that one distance matrix holds
    at most ``cells`` entries.
    """
    nq, nk = sums.shape
    chunk = max(1, cells // max(nq, 1))
    for start in range(0, len(ref_xy), chunk):
        r = ref_xy[start:start + chunk]
        d2 = np.zeros((nq, len(r)))
        for dim in range(qxy.shape[1]):
            d2 += (qxy[:, dim][:, None] - r[:, dim][None, :]) ** 2
        d = np.sqrt(d2)
        onehot = np.zeros((len(r), nk))
        onehot[np.arange(len(r)), ref_idx[start:start + chunk]] = 1.0
        sums += d @ onehot


def _sums_frame(q: pd.DataFrame, labels: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
    nq, nk = sums.shape
    return pd.DataFrame({
        "sk_loan_fact": np.repeat(q["sk_loan_fact"].to_numpy(dtype=np.int64), nk),
        "label": np.repeat(q["label"].to_numpy(dtype=np.int32), nk),
        "ref_label": np.tile(labels.astype(np.int32), nq),
        "dist_sum": sums.ravel(),
    })


def _score_points(sums: DataFrame, sizes: DataFrame) -> DataFrame:
    """Silhouette value of each scored point from its per-cluster distance sums."""
    own_n = F.col("n")
    j = sums.join(sizes.withColumnRenamed("label", "ref_label"), "ref_label")
    per = j.groupBy("sk_loan_fact", "label").agg(
        F.max(F.when(F.col("ref_label") == F.col("label"), F.col("dist_sum"))).alias("own_sum"),
        F.max(F.when(F.col("ref_label") == F.col("label"), own_n)).alias("own_n"),
        F.min(F.when(F.col("ref_label") != F.col("label"), F.col("dist_sum") / own_n)).alias("b"))
    a = F.try_divide(F.col("own_sum"), (F.col("own_n") - 1).cast("double"))
    s = (F.when(F.col("own_n") <= 1, F.lit(0.0))
         .otherwise(F.coalesce(F.try_divide(F.col("b") - a, F.greatest(a, F.col("b"))), F.lit(0.0))))
    return per.select("sk_loan_fact", s.alias("s"))


def _sizes(points: DataFrame) -> tuple[DataFrame, int, int]:
    """Points per cluster, and the numbers of points and clusters."""
    sizes = points.groupBy("label").agg(F.count("*").alias("n"))
    n, clusters = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return sizes, n, clusters


def _distance_sums(q: pd.DataFrame, dims: list[str], refs) -> pd.DataFrame:
    """Sum of distances from each query point to the points of each label in ``refs``, pairs of positions and labels."""
    qxy = q[dims].to_numpy(dtype=float)
    known, sums = np.zeros(0, dtype=np.int64), np.zeros((len(q), 0))
    for xy, labels in refs:
        fresh = np.setdiff1d(labels, known)
        if len(fresh):
            merged = np.union1d(known, fresh)
            wider = np.zeros((len(q), len(merged)))
            wider[:, np.searchsorted(merged, known)] = sums
            known, sums = merged, wider
        _accumulate(sums, qxy, xy, np.searchsorted(known, labels))
    return _sums_frame(q, known, sums)


def silhouette(points: DataFrame, block: int = 512, ref_block: int = 16384,
               dims: list[str] = ("x", "y"), compared: Accumulator | None = None) -> DataFrame:
    """Exact mean silhouette, Euclidean, distances not squared.

    In two dimensions the work grows in proportion to the points, see
    :mod:`loanscope.operators.cluster_distances`; ``block`` is how many points it keeps together.

    In others it is quadratic.  Points are cut into query blocks
    and reference blocks; every (query block, reference block) pair is one
    cogroup whose NumPy kernel emits per-cluster distance sums, so no task
    holds more than one block of each side and no row-level pair is ever
    materialised.  For large tables use :func:`sampled_silhouette`.
    """
    spark = points.sparkSession
    sizes, n, clusters = _sizes(points)
    if n < 3 or clusters < 2:
        return spark.createDataFrame([(0.0, int(n))], "silhouette double, n long")
    if len(dims) == 2:
        total = silhouette_sum(points, list(dims), {r["label"]: r["n"] for r in sizes.collect()}, block, compared)
        return spark.createDataFrame([(total / n, int(n))], "silhouette double, n long")
    nq = max(1, math.ceil(n / block))
    nr = max(1, math.ceil(n / ref_block))
    h = F.xxhash64("sk_loan_fact")
    query = (points.withColumn("qb", F.pmod(h, F.lit(nq)))
             .withColumn("rb", F.explode(F.sequence(F.lit(0), F.lit(nr - 1)))))
    dims = list(dims)
    ref = (points.withColumn("rb", F.pmod(F.xxhash64(F.col("sk_loan_fact"), F.lit(7)), F.lit(nr)))
           .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1))))
           .select("qb", "rb", F.col("label").alias("rlabel"), *[F.col(d).alias(f"r_{d}") for d in dims]))

    def kernel(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return _distance_sums(q, dims, [(r[[f"r_{d}" for d in dims]].to_numpy(dtype=float),
                                         r["rlabel"].to_numpy(dtype=np.int64))])

    sums = (query.groupBy("qb", "rb").cogroup(ref.groupBy("qb", "rb"))
            .applyInPandas(kernel, SUMS_SCHEMA)
            .groupBy("sk_loan_fact", "label", "ref_label").agg(F.sum("dist_sum").alias("dist_sum")))
    scores = _score_points(sums, sizes)
    return scores.agg(F.avg("s").alias("silhouette")).select(
        "silhouette", F.lit(int(n)).cast("long").alias("n"))


def sampled_silhouette(points: DataFrame, sample_size: int = 20_000, seed: int = 42,
                       partitions: int | None = None, dims: list[str] = ("x", "y")) -> DataFrame:
    """Silhouette of a fixed hash sample of points scored against all points.

    The sample is the ``min(n, sample_size)`` points with the smallest
    seeded hash of their key: a bounded set that is broadcast to every
    task, while the full point set stays partitioned and is scanned once by
    a NumPy kernel that emits per-cluster distance sums for the sample.
    """
    spark = points.sparkSession
    dims = list(dims)
    sizes, n, clusters = _sizes(points)
    m = min(n, sample_size)
    if n < 3 or clusters < 2:
        return spark.createDataFrame([(0.0, int(m), int(n))], "silhouette double, sample_size long, n long")
    sample = (points.withColumn("_h", F.xxhash64(F.col("sk_loan_fact"), F.lit(seed)))
              .orderBy("_h", "sk_loan_fact").limit(m)
              .select("sk_loan_fact", "label", *dims).toPandas())
    bs = spark.sparkContext.broadcast(sample)

    def kernel(batches):
        yield _distance_sums(bs.value, dims, ((ref[dims].to_numpy(dtype=float), ref["label"].to_numpy(dtype=np.int64))
                                              for ref in batches))

    parts = partitions or spark.sparkContext.defaultParallelism
    sums = (points.select("label", *dims).repartition(parts)
            .mapInPandas(kernel, SUMS_SCHEMA)
            .groupBy("sk_loan_fact", "label", "ref_label").agg(F.sum("dist_sum").alias("dist_sum")))
    scores = _score_points(sums, sizes)
    return scores.agg(F.avg("s").alias("silhouette")).select(
        "silhouette", F.lit(int(m)).cast("long").alias("sample_size"), F.lit(int(n)).cast("long").alias("n"))
