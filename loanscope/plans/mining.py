"""The mining stage: segmentation jobs, algorithm comparison and stability."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.labels import FEATURES, KMEANS_ALGORITHM, PRIMARY_ALGORITHM
from loanscope.operators import autoencoder, density
from loanscope.operators import evaluation as ev
from loanscope.operators import features as fe
from loanscope.operators import kmeans as km
from loanscope.operators import mixture
from loanscope.operators import neighbours as nb
from loanscope.operators import risk as risk_ops
from loanscope.operators import ward as wd
from loanscope.operators.common import stored
from loanscope.operators.refits import agreement, in_parts, memberships, neighbours_in_parts, part_key, whole_labels
from loanscope.operators.search import measure, winner
from loanscope.operators.search import search_segmentation as search
from loanscope.operators.stability import cluster_stability as stability
from loanscope.operators.umap import umap_embed as umap
from loanscope.plans.clustering import feature_space, spread_features
from loanscope.plans.publishing import REPORT_KEYS, portfolio_reports, stored_economics
from loanscope.plans.risk import labelled_loans
from loanscope.session import output_root
from loanscope.sources.publish import publish, read_published
from loanscope.sources.tables import Warehouse


def ward_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Ward clusters of the feature space cut at k, built on micro-cluster summaries."""
    return wd.ward_segments(feature_space(spark, root), FEATURES, k=k)


def kmeans_refit(k: int, seed: int = 0, cols: list[str] = FEATURES) -> Callable[[DataFrame], DataFrame]:
    return lambda sub: km.assign(sub, cols, km.fit_kmeans(sub, cols, k=k, seed=seed).centers)


def gmm_refit(k: int, seed: int = 0) -> Callable[[DataFrame], DataFrame]:
    return lambda sub: mixture.gmm_labels(mixture.fit_gmm(sub, FEATURES, k=k, seed=seed), sub, FEATURES)


def cluster_stability(spark: SparkSession, root: str, k: int = 5, n: int = 8) -> DataFrame:
    """Mean adjusted Rand index of k-means against its refits on eight 80% subsamples."""
    space = feature_space(spark, root)
    fit = km.fit_kmeans(space, FEATURES, k=k)
    labels = km.assign(space, FEATURES, fit.centers).checkpoint(eager=True)
    score, used = stability(kmeans_refit(k), space, labels, n=n)
    return spark.createDataFrame([("K-Means", float(score), used, n)],
                                 "algorithm string, cluster_stability double, refits_used int, refits int")


MIXTURE = "Gaussian Mixture (GMM)"
#: Neighbours in the graphs that subsamples share: enough for 15 of them to be in any subsample.
REFIT_NEIGHBOURS = 40
FITS_AT_ONCE = 4

COMPARISON_SCHEMA = ("algorithm string, n_clusters long, business_separation double, cluster_stability double, "
                     "silhouette_score double, davies_bouldin double, calinski_harabasz double, "
                     "noise_rate double, bic double, aic double")


def _mixtures(rows: DataFrame, parts: list[int], k: int) -> DataFrame:
    """Mixture labels of every part; fits are many short jobs, which run side by side."""
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(lambda p: gmm_refit(k)(rows.where(F.col("part") == p)), parts))


def _coded_parts(rows: DataFrame, parts: list[int], k: int, epochs: int) -> DataFrame:
    """K-means labels of every part in the codes of an autoencoder of its own."""
    def codes(part: int) -> DataFrame:
        own = rows.where(F.col("part") == part)
        return autoencoder.encode(own, FEATURES, autoencoder.train(own, FEATURES, epochs=epochs)[0]).withColumn("part", F.lit(part))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        coded = stored(reduce(DataFrame.unionByName, pool.map(codes, parts)))
    latent = [c for c in coded.columns if c not in ("sk_loan_fact", "part")]
    return km.assign_parts(coded, latent, km.fit_parts(coded, latent, parts, k, seed=0))


def compare_algorithms(spark: SparkSession, root: str, k: int = 5, n_refits: int = 8, epochs: int = 40) -> DataFrame:
    """One metrics row for each of eight clusterers, with a composite rank.

    Each is scored in the space it clusters: the embedding, the autoencoder's
    codes, or the features.  Stability is the agreement with ``n_refits``
    refits on subsamples, all fitted at once; the autoencoder, which is trained anew each time
    for half the ``epochs``, gets half as many.
    """
    loans = Warehouse(spark, root).loans()
    metrics, _ = compared_algorithms(feature_space(spark, root), stored(risk_ops.risk_index(loans)), k, n_refits, epochs)
    return metrics.drop("n_clusters")


def compared_algorithms(space: DataFrame, risk: DataFrame, k: int = 5, n_refits: int = 8, epochs: int = 40,
                        primary: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Metrics and ranks of eight clusterers of a feature matrix, and the labels of each.

    ``primary`` gives labels and positions of the embedded density clusters, if they are already there.
    """
    spark = space.sparkSession
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:  # these don't depend on each other
        fitted = pool.submit(mixture.fit_gmm, space, FEATURES, k=k)
        coded = pool.submit(lambda: stored(autoencoder.encode(space, FEATURES, autoencoder.train(space, FEATURES, epochs=epochs)[0])))
        drawn = pool.submit(memberships, space, n_refits)
        graph = stored(nb.knn_graph(space, FEATURES, REFIT_NEIGHBOURS))
        embedding = primary[1] if primary else stored(umap(space, FEATURES, knn=graph))
        axes = [c for c in embedding.columns if c != "sk_loan_fact"]
        near = stored(nb.knn_graph(embedding, axes, REFIT_NEIGHBOURS))
        model, codes, members = fitted.result(), coded.result(), drawn.result()
    latent = [c for c in codes.columns if c != "sk_loan_fact"]
    criteria = mixture.information_criteria(model, space.count(), len(FEATURES))

    parts = list(range(n_refits + 1))
    refits, few = parts[:-1], parts[:max(1, n_refits // 2)]
    rows, embedded = in_parts(space, members), in_parts(embedding, members)
    # Far enough apart for density clusters, all parts are clustered as one table.
    apart = rows.withColumn("apart", F.col("part") * 1000.0)

    def means(rows: DataFrame, dims: list[str]) -> DataFrame:
        return km.assign_parts(rows, dims, km.fit_parts(rows, dims, parts, k))

    def with_whole(labels: DataFrame, others: DataFrame) -> DataFrame:
        own = labels.select(part_key("sk_loan_fact", F.lit(n_refits)).alias("sk_loan_fact"), "cluster_label")
        return own.unionByName(others.select("sk_loan_fact", "cluster_label"))

    # The space that each is scored in with its dimensions, and the labels of all parts.
    entries = {
        PRIMARY_ALGORITHM: (embedding, axes, lambda: density.hdbscan(embedded, axes, knn=neighbours_in_parts(near, members))),
        "UMAP + K-Means": (embedding, axes, lambda: means(embedded, axes)),
        KMEANS_ALGORITHM: (space, FEATURES, lambda: means(rows, FEATURES)),
        "Agglomerative (Ward)": (space, FEATURES, lambda: wd.ward_parts(rows, FEATURES, parts, k)),
        "DBSCAN": (space, FEATURES, lambda: nb.dbscan(apart, ["apart", *FEATURES])),
        "OPTICS": (space, FEATURES, lambda: density.optics(rows, FEATURES, knn=neighbours_in_parts(graph, members))),
        MIXTURE: (space, FEATURES, lambda: with_whole(mixture.gmm_labels(model, space, FEATURES), _mixtures(rows, refits, k))),
        "Deep Embedded Clustering (DEC)": (codes, latent, lambda: with_whole(
            kmeans_refit(k, 42, latent)(codes), _coded_parts(rows, few, k, max(1, epochs // 2)))),
    }

    def row(name: str) -> tuple[tuple, DataFrame]:
        where, dims, fit = entries[name]
        labels, again = whole_labels(stored(fit().select("sk_loan_fact", "cluster_label")), n_refits)
        if primary and name == PRIMARY_ALGORITHM:
            labels = primary[0].select("sk_loan_fact", "cluster_label")
        found = measure(labels, where, dims, risk)
        points = labels.where("cluster_label != -1").withColumnRenamed("cluster_label", "label").join(where, "sk_loan_fact")
        spread, ratio = ev.davies_bouldin(points, dims).first()[0], ev.calinski_harabasz(points, dims).first()[0]
        return (name, found["k"], round(found["separation"], 3), round(agreement(labels, again), 3), round(found["silhouette"], 3),
                None if spread is None else round(spread, 3), None if ratio is None else round(ratio, 1), found["noise"],
                round(criteria["bic"], 1) if name == MIXTURE else None, round(criteria["aic"], 1) if name == MIXTURE else None), labels

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        results = list(pool.map(row, entries))
    metrics = spark.createDataFrame([values for values, _ in results], COMPARISON_SCHEMA)
    ranked = ev.rank_algorithms(metrics.withColumn("run_id", F.lit(1)))
    return (metrics.join(ranked.select("algorithm", "score", "composite_rank"), "algorithm"),
            {name: labels for name, (_, labels) in zip(entries, results)})


def hdbscan_segments(spark: SparkSession, root: str, min_samples: int = 10, min_share: float = 0.005) -> DataFrame:
    """Clusters of loans that persist over the widest range of densities, with noise and membership strength."""
    return density.hdbscan(feature_space(spark, root), FEATURES, min_samples=min_samples, min_share=min_share)


def optics_segments(spark: SparkSession, root: str, min_samples: int = 15, xi: float = 0.05) -> DataFrame:
    """Clusters of loans bounded by steep changes in reachability distance, the rest as noise."""
    return density.optics(feature_space(spark, root), FEATURES, min_samples=min_samples, xi=xi)


def segment_new_loans(spark: SparkSession, root: str) -> DataFrame:
    """A segment and a review band for loans that the last clustering run didn't have, from the nearest loan that it had."""
    labelled = stored(labelled_loans(Warehouse(spark, root)))
    return risk_ops.segment_new_loans(feature_space(spark, root), FEATURES, labelled.select("sk_loan_fact", "cluster_label"),
                                      risk_ops.name_segments(labelled))


def search_segmentation(spark: SparkSession, root: str, out_root: str | None = None, **grid) -> DataFrame:
    """Every combination of embedding and density settings with its measures; ``chosen`` marks the winner.

    The winner's labels are published as ``segmentation_search``.  ``grid``
    takes the settings of :func:`loanscope.operators.search.search_segmentation`.
    """
    risk = stored(risk_ops.risk_index(Warehouse(spark, root).loans()))
    found = search(feature_space(spark, root), FEATURES, risk, **grid)
    best = winner(found)
    if best is not None:
        publish(spark, out_root or output_root(spark), "segmentation_search", {"labels": found[best][0]})
    return spark.createDataFrame(
        [(*astuple(t), t.score, t == best) for t in found],
        "n_neighbors int, min_dist double, n_components int, min_share double, k long, silhouette double, "
        "noise double, separation double, score double, chosen boolean")


def chosen_segments(loans: DataFrame, space: DataFrame, risk: DataFrame | None, **grid) -> tuple[DataFrame, DataFrame]:
    """Labels and positions of the search's winner.

    Without ``risk``, or where no setting finds two clusters, they are those of the rules and the first two
    principal components.
    """
    found = search(space, FEATURES, risk, **grid) if risk is not None else {}
    best = winner(found)
    if best is not None:
        return found[best]
    return stored(risk_ops.rule_segments(loans).select("sk_loan_fact", "cluster_label", "probability")), stored(fe.pca_embed(space))


def named_segments(loans: DataFrame, labels: DataFrame, positions: DataFrame, created_at=None) -> DataFrame:
    """The stored form of a segmentation: one named, banded and positioned row per loan."""
    x, y = [c for c in positions.columns if c != "sk_loan_fact"][:2]
    names = risk_ops.name_segments(labels.select("sk_loan_fact", "cluster_label").join(
        loans.select("sk_loan_fact", *risk_ops.NAME_MEASURES), "sk_loan_fact"))
    stamp = created_at if created_at is not None else loans.agg(F.max("extract_ts")).first()[0]
    positioned = labels.join(positions.select("sk_loan_fact", F.col(x).alias("umap_x"), F.col(y).alias("umap_y")), "sk_loan_fact", "left")
    return risk_ops.segment_assignments(positioned, names, F.lit(stamp))


RELEASE = "mining_release"


def mining_run(spark: SparkSession, root: str, out_root: str | None = None, n_refits: int = 8, epochs: int = 40, **grid) -> DataFrame:
    """Segment the loans, compare and rank eight algorithms, and refresh the portfolio reports, all as one release.

    The loan table is copied first, so that every part rests on the same
    loans.  Assignments, comparison and reports are committed together by one
    record: readers of the release see all tables of a run or all of an earlier
    one.  Returns the stored comparison.
    """
    w = Warehouse(spark, root)
    loans = stored(w.loans())
    economics = stored_economics(loans, w.payments())
    space, risk = spread_features(loans), stored(risk_ops.risk_index(loans))
    labels, positions = chosen_segments(loans, space, risk, **grid)
    clusters = labels.where("cluster_label != -1").select("cluster_label").distinct().count()
    assignments = stored(named_segments(loans, labels, positions))
    comparison, _ = compared_algorithms(space, risk, max(clusters, 2), n_refits, epochs, primary=(labels, positions))
    tables = {"loan_cluster_assignment": assignments, "algo_comparison": comparison,
              **portfolio_reports(economics, assignments, w.products(), w.customers())}
    out = out_root or output_root(spark)
    publish(spark, out, RELEASE, tables, keys={"loan_cluster_assignment": ["sk_loan_fact"], "algo_comparison": ["algorithm"], **REPORT_KEYS})
    return read_published(spark, out, RELEASE, "algo_comparison")


def segment_portfolio(spark: SparkSession, root: str, method: str = "density", created_at=None,
                      out_root: str | None = None, **grid) -> DataFrame:
    """The mining stage end to end, stored as the per-loan segmentation.

    ``method="density"``: the winner of the search over ``grid``, positioned
    by its embedding; where no setting finds two clusters, the rules apply.
    ``method="rule"``: risk-index quintiles with noise tails, positioned by
    the first two principal components of the feature space.  Clusters are
    then named by risk profile and stamped with ``created_at`` (default: the
    newest loan extract time).
    """
    if method not in ("density", "rule"):
        raise ValueError(f"unknown method {method!r}")
    loans = Warehouse(spark, root).loans()
    space = feature_space(spark, root)
    labels, positions = chosen_segments(loans, space, stored(risk_ops.risk_index(loans)) if method == "density" else None, **grid)
    table = named_segments(loans, labels, positions, created_at)
    out = out_root or output_root(spark)
    publish(spark, out, "mining_segmentation", {"loan_cluster_assignment": table},
            keys={"loan_cluster_assignment": ["sk_loan_fact"]})
    return read_published(spark, out, "mining_segmentation", "loan_cluster_assignment")


def autoencoder_segments(spark: SparkSession, root: str, k: int = 5, epochs: int = 40) -> DataFrame:
    """K-means clusters of autoencoder codes of the feature space, trained data-parallel."""
    labels, _ = autoencoder.autoencoder_segments(feature_space(spark, root), FEATURES, k=k, epochs=epochs)
    return labels


def umap_embed(spark: SparkSession, root: str, n_components: int = 2, n_neighbors: int = 15,
               min_dist: float = 0.1) -> DataFrame:
    """Neighbourhood-preserving 2-D (or 5-D) embedding of the feature space."""
    return umap(feature_space(spark, root), FEATURES, n_neighbors=n_neighbors, min_dist=min_dist,
                n_components=n_components)
