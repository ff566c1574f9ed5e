"""Clustering queries over the feature space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.labels import FEATURES
from loanscope.operators import features as fe
from loanscope.operators import kmeans as km
from loanscope.operators import mixture
from loanscope.session import output_root, shared_dir
from loanscope.sources.publish import publish
from loanscope.sources.tables import Warehouse


def feature_space(spark: SparkSession, root: str) -> DataFrame:
    """The feature matrix of all loans, as :func:`spread_features` keeps it."""
    return spread_features(Warehouse(spark, root).loans())


def spread_features(loans: DataFrame) -> DataFrame:
    """The feature matrix, spread over the cluster's cores and checkpointed.

    Iterative fits read it many times; the checkpoint in the shared folder
    cuts the lineage back to the loan table and survives lost executors.
    """
    spark = loans.sparkSession
    shared_dir(spark)
    fm, _ = fe.feature_matrix(loans)
    parts = spark.sparkContext.defaultParallelism
    if fm.rdd.getNumPartitions() < parts:
        fm = fm.repartition(parts, "sk_loan_fact")
    return fm.checkpoint(eager=True)


def kmeans_segments(spark: SparkSession, root: str, k: int = 5, out_root: str | None = None) -> DataFrame:
    """K-means labels of every loan, best of ten starts; the fit summary is stored alongside."""
    space = feature_space(spark, root)
    fit = km.fit_kmeans(space, FEATURES, k=k)
    out = out_root or output_root(spark)
    summary = spark.createDataFrame(
        [(i, float(w), i == fit.start, fit.iterations) for i, w in enumerate(fit.all_wcss)],
        "start int, wcss double, chosen boolean, iterations int")
    centers = spark.createDataFrame([(j, [float(v) for v in c]) for j, c in enumerate(fit.centers)],
                                    "cluster_label int, center array<double>")
    publish(spark, out, "kmeans_fit", {"starts": summary, "centers": centers})
    return km.assign(space, FEATURES, fit.centers)


def gmm_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Likeliest full-covariance mixture component of every loan, with its probability."""
    space = feature_space(spark, root)
    model = mixture.fit_gmm(space, FEATURES, k=k)
    return mixture.gmm_labels(model, space, FEATURES)


def information_criteria(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """BIC and AIC of the fitted Gaussian mixture over the feature space."""
    space = feature_space(spark, root)
    model = mixture.fit_gmm(space, FEATURES, k=k)
    ic = mixture.information_criteria(model, space.count(), len(FEATURES))
    return spark.createDataFrame([(ic["k"], ic["n"], ic["log_likelihood"], float(ic["params"]), ic["bic"], ic["aic"])],
                                 "k int, n long, log_likelihood double, params double, bic double, aic double")


def knn_graph(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Each loan's 15 nearest other loans in the feature space, with distances."""
    from loanscope.operators.neighbours import knn_graph as knn
    return knn(feature_space(spark, root), FEATURES, k=k)


def dbscan_segments(spark: SparkSession, root: str, eps: float = 1.5, min_samples: int = 10) -> DataFrame:
    """Density-connected clusters of loans (radius 1.5, at least 10 points), the rest as noise."""
    from loanscope.operators.neighbours import dbscan
    return dbscan(feature_space(spark, root), FEATURES, eps=eps, min_samples=min_samples)
