"""Feature engineering queries: the clustering input and its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.labels import FEATURES
from loanscope.operators import features as fe
from loanscope.session import output_root
from loanscope.sources.publish import publish
from loanscope.sources.tables import Warehouse


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Loan-to-value, approval gap and rate per unit of risk of every loan."""
    return fe.ratio_features(Warehouse(spark, root).loans())


RATIO_CTE = """
raw AS (
  SELECT sk_loan_fact,
         CAST(credit_score AS DOUBLE) AS credit_score, CAST(dti_ratio AS DOUBLE) AS dti_ratio,
         CAST(pd_score AS DOUBLE) AS pd_score, CAST(approved_amount AS DOUBLE) AS approved_amount,
         CAST(final_rate AS DOUBLE) AS final_rate, CAST(appraised_value AS DOUBLE) AS appraised_value,
         CAST(tenor_months AS DOUBLE) AS tenor_months,
         CAST(approved_amount AS DOUBLE) / CAST(nullif(appraised_value, 0) AS DOUBLE) AS ltv,
         CAST(requested_amount - approved_amount AS DOUBLE) / CAST(nullif(requested_amount, 0) AS DOUBLE)
           AS approval_gap,
         CAST(final_rate AS DOUBLE) / CAST(nullif(100 * pd_score + 1, 0) AS DOUBLE) AS rate_per_risk
  FROM fact_loan_lending)"""

RATIO_FEATURES_SQL = f"WITH {RATIO_CTE.strip()}\nSELECT sk_loan_fact, ltv, approval_gap, rate_per_risk FROM raw"


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """The ten clustering features with missing values replaced by exact medians."""
    return fe.impute_median(fe.raw_features(Warehouse(spark, root).loans()))


_MEDIANS = ", ".join(f"median({c}) AS m_{c}" for c in FEATURES)
_FILLED = ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in FEATURES)
IMPUTE_CTE = f"""{RATIO_CTE.strip()},
med AS (SELECT {_MEDIANS} FROM raw),
imputed AS (SELECT sk_loan_fact, {_FILLED} FROM raw, med)"""

IMPUTE_MEDIAN_SQL = f"WITH {IMPUTE_CTE}\nSELECT * FROM imputed"


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """The imputed features scaled to zero mean and unit population variance."""
    return fe.standardize(impute_median(spark, root))


_STATS = ", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)
_SCALED = ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - a_{c}) / s_{c} END AS {c}" for c in FEATURES)
STANDARDIZE_SQL = f"""WITH {IMPUTE_CTE},
st AS (SELECT {_STATS} FROM imputed)
SELECT sk_loan_fact, {_SCALED} FROM imputed, st"""


def yeo_johnson(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The imputed features Yeo-Johnson transformed at their maximum-likelihood lambdas.

    The lambdas are published as table ``lambdas(feature, lambda)`` of group
    ``yeo_johnson``, so that later loans can be transformed alike.
    """
    out, lambdas = fe.yeo_johnson(impute_median(spark, root))
    chosen = spark.createDataFrame([(name, float(value)) for name, value in lambdas.items()], "feature string, lambda double")
    publish(spark, out_root or output_root(spark), "yeo_johnson", {"lambdas": chosen}, keys={"lambdas": ["feature"]})
    return out


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The clustering input: ten features imputed, power-transformed and standardized."""
    out, _ = fe.feature_matrix(Warehouse(spark, root).loans())
    return out


def pca_embed(spark: SparkSession, root: str) -> DataFrame:
    """Projection of the feature space on its first two principal components."""
    return fe.pca_embed(feature_matrix(spark, root))
