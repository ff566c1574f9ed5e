"""Credit risk of the whole loan book: learnt default probabilities and possible losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.labels import FEATURES
from loanscope.operators import default_model as dm
from loanscope.operators import portfolio_loss
from loanscope.operators.features import feature_matrix
from loanscope.sources.tables import Warehouse


def default_model(spark: SparkSession, root: str) -> DataFrame:
    """Every loan's default probability, learnt from the payments of other loans."""
    w = Warehouse(spark, root)
    return dm.default_model(feature_matrix(w.loans())[0], w.payments(), FEATURES)


def loss_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Credit losses that the loan book stays within in 90, 99 and 99.9 of 100 years."""
    return portfolio_loss.loss_distribution(Warehouse(spark, root).loans())
