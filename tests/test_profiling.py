import pytest
from pyspark.sql import functions as F


def test_round_stored_rounds_scaled_product(spark):
    from loanscope.functions.columns import round_stored
    vals = [1.22515, -1.22515, 1.39705, 0.125, 2.675, 1.0, None, 123456.78945]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_stored(F.col("x"), 4)).collect()]
    assert got == [1.2252, -1.2252, 1.397, 0.125, 2.675, 1.0, None, 123456.7895]
