"""Warehouse preparation: code tables, dimension completion, checks, audits and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.functions.labels import APPLICATION_STATUS_CODES, PAYMENT_STATUS_CODES
from loanscope.operators.common import strip
from loanscope.operators.quantiles import global_rank


def status_dimensions(spark: SparkSession, loans: DataFrame) -> DataFrame:
    """Payment and application status code tables, keyed 1.. in ascending code order.

    The known codes are always present; application codes also include
    every distinct stripped, non-empty ``app_status`` of the loans, compared
    exactly (case kept).
    """
    known_pay = spark.createDataFrame([("payment", c) for c in PAYMENT_STATUS_CODES],
                                      "dimension string, code string")
    known_app = spark.createDataFrame([("application", c) for c in APPLICATION_STATUS_CODES],
                                      "dimension string, code string")
    seen = (loans.select(strip(F.col("app_status")).alias("code"))
            .filter(F.col("code").isNotNull() & (F.col("code") != ""))
            .distinct().select(F.lit("application").alias("dimension"), "code"))
    codes = known_pay.unionByName(known_app).unionByName(seen).distinct()
    key = F.row_number().over(Window.partitionBy("dimension").orderBy("code"))
    return codes.select("dimension", key.cast("bigint").alias("sk_status"), "code")


# Dimension name -> (dimension table, key column, natural-id column, fact sources).
# Each fact source is (fact table, column holding the key).
DIMENSIONS = {
    "customer": ("dim_customer", "sk_customer", "customer_id",
                 [("fact_loan_lending", "sk_customer"), ("fact_loan_payment", "sk_customer")]),
    "product": ("dim_product", "sk_product", "product_id", [("fact_loan_lending", "sk_product")]),
    "branch": ("dim_branch", "sk_branch", "branch_id", [("fact_loan_lending", "sk_branch")]),
    "employee": ("dim_employee", "sk_employee", "employee_id", [("fact_loan_lending", "sk_employee")]),
    "collateral": ("dim_collateral_type", "sk_collateral_type", "collateral_type_id",
                   [("fact_loan_lending", "sk_collateral_type")]),
}


def missing_keys(dim: DataFrame, key: str, facts: list[DataFrame]) -> DataFrame:
    """Distinct non-NULL fact keys that the dimension lacks.

    Each fact is reduced to its distinct keys before the union and the
    anti join, so a hot key is one row long before anything is shuffled.
    """
    used = None
    for f in facts:
        k = f.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
        used = k if used is None else used.unionByName(k)
    return used.distinct().join(dim.select(key), key, "left_anti")


def complete_dimension(dim: DataFrame, key: str, natural_id: str, facts: list[DataFrame]) -> DataFrame:
    """The dimension plus one placeholder row, flagged ``is_inferred``, per missing key.

    A placeholder's natural id equals its key; its other attributes are NULL.
    Existing rows are never changed, so completing twice adds nothing.
    """
    missing = missing_keys(dim, key, facts)
    placeholders = missing.select(
        *[F.col(key) if c == key else (F.col(key).alias(c) if c == natural_id
                                       else F.lit(None).cast(dim.schema[c].dataType).alias(c))
          for c in dim.columns if c != "is_inferred"])
    base = dim if "is_inferred" in dim.columns else dim.withColumn("is_inferred", F.lit(False))
    return base.unionByName(placeholders.withColumn("is_inferred", F.lit(True)))


def completion_summary(completed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(dimension, key, is_inferred) rows of completed dimensions."""
    out = None
    for name, (df, key) in completed.items():
        part = df.select(F.lit(name).alias("dimension"), F.col(key).alias("key"), "is_inferred")
        out = part if out is None else out.unionByName(part)
    return out


def calendar(spark: SparkSession, start: str = "2024-01-01", days: int = 300) -> DataFrame:
    """One row per day: key from 1, day of year, names, ISO week, month, quarter, year, weekend flag."""
    d = F.date_add(F.lit(start).cast("date"), (F.col("id") - 1).cast("int"))
    base = spark.range(1, days + 1).select(F.col("id").alias("sk_date"), d.alias("full_date"))
    fd = F.col("full_date")
    return base.select(
        "sk_date", "full_date", F.dayofyear(fd).alias("day"),
        F.date_format(fd, "EEEE").alias("day_name"), F.weekofyear(fd).alias("week"),
        F.month(fd).alias("month"), F.date_format(fd, "MMMM").alias("month_name"),
        F.quarter(fd).alias("quarter"), F.year(fd).alias("year"),
        (F.weekday(fd) >= 5).alias("is_weekend"))


def _violations(table: str, rule: str, column: str, count: Column) -> list:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
            count.cast("bigint").alias("violations")]


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per = df.groupBy(key).agg(F.count("*").alias("c"))
    bad = F.sum(F.when(F.col(key).isNull() | (F.col("c") > 1), F.col("c")).otherwise(F.lit(0)))
    return per.agg(*_violations(table, "primary_key", key, F.coalesce(bad, F.lit(0))))


def not_null_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.agg(*_violations(table, "not_null", column, F.count_if(F.col(column).isNull())))


def _per_column(row: DataFrame, table: str, rule: str, columns: list[str]) -> DataFrame:
    """One row per column from one row that holds a count under each column's name."""
    counts = F.array(*[F.struct(*_violations(table, rule, c, F.coalesce(F.col(c), F.lit(0)))) for c in columns])
    return row.select(F.inline(counts))


def foreign_key_violations(child: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Child rows with a non-NULL value absent from the parent's keys, per column.

    ``parents`` maps each column to its parent's keys (one column, named
    ``_pk``).  One scan counts the rows per column and value, so the join
    moves one row per distinct value rather than one per row.
    """
    columns = list(parents)
    counts = (child.select(*columns).unpivot([], columns, "_col", "_pk").filter(F.col("_pk").isNotNull())
              .groupBy("_col", "_pk").agg(F.count("*").alias("_c")))
    keys = union_all([k.select(F.lit(c).alias("_col"), "_pk") for c, k in parents.items()]).distinct()
    missing = counts.join(keys, ["_col", "_pk"], "left_anti")
    row = missing.agg(*[F.sum(F.when(F.col("_col") == c, F.col("_c"))).alias(c) for c in columns])
    return _per_column(row, table, "foreign_key", columns)


def length_violations(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """Values longer than their column's limit, from one scan."""
    row = df.agg(*[F.count_if(F.length(F.col(c)) > n).alias(c) for c, n in limits.items()])
    return _per_column(row, table, "length", list(limits))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_with_keys(existing: DataFrame, new: DataFrame, key: str, order_by: list[str],
                     partitions: int | None = None) -> DataFrame:
    """Consecutive surrogate keys after the current maximum, in ``order_by`` then key order.

    The maximum is a scalar subquery; positions come from the distributed
    global ranking, so no step puts all new rows into one partition.
    """
    m = F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0))
    ranked = global_rank(new.select(key, *order_by),
                         [F.col(c).asc_nulls_last() for c in order_by] + [F.col(key).asc()],
                         partitions=partitions)
    return ranked.select(F.col(key).alias("source_key"), (m + F.col("_rank")).cast("bigint").alias("new_key"))
