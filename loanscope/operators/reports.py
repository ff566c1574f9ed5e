"""Portfolio reports over loan economics.

Each grouped report pre-aggregates loans on the fact side before it joins a
dimension, so a hot customer or product becomes one row before any join
and the join input is bounded by the number of groups, not loans.  Totals
are exact decimal sums, divided once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.labels import UNKNOWN, VARS7

TOTALS = ["n_loans", "n_defaults", "sum_roi", "n_roi", "sum_loss", "n_loss",
          "sum_profit", "sum_disbursed"]


def loan_totals() -> list[Column]:
    """Additive per-group totals that every report is computed from."""
    return [
        F.count("*").alias("n_loans"),
        F.count_if(F.col("is_default")).alias("n_defaults"),
        F.sum("roi_num").alias("sum_roi"),
        F.count("roi_num").alias("n_roi"),
        F.sum("loss_dec").alias("sum_loss"),
        F.count("loss_dec").alias("n_loss"),
        F.sum("profit_num").alias("sum_profit"),
        F.sum("disbursed_amount").alias("sum_disbursed"),
    ]


def merge_totals() -> list[Column]:
    """Combine :func:`loan_totals` rows of finer groups."""
    return [F.sum(c).alias(c) for c in TOTALS]


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def rate_pct(part: str, whole: str) -> Column:
    """``round(100 * part / whole, 2)``; NULL when ``whole`` is 0."""
    return F.round(_div(F.lit(100.0) * F.col(part), F.col(whole)), 2)


def avg_roi_pct() -> Column:
    """Mean ROI in percent from the summed numerators: sum / (1200 n) * 100."""
    return F.round(_div(F.col("sum_roi"), F.lit(12.0) * F.col("n_roi")), 2)


def total_profit() -> Column:
    return F.round(_div(F.col("sum_profit"), F.lit(1200.0)), 2)


def avg_loss() -> Column:
    return F.round(_div(F.col("sum_loss"), F.col("n_loss")), 2)


def numbered(top: DataFrame, order: list[Column], name: str = "rank_no") -> DataFrame:
    """Number the rows of an already limited result 1.. in ``order``.

    Only used after ``limit``, so the window's single partition holds at
    most k rows.
    """
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(name), *top.columns)


def top_products_by_default(econ: DataFrame, products: DataFrame, k: int = 5,
                            min_loans: int = 3) -> DataFrame:
    """Products with the highest default rate among those with ``min_loans`` loans.

    Ordered by the rounded rate, then loan count (both descending), then key.
    """
    per_product = (econ.filter(F.col("sk_product").isNotNull())
                   .groupBy("sk_product").agg(*loan_totals()))
    joined = per_product.join(products.select("sk_product", "product_name", "product_type"),
                              "sk_product")
    order = [F.col("default_rate").desc_nulls_first(), F.col("total_loans").desc(),
             F.col("sk_product").asc()]
    ranked = (joined.filter(F.col("n_loans") >= min_loans)
              .select("sk_product", "product_name", "product_type",
                      F.col("n_loans").alias("total_loans"),
                      F.col("n_defaults").cast("bigint").alias("total_defaults"),
                      rate_pct("n_defaults", "n_loans").alias("default_rate"),
                      F.col("sum_disbursed").cast("decimal(25,2)").alias("total_disbursed"),
                      F.round(F.col("sum_loss").cast("double"), 2).alias("total_expected_loss"))
              .orderBy(*order).limit(k))
    return numbered(ranked, order)


def customer_totals(econ: DataFrame) -> DataFrame:
    """Per-customer totals; the first step of any customer-grouped report."""
    return econ.groupBy("sk_customer").agg(*loan_totals())


def risk_segment_report(per_customer: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` risk segments by mean ROI, from per-customer totals and graded customers."""
    graded = customers.filter(F.col("risk_segment").isNotNull()).select("sk_customer", "risk_segment")
    seg = (per_customer.join(graded, "sk_customer")
           .groupBy("risk_segment").agg(*merge_totals()))
    order = [F.col("avg_roi").desc_nulls_first(), F.col("risk_segment").asc()]
    top = (seg.select(
        F.col("risk_segment").cast("smallint").alias("risk_segment"),
        F.concat(F.lit("Risk Segment "), F.col("risk_segment").cast("string")).alias("segment_label"),
        F.col("n_loans").alias("total_loans"),
        avg_roi_pct().alias("avg_roi"),
        rate_pct("n_defaults", "n_loans").alias("default_rate"),
        avg_loss().alias("avg_expected_loss"),
        total_profit().alias("total_profit"))
        .orderBy(*order).limit(k))
    return numbered(top, order)


def top_risk_segments_by_roi(econ: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """Stored customer risk segments whose loans earn the highest mean ROI."""
    return risk_segment_report(customer_totals(econ), customers, k)


def top_tiers_by_profit(econ: DataFrame, k: int = 3) -> DataFrame:
    """Credit tiers with the largest total net profit."""
    per_tier = econ.groupBy("customer_segment").agg(*loan_totals())
    order = [F.col("total_profit").desc_nulls_first(), F.col("customer_segment").asc()]
    top = (per_tier.select(
        "customer_segment",
        F.col("n_loans").alias("total_loans"),
        total_profit().alias("total_profit"),
        avg_roi_pct().alias("avg_roi"),
        F.col("sum_disbursed").cast("decimal(25,2)").alias("total_disbursed"),
        rate_pct("n_defaults", "n_loans").alias("default_rate"))
        .orderBy(*order).limit(k))
    return numbered(top, order)


def kpi_totals() -> list[Column]:
    """Additive totals behind the KPI row."""
    return [*loan_totals(), F.sum("credit_score").alias("sum_score"), F.count("credit_score").alias("n_score")]


def kpi_columns() -> list[Column]:
    """The KPI row, from summed :func:`kpi_totals`."""
    return [
        F.col("n_loans").alias("total_loans"),
        rate_pct("n_defaults", "n_loans").alias("total_default_rate"),
        avg_roi_pct().alias("avg_roi"),
        total_profit().alias("total_profit"),
        F.col("sum_disbursed").cast("decimal(25,2)").alias("total_disbursed"),
        F.round(_div(F.col("sum_score"), F.col("n_score")), 0).alias("avg_credit_score")]


def portfolio_kpis(econ: DataFrame) -> DataFrame:
    """One row: loans, default rate, mean ROI, profit, disbursed and mean credit score."""
    return econ.agg(*kpi_totals()).select(*kpi_columns())


def mean_double(c: str) -> Column:
    """Mean of non-NULL values as exact sum divided once; NULL when none."""
    return _div(F.sum(c), F.count(c))


PROFILE_COLUMNS = ["cluster_label", "cluster_name", "cluster_size", "share_pct", "default_rate",
                   "avg_roi"] + [f"avg_{v}" for v in VARS7] + ["is_noise"]


def segment_profile(labelled: DataFrame) -> DataFrame:
    """Per cluster label: name, size, share, default rate, mean ROI, measure means, noise flag.

    ``labelled`` is one row per loan with ``cluster_label``, ``cluster_name``,
    ``is_noise``, the economics columns and the seven measures.  The share
    uses a window over the per-cluster rows only (one row per label).
    """
    per = labelled.groupBy("cluster_label").agg(
        F.max("cluster_name").alias("cluster_name"),
        F.count("*").alias("n_loans"),
        F.count_if(F.col("is_default")).alias("n_defaults"),
        F.sum("roi_num").alias("sum_roi"), F.count("roi_num").alias("n_roi"),
        *[mean_double(v).alias(f"mean_{v}") for v in VARS7],
        F.bool_or("is_noise").alias("is_noise"))
    total = F.sum("n_loans").over(Window.partitionBy())
    return per.select(
        "cluster_label", "cluster_name", F.col("n_loans").alias("cluster_size"),
        F.round(_div(F.lit(100.0) * F.col("n_loans"), total), 2).alias("share_pct"),
        rate_pct("n_defaults", "n_loans").alias("default_rate"),
        avg_roi_pct().alias("avg_roi"),
        *[F.round(F.col(f"mean_{v}"), 4 if v == "pd_score" else 2).alias(f"avg_{v}") for v in VARS7],
        "is_noise")


def labelled_economics(labels: DataFrame, econ: DataFrame) -> DataFrame:
    """Join one label row per loan to the loan's economics (inner, on the loan key)."""
    return labels.select("sk_loan_fact", "cluster_label", "cluster_name", "is_noise").join(
        econ, "sk_loan_fact")


def enriched_loans(assignment: DataFrame, econ: DataFrame, loans: DataFrame,
                   products: DataFrame | None, branches: DataFrame | None) -> DataFrame:
    """Wide per-loan row behind the dashboard.

    Missing text becomes 'Unknown' and missing economics 0, also when a
    whole dimension is absent.  Dimensions join by key; Spark broadcasts
    them only when their measured size allows, and sort-merge joins otherwise.
    """
    base = (assignment.select("sk_loan_fact", "cluster_label", "cluster_name", "umap_x", "umap_y")
            .join(loans.select("sk_loan_fact", "sk_product", "sk_branch", "app_status",
                               *[F.col(v).cast("double").alias(v) for v in VARS7]), "sk_loan_fact")
            .join(econ.select("sk_loan_fact", "roi_num", "profit_num", "loss_dec", "is_default"),
                  "sk_loan_fact", "left"))
    if branches is not None:
        base = base.join(branches.select("sk_branch", F.col("branch_name").alias("branch")),
                         "sk_branch", "left")
    else:
        base = base.withColumn("branch", F.lit(None).cast("string"))
    if products is not None:
        base = base.join(products.select("sk_product", "product_type"), "sk_product", "left")
    else:
        base = base.withColumn("product_type", F.lit(None).cast("string"))
    unk = F.lit(UNKNOWN)
    return base.select(
        "sk_loan_fact", "cluster_label",
        F.coalesce("cluster_name", unk).alias("cluster_name"),
        "umap_x", "umap_y", *VARS7,
        F.coalesce("app_status", unk).alias("app_status"),
        F.coalesce("branch", unk).alias("branch"),
        F.coalesce("product_type", unk).alias("product_type"),
        F.coalesce(F.col("roi_num").cast("double") / 1200.0, F.lit(0.0)).alias("roi"),
        F.coalesce(F.col("profit_num").cast("double") / 1200.0, F.lit(0.0)).alias("net_profit"),
        F.coalesce(F.col("loss_dec").cast("double"), F.lit(0.0)).alias("expected_loss"),
        F.coalesce("is_default", F.lit(False)).alias("is_default"))


def product_leaderboard(top_products: DataFrame) -> DataFrame:
    """Re-rank top products by disbursed amount with a min-max display intensity.

    Runs on the top-k rows only, so its whole-frame windows are tiny.
    """
    w_all = Window.partitionBy()
    amount = F.col("total_disbursed").cast("double")
    lo = F.min(amount).over(w_all)
    hi = F.max(amount).over(w_all)
    order = Window.orderBy(F.col("total_disbursed").desc_nulls_last(), F.col("sk_product").asc())
    intensity = (F.when(amount.isNull(), F.lit(None))
                 .when(hi == lo, F.lit(0.5))
                 .otherwise(F.try_divide(amount - lo, hi - lo)))
    return top_products.select(F.row_number().over(order).cast("int").alias("position"),
                               "sk_product", "total_disbursed",
                               intensity.cast("double").alias("intensity"))


def tier_leaderboard(top_tiers: DataFrame) -> DataFrame:
    """Rank top tiers by total profit with a linearly falling display intensity."""
    order = Window.orderBy(F.col("total_profit").desc_nulls_first(), F.col("customer_segment").asc())
    n = F.count("*").over(Window.partitionBy())
    i = F.row_number().over(order) - 1
    intensity = F.when(n == 1, F.lit(1.0)).otherwise(1 - F.try_divide(i.cast("double"), (n - 1).cast("double")))
    return top_tiers.select((i + 1).cast("int").alias("position"), "customer_segment",
                            "total_profit", intensity.cast("double").alias("intensity"))
