"""Risk scoring, customer grades and rule-based segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.columns import round_stored
from loanscope.functions.labels import (DEFAULT_GRADE, DEFAULT_SEGMENT, GRADES, NOISE_BAND,
                                        NOISE_NAME, SEGMENT_BANDS, SEGMENT_NAMES)
from loanscope.operators.quantiles import global_rank, ntile_of_rank
from loanscope.operators.tree import nearest_rows

# Risk index terms: column and sign.  The index adds standardized PD, DTI
# and rate and subtracts standardized credit score and loan-to-value.
RISK_WEIGHTS = {"pd_score": 1.0, "dti_ratio": 1.0, "credit_score": -1.0, "final_rate": 1.0,
                "ltv": -1.0}


def ltv_column() -> Column:
    """approved / appraised, NULL when the appraisal is 0 or NULL."""
    return F.try_divide(F.col("approved_amount").cast("double"),
                        F.nullif(F.col("appraised_value"), F.lit(0)).cast("double"))


def column_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each column, as driver-side numbers.

    One global aggregate whose result has two values per column, whatever
    the row count; the numbers become literals in the scoring plan.
    """
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"),
                                             F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def zscore(c: str, mean: float | None, sd: float | None) -> Column:
    """(value - mean) / sd; NULL when the deviation is 0 or unknown."""
    if mean is None or sd is None or sd == 0:
        return F.lit(None).cast("double")
    return (F.col(c) - F.lit(mean)) / F.lit(sd)


def risk_index(loans: DataFrame, weights: dict[str, float] | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """Composite risk index per loan; NULL when any term is NULL."""
    weights = weights or RISK_WEIGHTS
    keep = keep or []
    base = loans.select("sk_loan_fact", *keep,
                        *[F.col(c).cast("double").alias(c) for c in weights if c != "ltv"],
                        ltv_column().alias("ltv"))
    stats = column_stats(base, list(weights))
    terms = [F.lit(w) * zscore(c, *stats[c]) for c, w in weights.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return base.select("sk_loan_fact", *keep, total.alias("risk_index"))


def rule_segments(loans: DataFrame, partitions: int | None = None) -> DataFrame:
    """Quintiles of the risk index, with the outer two percentiles as noise.

    One global ranking (risk index rounded to 9 dp, NULL last, ties by key)
    feeds both the quintile and the percentile tiling.
    """
    idx = risk_index(loans).withColumn("r9", F.round("risk_index", 9))
    ranked = global_rank(idx, [F.col("r9").asc_nulls_last(), F.col("sk_loan_fact").asc()],
                         partitions=partitions)
    q5 = ntile_of_rank(F.col("_rank"), F.col("_n"), 5)
    q100 = ntile_of_rank(F.col("_rank"), F.col("_n"), 100)
    tiles = ranked.select("sk_loan_fact", q5.alias("q5"), q100.alias("q100"))
    noise = (F.col("q100") <= 2) | (F.col("q100") >= 99)
    names = F.element_at(F.array(*[F.lit(s) for s in SEGMENT_NAMES[:5]]), F.col("q5"))
    bands = (F.when(F.col("q5") <= 2, F.lit(SEGMENT_BANDS[0]))
             .when(F.col("q5") == 3, F.lit(SEGMENT_BANDS[2]))
             .otherwise(F.lit(SEGMENT_BANDS[3])))
    return tiles.select(
        "sk_loan_fact",
        F.when(noise, F.lit(-1)).otherwise(F.col("q5") - 1).cast("int").alias("cluster_label"),
        F.when(noise, F.lit(NOISE_NAME)).otherwise(names).alias("cluster_name"),
        noise.alias("is_noise"),
        F.round(F.lit(0.99) - F.abs(F.lit(50.5) - F.col("q100")) / F.lit(55.0), 4)
        .cast("double").alias("probability"),
        F.when(noise, F.lit(NOISE_BAND)).otherwise(bands).alias("risk_band"))


def customer_risk_segments(loans: DataFrame, partitions: int | None = None) -> DataFrame:
    """PD quintiles of customers: 1 (safest) to 5 with grades AAA to BB.

    Loans are first reduced to one row per customer (the hot corporate
    customer becomes one row), then customers are ranked globally by mean
    PD with NULL last and ties by key (NULL key last).
    """
    per = loans.groupBy("sk_customer").agg(
        F.try_divide(F.sum("pd_score").cast("double"), F.count("pd_score")).alias("pd_avg"))
    ranked = global_rank(per, [F.col("pd_avg").asc_nulls_last(), F.col("sk_customer").asc_nulls_last()],
                         partitions=partitions)
    seg = ntile_of_rank(F.col("_rank"), F.col("_n"), 5)
    grades = F.array(*[F.lit(g) for g in GRADES])
    return ranked.select("sk_customer", "pd_avg", seg.alias("risk_segment"),
                         F.element_at(grades, seg).alias("credit_grade"))


def backfill_customers(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Write fresh grades into the customer dimension.

    A graded customer takes the fresh segment and grade; otherwise a stored
    segment and grade are kept together; otherwise the middle grade.
    """
    fresh = segments.filter(F.col("sk_customer").isNotNull()).select(
        "sk_customer", F.col("risk_segment").alias("_seg"), F.col("credit_grade").alias("_grade"))
    joined = customers.join(fresh, "sk_customer", "left")
    has_fresh = F.col("_seg").isNotNull()
    has_old = F.col("risk_segment").isNotNull()
    seg = (F.when(has_fresh, F.col("_seg")).when(has_old, F.col("risk_segment"))
           .otherwise(F.lit(DEFAULT_SEGMENT))).cast("smallint")
    grade = (F.when(has_fresh, F.col("_grade")).when(has_old, F.col("credit_grade"))
             .otherwise(F.lit(DEFAULT_GRADE)))
    replaced = {"risk_segment": seg.alias("risk_segment"), "credit_grade": grade.alias("credit_grade")}
    return joined.select(*[replaced.get(c, F.col(c)) for c in customers.columns])


NAME_MEASURES = ["credit_score", "pd_score", "dti_ratio", "final_rate"]
# Sign of each measure's z-score in the naming score: a high score is riskier.
NAME_SIGNS = {"credit_score": -1.0, "pd_score": 1.0, "dti_ratio": 1.0, "final_rate": 1.0}


def name_segments(labelled_loans: DataFrame) -> DataFrame:
    """Name clusters by risk profile, safest first, with a review band.

    ``labelled_loans`` has one row per loan with ``cluster_label`` and the
    loan measures.  Means per cluster are rounded to 2 dp and standardized
    across clusters (population deviation + 1e-9); windows run over the
    per-cluster rows only.
    """
    per = labelled_loans.groupBy("cluster_label").agg(
        *[F.round(F.try_divide(F.sum(c).cast("double"), F.count(c)), 2).alias(c)
          for c in NAME_MEASURES])
    clusters = per.filter(F.col("cluster_label") != -1)
    w = Window.partitionBy()
    score = None
    for c in NAME_MEASURES:
        z = (F.col(c) - F.avg(c).over(w)) / (F.stddev_pop(c).over(w) + F.lit(1e-9))
        term = F.lit(NAME_SIGNS[c]) * z
        score = term if score is None else score + term
    scored = clusters.select("cluster_label", score.alias("score"))
    pos = F.row_number().over(Window.orderBy(F.col("score").asc_nulls_last(), "cluster_label")) - 1
    positioned = scored.select("cluster_label", pos.cast("int").alias("position"))
    last = len(SEGMENT_NAMES)
    idx = F.least(F.col("position") + 1, F.lit(last))
    named = positioned.select(
        "cluster_label", "position",
        F.element_at(F.array(*[F.lit(s) for s in SEGMENT_NAMES]), idx).alias("cluster_name"),
        F.element_at(F.array(*[F.lit(s) for s in SEGMENT_BANDS]), idx).alias("risk_band"))
    noise = per.filter(F.col("cluster_label") == -1).select(
        "cluster_label", F.lit(None).cast("int").alias("position"),
        F.lit(NOISE_NAME).alias("cluster_name"), F.lit(NOISE_BAND).alias("risk_band"))
    return named.unionByName(noise)


def segment_assignments(labels: DataFrame, names: DataFrame, created_at: Column) -> DataFrame:
    """The stored per-loan segmentation, stamped with ``created_at``."""
    joined = labels.select("sk_loan_fact", "cluster_label", "probability", "umap_x", "umap_y").join(
        names.select("cluster_label", "cluster_name", "risk_band"), "cluster_label", "left")
    return joined.select(
        "sk_loan_fact", "cluster_label", "cluster_name",
        (F.col("cluster_label") == -1).alias("is_noise"),
        round_stored(F.col("probability"), 4).alias("probability"),
        "umap_x", "umap_y", "risk_band", created_at.cast("timestamp_ntz").alias("created_at"))


def segment_new_loans(space: DataFrame, cols: list[str], labels: DataFrame, names: DataFrame) -> DataFrame:
    """A segment for every loan of ``space`` without one: that of its nearest loan in ``labels``, noise included.

    With no labels at all, new loans are returned with NULLs.
    """
    old = space.join(labels.select("sk_loan_fact"), "sk_loan_fact", "left_semi")
    new = space.join(labels.select("sk_loan_fact"), "sk_loan_fact", "left_anti")
    found = nearest_rows(new, old, cols, 1).select("sk_loan_fact", F.col("neighbour").alias("nearest_loan"), "distance")
    given = labels.select(F.col("sk_loan_fact").alias("nearest_loan"), "cluster_label").join(
        names.select("cluster_label", "cluster_name", "risk_band"), "cluster_label")
    return (new.select("sk_loan_fact").join(found.join(given, "nearest_loan"), "sk_loan_fact", "left")
            .select("sk_loan_fact", "cluster_label", "cluster_name", "risk_band", "nearest_loan", "distance"))
