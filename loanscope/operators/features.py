"""Clustering features: ratios, median imputation, Yeo-Johnson, standardization, PCA.

Every statistic here is a fixed-size aggregate (a few numbers per
feature) computed in one pass over all loans; the numbers then become
literals in column expressions, so transforming the rows is a narrow,
code-generated projection.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import clean_double
from loanscope.functions.labels import FEATURES, VARS7
from loanscope.operators.quantiles import grouped_quantiles
from loanscope.session import shared_dir


def ratio_columns() -> dict[str, Column]:
    """loan-to-value, approval gap and rate per unit of risk; NULL on a NULL operand or zero divisor."""
    approved, appraised = F.col("approved_amount"), F.col("appraised_value")
    requested = F.col("requested_amount")
    risk = F.lit(100) * F.col("pd_score") + F.lit(1)
    return {
        "ltv": F.try_divide(approved.cast("double"), F.nullif(appraised, F.lit(0)).cast("double")),
        "approval_gap": F.try_divide((requested - approved).cast("double"),
                                     F.nullif(requested, F.lit(0)).cast("double")),
        "rate_per_risk": F.try_divide(F.col("final_rate").cast("double"),
                                      F.nullif(risk, F.lit(0)).cast("double")),
    }


def ratio_features(loans: DataFrame) -> DataFrame:
    return loans.select("sk_loan_fact", *[c.alias(n) for n, c in ratio_columns().items()])


def raw_features(loans: DataFrame) -> DataFrame:
    """The ten features as doubles, NaN and infinities as NULL."""
    ratios = ratio_columns()
    return loans.select("sk_loan_fact", *[clean_double(F.col(v)).alias(v) for v in VARS7],
                        *[clean_double(ratios[r]).alias(r) for r in FEATURES[7:]])


def exact_medians(df: DataFrame, cols: list[str], key: str = "sk_loan_fact") -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count)."""
    long_df = df.select(key, *cols).unpivot([key], cols, "variable", "value")
    q = grouped_quantiles(long_df, ["variable"], "value", {"median": 0.5})
    got = {r["variable"]: r["median"] for r in q.collect()}
    return {c: (float(got[c]) if got.get(c) is not None else None) for c in cols}


def impute_median(features: DataFrame, cols: list[str] = FEATURES,
                  medians: dict[str, float | None] | None = None) -> DataFrame:
    """Missing values take the column's exact median over all rows."""
    medians = medians if medians is not None else exact_medians(features, cols)
    return features.select(
        "sk_loan_fact",
        *[(F.coalesce(F.col(c), F.lit(medians[c])) if medians[c] is not None else F.col(c)).alias(c)
          for c in cols])


def yeo_johnson_expr(x: Column, lam: float) -> Column:
    """The Yeo-Johnson transform of ``x`` at ``lam`` (log1p/expm1 keep large amounts finite)."""
    pos = F.log1p(x) if abs(lam) < 1e-12 else F.expm1(F.lit(lam) * F.log1p(x)) / F.lit(lam)
    two = 2.0 - lam
    neg = -F.log1p(-x) if abs(two) < 1e-12 else -F.expm1(F.lit(two) * F.log1p(-x)) / F.lit(two)
    return F.when(x >= 0, pos).otherwise(neg)


def _yj_numpy(x: np.ndarray, lam: float) -> np.ndarray:
    out = np.empty_like(x)
    pos = x >= 0
    lp, ln = np.log1p(x[pos]), np.log1p(-x[~pos])
    out[pos] = lp if abs(lam) < 1e-12 else np.expm1(lam * lp) / lam
    two = 2.0 - lam
    out[~pos] = -ln if abs(two) < 1e-12 else -np.expm1(two * ln) / two
    return out


PARTIAL_SCHEMA = "col int, lam int, n long, mean double, m2 double"


def _grid_pass(df: DataFrame, cols: list[str], grids: dict[str, list[float]]):
    """Transformed variance for every (column, lambda) in one pass over the rows.

    Each task turns its rows into count, mean and sum of squared
    deviations per (column, lambda) with NumPy (lambda index -1 carries the
    lambda-free sum of sign(x) log(1 + |x|)); the partial moments are then
    merged exactly around the global mean, so the merge is as stable as a
    one-pass variance.  Returns {(column, index): (n, variance or sum)}.
    """
    grid_list = [grids[c] for c in cols]

    def moments(batches):
        xs = [[] for _ in cols]
        for pdf in batches:
            for i, c in enumerate(cols):
                xs[i].append(pdf[c].to_numpy(dtype=float))
        rows = []
        with np.errstate(over="ignore", invalid="ignore"):
            for i, parts in enumerate(xs):
                x = np.concatenate(parts) if parts else np.zeros(0)
                x = x[~np.isnan(x)]
                if len(x) == 0:
                    continue
                rows.append((i, -1, len(x), float(np.sum(np.sign(x) * np.log1p(np.abs(x)))), 0.0))
                for j, lam in enumerate(grid_list[i]):
                    y = _yj_numpy(x, lam)
                    mu = float(np.mean(y))
                    rows.append((i, j, len(x), mu, float(np.sum((y - mu) ** 2))))
        import pandas as pd
        yield pd.DataFrame(rows, columns=["col", "lam", "n", "mean", "m2"])

    # Tasks' moments are merged in a fold, as means may be far larger than deviations; a group has one entry per task.
    entries = F.array_sort(F.collect_list(F.struct("n", "mean", "m2")))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def merge(one, two):
        n, shift = one["n"] + two["n"], two["mean"] - one["mean"]
        return F.struct(n.alias("n"), (one["mean"] + shift * two["n"] / n).alias("mean"),
                        (one["m2"] + two["m2"] + shift * shift * one["n"] * two["n"] / n).alias("m2"))

    merged = (df.select(*cols).mapInPandas(moments, PARTIAL_SCHEMA).groupBy("col", "lam")
              .agg(F.aggregate(entries, zero, merge).alias("all"), F.sum("mean").alias("total"))
              .select("col", "lam", F.col("all.n").alias("n_all"), "total", F.col("all.m2").alias("m2_all")))
    out = {}
    for r in merged.collect():
        c = cols[r["col"]]
        out[(c, r["lam"])] = (r["n_all"], r["total"] if r["lam"] < 0 else r["m2_all"] / r["n_all"])
    return out


def fit_yeo_johnson(df: DataFrame, cols: list[str], lo: float = -5.0, hi: float = 5.0,
                    points: int = 21, refinements: int = 4, max_shifts: int = 6) -> dict[str, float]:
    """Maximum-likelihood lambda per column by successive grid refinement.

    Each pass evaluates ``points`` lambdas for every unfinished column in
    one aggregate over all rows.  While the best lambda sits on the edge of
    the first grid, the grid moves outward; after that every pass searches
    one old step either side of the best lambda with ten times finer steps,
    so four refinements pin lambda to 1/10^4 of the first step.  Lambdas
    whose transformed variance is zero or not finite are rejected; a column
    without any usable lambda keeps lambda 1 (the identity up to a shift).
    """
    spark = df.sparkSession
    shared_dir(spark)
    # Every pass reads the same rows: spread them over the cores once and cut the lineage.
    parts = max(1, spark.sparkContext.defaultParallelism)
    df = df.select(*cols)
    if df.rdd.getNumPartitions() < parts:
        df = df.repartition(parts)
    df = df.checkpoint(eager=True)
    step0 = (hi - lo) / (points - 1)
    grids = {c: [lo + i * step0 for i in range(points)] for c in cols}
    steps = {c: step0 for c in cols}
    shifts = {c: 0 for c in cols}
    refined = {c: 0 for c in cols}
    best = {c: 1.0 for c in cols}
    half = points // 2
    while True:
        todo = [c for c in cols if refined[c] <= refinements]
        if not todo:
            return best
        res = _grid_pass(df, todo, grids)
        for c in todo:
            n, s = res.get((c, -1), (0, 0.0))
            scores = []
            for i, lam in enumerate(grids[c]):
                v = res.get((c, i), (0, None))[1]
                ok = v is not None and math.isfinite(v) and v > 0
                scores.append(-n / 2 * math.log(v) + (lam - 1) * s if ok else -math.inf)
            if max(scores) == -math.inf:
                refined[c] = refinements + 1
                continue
            i_best = int(np.argmax(scores))
            on_edge = i_best in (0, len(scores) - 1)
            if on_edge and refined[c] == 0 and shifts[c] < max_shifts:
                width = (points - 1) * steps[c]
                grids[c] = [g + (width if i_best else -width) for g in grids[c]]
                shifts[c] += 1
                continue
            best[c] = grids[c][i_best]
            refined[c] += 1
            steps[c] = steps[c] / 10
            grids[c] = [best[c] + (i - half) * steps[c] * 10 / half for i in range(points)]


def yeo_johnson(df: DataFrame, cols: list[str] = FEATURES,
                lambdas: dict[str, float] | None = None) -> tuple[DataFrame, dict[str, float]]:
    """Transform each column at its maximum-likelihood lambda; returns the frame and the lambdas."""
    lambdas = lambdas or fit_yeo_johnson(df, cols)
    out = df.select("sk_loan_fact", *[yeo_johnson_expr(F.col(c), lambdas[c]).alias(c) for c in cols])
    return out, lambdas


def standardize(df: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Zero mean and unit population variance per column; a constant column becomes 0."""
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    exprs = []
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        if m is None:
            exprs.append(F.col(c))
        elif not s:
            exprs.append(F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.lit(0.0)).alias(c))
        else:
            exprs.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return df.select("sk_loan_fact", *[e.alias(c) for e, c in zip(exprs, cols)])


def feature_matrix(loans: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Ratios, median imputation, Yeo-Johnson and standardization; also returns the lambdas."""
    imputed = impute_median(raw_features(loans))
    transformed, lambdas = yeo_johnson(imputed)
    return standardize(transformed), lambdas


def covariance(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Means and population covariance of ``cols`` from one aggregate of all pairwise products."""
    k = len(cols)
    aggs = [F.count("*").alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return np.array([row[f"m{i}"] or 0.0 for i in range(k)]), cov, row["n"]


def principal_components(df: DataFrame, cols: list[str], k: int = 2):
    """Top-k eigenvectors of the population covariance, each signed so its largest loading is positive."""
    means, cov, _ = covariance(df, cols)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    return means, np.array(comps), vals[order]


def pca_embed(features: DataFrame, cols: list[str] = FEATURES, k: int = 2) -> DataFrame:
    """Project the centred features onto the first ``k`` principal components (pc1..pck)."""
    means, comps, _ = principal_components(features, cols, k)
    exprs = []
    for r, comp in enumerate(comps):
        e = None
        for c, m, w in zip(cols, means, comp):
            term = (F.col(c) - F.lit(float(m))) * F.lit(float(w))
            e = term if e is None else e + term
        exprs.append(e.alias(f"pc{r + 1}"))
    return features.select("sk_loan_fact", *exprs)
