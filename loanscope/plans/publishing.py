"""Report refresh and the dashboard document."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loanscope.functions.columns import clean_double
from loanscope.functions.labels import VARS7
from loanscope.operators import economics as econ_ops
from loanscope.operators import evaluation as ev
from loanscope.operators import profiling as prof
from loanscope.operators import reports
from loanscope.operators.common import stored
from loanscope.operators.current import primary_assignment
from loanscope.plans.portfolio import PORTFOLIO_KPIS_SQL
from loanscope.plans.profiling import COMPOSITION_DIMS
from loanscope.session import output_root, shared_dir
from loanscope.sources.publish import publish, read_published
from loanscope.sources.tables import Warehouse

REPORT_KEYS = {
    "segment_profile": ["cluster_label"],
    "top_products_by_default": ["sk_product"],
    "top_risk_segments_by_roi": ["risk_segment"],
    "top_tiers_by_profit": ["customer_segment"],
}


def wide_economics(w: Warehouse) -> DataFrame:
    """Loan economics with every column the reports group by, computed once and checkpointed."""
    return stored_economics(w.loans(), w.payments())


def stored_economics(loans: DataFrame, payments: DataFrame) -> DataFrame:
    shared_dir(loans.sparkSession)
    return econ_ops.loan_economics_wide(loans, payments, keep=["sk_product", "sk_customer", *VARS7]).checkpoint(eager=True)


def portfolio_reports(econ: DataFrame, assignments: DataFrame, products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The four portfolio reports, by name; each is unique on its ``REPORT_KEYS``."""
    return {
        "segment_profile": reports.segment_profile(reports.labelled_economics(assignments, econ)),
        "top_products_by_default": reports.top_products_by_default(econ, products),
        "top_risk_segments_by_roi": reports.top_risk_segments_by_roi(econ, customers),
        "top_tiers_by_profit": reports.top_tiers_by_profit(econ),
    }


def refresh_reports(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Recompute the four portfolio reports and the KPI row from one reading and publish them together.

    Each report is checked to be unique on its key before the commit; the
    returned KPI row is read from the published version.
    """
    w = Warehouse(spark, root)
    out = out_root or output_root(spark)
    econ = wide_economics(w)
    tables = portfolio_reports(econ, primary_assignment(w.assignments()), w.products(), w.customers())
    tables["portfolio_kpis"] = reports.portfolio_kpis(econ)
    publish(spark, out, "reports", tables, keys=REPORT_KEYS)
    return read_published(spark, out, "reports", "portfolio_kpis")


REFRESH_REPORTS_SQL = PORTFOLIO_KPIS_SQL


def num(c: Column, scale: int = 4) -> Column:
    """A document number: rounded, with NULL, NaN and infinity written as 0.0."""
    return F.coalesce(F.round(clean_double(c), scale), F.lit(0.0))


def _one(df: DataFrame, value: Column) -> Column:
    """A single value computed over ``df`` as a scalar subquery."""
    return df.agg(value.alias("v")).scalar()


def _ordered(items: Column, keys: list[str]) -> Column:
    """Sort an array of structs by the named leading fields and keep each element's ``s`` field."""
    def cmp(a, b):
        out = None
        for k in keys:
            lt, gt = a[k] < b[k], a[k] > b[k]
            out = F.when(lt, F.lit(-1)).when(gt, F.lit(1)) if out is None else out.when(lt, F.lit(-1)).when(gt, F.lit(1))
        return out.otherwise(F.lit(0))
    return F.transform(F.array_sort(items, cmp), lambda x: x["s"])


def _maybe(w: Warehouse, name: str) -> DataFrame | None:
    try:
        df = w.table(name)
        df.schema
        return df
    except AnalysisException:
        return None


def position_counts(points: DataFrame, bins: int = 50) -> DataFrame:
    """Points per cluster and cell of a ``bins`` x ``bins`` grid over all positions, at the cell's centre.

    Points without a position are left out.
    """
    placed = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    span = _one(placed, F.struct(*[f(c).alias(f"{f.__name__}_{c}") for c in "xy" for f in (F.min, F.max)]))
    cells = placed.withColumn("_s", span)
    for c in "xy":
        lo, width = F.col(f"_s.min_{c}"), (F.col(f"_s.max_{c}") - F.col(f"_s.min_{c}")) / bins
        cell = F.least(F.floor(F.coalesce(F.try_divide(F.col(c) - lo, width), F.lit(0.0))), F.lit(bins - 1))
        cells = cells.withColumn(c, lo + (cell + 0.5) * width)
    return cells.groupBy("cluster_label", "x", "y").agg(F.min("name").alias("name"), F.count("*").alias("n"))


def report_document(spark: SparkSession, root: str,
                    generated: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The dashboard document as one row of nested columns, plus the full scatter table.

    Every section is a small aggregate (per cluster, variable or category)
    gathered into arrays and maps.  The scatter section counts all points on a
    grid; the points themselves go to the separate scatter table.
    """
    w = Warehouse(spark, root)
    loans, assigns = w.loans(), w.assignments()
    products, branches = _maybe(w, "dim_product"), _maybe(w, "dim_branch")
    customers, comparison = _maybe(w, "dim_customer"), _maybe(w, "algo_comparison")
    econ = wide_economics(w)
    prim = stored(primary_assignment(assigns, loans))
    profile = reports.segment_profile(reports.labelled_economics(prim, econ)).cache()
    kpis = reports.portfolio_kpis(econ)
    label = F.col("cluster_label")
    seg_rows = prim.agg(F.count_distinct(F.when(label != -1, label)).alias("k"),
                        F.count_if(label == -1).alias("noise"), F.count("*").alias("rows"))
    sil = F.lit(0.0)
    if comparison is not None:
        sil = F.coalesce(ev.segmentation_kpis(prim, comparison).select("silhouette_umap_hdbscan").scalar(),
                         F.lit(0.0))
    kpi = F.struct(
        _one(kpis, F.first("total_loans")).alias("total_loans"),
        num(_one(kpis, F.first("total_default_rate"))).alias("total_default_rate"),
        num(_one(kpis, F.first("avg_roi"))).alias("avg_roi"),
        num(_one(kpis, F.first("total_profit"))).alias("total_profit"),
        num(_one(kpis, F.first("total_disbursed"))).alias("total_disbursed"),
        num(_one(kpis, F.first("avg_credit_score"))).alias("avg_credit_score"),
        _one(seg_rows, F.first("k")).alias("n_clusters"),
        num(_one(seg_rows, F.first(F.try_divide(F.lit(100.0) * F.col("noise"), F.col("rows"))))).alias("noise_rate"),
        num(sil).alias("silhouette_umap_hdbscan"))
    noise_last = [(F.col("cluster_label") == -1), F.col("cluster_label")]

    clusters = profile.select(
        *[c.alias(f"_o{i}") for i, c in enumerate(noise_last)],
        F.struct(F.col("cluster_label").alias("cluster"), F.coalesce("cluster_name", F.lit("Unknown")).alias("name"),
                 F.col("cluster_size").alias("size"), num(F.col("share_pct")).alias("share"),
                 num(F.col("default_rate")).alias("default_rate"), num(F.col("avg_roi")).alias("avg_roi"),
                 F.map_from_arrays(F.array(*[F.lit(v) for v in VARS7]),
                                   F.array(*[num(F.col(f"avg_{v}")) for v in VARS7])).alias("profile")).alias("s"))
    clusters_arr = _one(clusters, _ordered(F.collect_list(F.struct("_o0", "_o1", "s")), ["_o0", "_o1"]))

    norm = prof.normalized_profile(profile, VARS7)
    per_var = norm.groupBy("variable").agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("cluster_label").cast("string"), num(F.col("value"))))).alias("m"))
    profile_norm = _one(per_var, F.map_from_entries(F.collect_list(F.struct("variable", "m"))))

    labelled = prim.select("sk_loan_fact", "cluster_label", "cluster_name").join(
        loans.select("sk_loan_fact", *VARS7), "sk_loan_fact")
    names = profile.select("cluster_label", F.coalesce("cluster_name", F.lit("Unknown")).alias("name"))
    box = prof.box_stats(labelled, VARS7).join(names, "cluster_label")
    box_var = box.groupBy("variable").agg(_ordered(F.collect_list(F.struct(
        (F.col("cluster_label") == -1).alias("_o0"), F.col("cluster_label").alias("_o1"),
        F.struct(F.col("cluster_label").alias("cluster"), "name", num(F.col("whisker_low")).alias("min"),
                 num(F.col("q1")).alias("q1"), num(F.col("median")).alias("median"), num(F.col("q3")).alias("q3"),
                 num(F.col("whisker_high")).alias("max"), num(F.col("mean")).alias("mean"),
                 F.col("n")).alias("s"))), ["_o0", "_o1"]).alias("rows"))
    boxplot = _one(box_var, F.map_from_entries(F.collect_list(F.struct("variable", "rows"))))

    samples = prof.segment_samples(labelled, VARS7).groupBy("variable", "cluster_label").agg(
        F.array_sort(F.collect_list(num(F.col("value")))).alias("values")).join(names, "cluster_label")
    vio_var = samples.groupBy("variable").agg(_ordered(F.collect_list(F.struct(
        (F.col("cluster_label") == -1).alias("_o0"), F.col("cluster_label").alias("_o1"),
        F.struct(F.col("cluster_label").alias("cluster"), "name", "values").alias("s"))),
        ["_o0", "_o1"]).alias("rows"))
    violin = _one(vio_var, F.map_from_entries(F.collect_list(F.struct("variable", "rows"))))

    comp_input = prim.select("sk_loan_fact", "cluster_label").join(
        loans.select("sk_loan_fact", "app_status", "sk_branch", "sk_product"), "sk_loan_fact")
    comp_input = comp_input.join(branches.select("sk_branch", "branch_name"), "sk_branch", "left") \
        if branches is not None else comp_input.withColumn("branch_name", F.lit(None).cast("string"))
    comp_input = comp_input.join(products.select("sk_product", "product_type"), "sk_product", "left") \
        if products is not None else comp_input.withColumn("product_type", F.lit(None).cast("string"))
    counts = prof.segment_composition(comp_input, COMPOSITION_DIMS)
    per_cluster = counts.groupBy("dimension", "cluster_label").agg(
        F.array_sort(F.collect_list(F.struct("category", "n"))).alias("cn")).join(names, "cluster_label")
    per_dim = per_cluster.groupBy("dimension").agg(
        F.first(F.transform("cn", lambda x: x["category"])).alias("categories"),
        _ordered(F.collect_list(F.struct(
            (F.col("cluster_label") == -1).alias("_o0"), F.col("cluster_label").alias("_o1"),
            F.struct(F.col("cluster_label").alias("cluster"), "name",
                     F.transform("cn", lambda x: x["n"]).alias("counts")).alias("s"))),
            ["_o0", "_o1"]).alias("rows"))
    composition = _one(per_dim, F.map_from_entries(F.collect_list(F.struct(
        "dimension", F.struct("categories", "rows")))))

    points = prof.embedding_points(prim)
    scatter = _one(position_counts(points), F.array_sort(F.collect_list(F.struct(
        F.col("cluster_label").alias("cluster"), num(F.col("x")).alias("x"), num(F.col("y")).alias("y"), "name", "n"))))

    empty_top = F.array().cast("array<struct<product:string>>")
    top5 = empty_top
    if products is not None:
        tp = reports.top_products_by_default(econ, products)
        top5 = _one(tp, _ordered(F.collect_list(F.struct("rank_no", F.struct(
            F.col("product_name").alias("product"), F.col("total_loans").alias("loans"),
            F.col("total_defaults").alias("defaults"), num(F.col("default_rate")).alias("default_rate"),
            num(F.col("total_disbursed")).alias("disbursed")).alias("s"))), ["rank_no"]))
    top3_risk = F.array().cast("array<struct<risk_segment:int>>")
    if customers is not None:
        tr = reports.top_risk_segments_by_roi(econ, customers)
        top3_risk = _one(tr, _ordered(F.collect_list(F.struct("rank_no", F.struct(
            F.col("risk_segment").cast("int").alias("risk_segment"), F.col("segment_label").alias("label"),
            num(F.col("avg_roi")).alias("roi"), num(F.col("default_rate")).alias("default_rate"),
            num(F.col("avg_expected_loss")).alias("expected_loss"),
            num(F.col("total_profit")).alias("profit")).alias("s"))), ["rank_no"]))
    tt = reports.top_tiers_by_profit(econ)
    top3_customer = _one(tt, _ordered(F.collect_list(F.struct("rank_no", F.struct(
        F.col("customer_segment").alias("segment"), F.col("total_loans").alias("loans"),
        num(F.col("total_profit")).alias("profit"), num(F.col("avg_roi")).alias("roi"),
        num(F.col("total_disbursed")).alias("disbursed")).alias("s"))), ["rank_no"]))

    algo = F.array().cast("array<struct<algorithm:string>>")
    if comparison is not None:
        latest = ev.latest_run(comparison, True).select("run_id")
        ranked = ev.rank_algorithms(comparison).join(latest, "run_id").join(
            comparison.dropDuplicates(["run_id", "algorithm"]), ["run_id", "algorithm"])
        metrics = ["business_separation", "cluster_stability", "silhouette_score", "davies_bouldin",
                   "calinski_harabasz", "noise_rate"]
        algo = _one(ranked, _ordered(F.collect_list(F.struct(
            F.coalesce(F.col("composite_rank"), F.lit(2 ** 31 - 1)).alias("_o"), F.col("algorithm").alias("_a"),
            F.struct("algorithm", *[num(F.col(m)).alias(m) for m in metrics],
                     F.round(clean_double(F.col("bic")), 4).alias("bic"),
                     F.round(clean_double(F.col("aic")), 4).alias("aic"),
                     F.col("composite_rank")).alias("s"))), ["_o", "_a"]))

    stamp = generated or _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    meta = F.struct(F.lit("spark").alias("source"), F.lit(root).alias("db"), F.lit(True).alias("live"),
                    F.lit(stamp).alias("generated"),
                    F.lit("scatter counts points on a grid; all points are in the scatter table").alias("note"))
    doc = spark.range(1).select(
        meta.alias("meta"), kpi.alias("kpi"), F.array(*[F.lit(v) for v in VARS7]).alias("vars"),
        clusters_arr.alias("clusters"), profile_norm.alias("profile_norm"), boxplot.alias("boxplot"),
        violin.alias("violin"), composition.alias("composition"), scatter.alias("scatter"),
        top5.alias("top5_products"), top3_risk.alias("top3_risk"), top3_customer.alias("top3_customer"),
        algo.alias("algo_comparison"))
    return doc, points


def export_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build the dashboard document, write it as JSON with its scatter table, and return it."""
    doc, points = report_document(spark, root)
    out = out_root or output_root(spark)
    publish(spark, out, "dashboard", {"scatter": points, "report": doc.coalesce(1)}, fmt={"report": "json"},
            options={"ignoreNullFields": "false"})
    return read_published(spark, out, "dashboard", "report", fmt="json", schema=doc.schema)


