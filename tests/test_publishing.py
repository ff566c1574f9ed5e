import json
import os

from loanscope.functions.labels import VARS7
from loanscope.plans import publishing as P
from loanscope.sources.publish import latest_version, read_published
from tests.oracle import assert_matches_sql, run_sql


def test_refresh_reports(spark, odd, scratch_dir):
    kpi = P.refresh_reports(spark, odd, out_root=scratch_dir)
    assert_matches_sql(kpi, odd, P.REFRESH_REPORTS_SQL)
    from loanscope.plans import portfolio
    stored = read_published(spark, scratch_dir, "reports", "top_products_by_default")
    assert_matches_sql(stored, odd, portfolio.TOP_PRODUCTS_BY_DEFAULT_SQL)
    v1 = latest_version(spark, scratch_dir, "reports")
    P.refresh_reports(spark, odd, out_root=scratch_dir)
    assert latest_version(spark, scratch_dir, "reports") > v1


def test_export_report_document(spark, odd, scratch_dir):
    doc = P.export_report(spark, odd, out_root=scratch_dir).first().asDict(recursive=True)
    assert set(doc) == {"meta", "kpi", "vars", "clusters", "profile_norm", "boxplot", "violin", "composition",
                        "scatter", "top5_products", "top3_risk", "top3_customer", "algo_comparison"}
    assert doc["vars"] == VARS7
    points = read_published(spark, scratch_dir, "dashboard", "scatter").where("x IS NOT NULL AND y IS NOT NULL").count()
    assert sum(cell["n"] for cell in doc["scatter"]) == points
    kpis = run_sql(odd, P.REFRESH_REPORTS_SQL).iloc[0]
    assert doc["kpi"]["total_loans"] == kpis["total_loans"]
    labels = [c["cluster"] for c in doc["clusters"]]
    assert labels[-1] == -1 and labels[:-1] == sorted(labels[:-1])
    assert set(doc["boxplot"]) == set(VARS7)
    assert all(len(r["values"]) <= 80 for rows in doc["violin"].values() for r in rows)
    comp = doc["composition"]["app_status"]
    assert all(len(r["counts"]) == len(comp["categories"]) for r in comp["rows"])
    assert len(doc["top5_products"]) == 5 and len(doc["top3_customer"]) == 3
    ranks = [a["composite_rank"] for a in doc["algo_comparison"]]
    assert ranks == sorted(ranks)
    # The written file is plain JSON with nulls kept.
    version = latest_version(spark, scratch_dir, "dashboard")
    folder = os.path.join(scratch_dir, "dashboard", f"v={version}", "report")
    part = [f for f in os.listdir(folder) if f.endswith(".json")][0]
    text = json.loads(open(os.path.join(folder, part)).readline())
    assert "bic" in text["algo_comparison"][0]
