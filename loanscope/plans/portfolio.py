"""Loan economics and portfolio report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from loanscope.functions.labels import VARS7
from loanscope.operators import economics as econ_ops
from loanscope.operators import reports
from loanscope.operators.current import primary_assignment
from loanscope.plans.sql_common import (AVG_LOSS, AVG_ROI, ECON_CTE, PRIMARY_CTE, PROFIT, RATE,
                                        TOTALS_SELECT, with_ctes)
from loanscope.sources.tables import Warehouse


def economics(w: Warehouse, keep: list[str] | None = None) -> DataFrame:
    return econ_ops.loan_economics_wide(w.loans(), w.payments(), keep=keep)


def default_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each loan flagged in default when a current payment is overdue or over 90 days late."""
    w = Warehouse(spark, root)
    return econ_ops.default_flags(w.loans(), w.payments())


DEFAULT_FLAGS_SQL = with_ctes(ECON_CTE) + "SELECT sk_loan_fact, is_default FROM econ"


def loan_economics(spark: SparkSession, root: str) -> DataFrame:
    """Per loan: default flag, flat interest, expected loss, profit, ROI and credit tier."""
    w = Warehouse(spark, root)
    return econ_ops.loan_economics(w.loans(), w.payments())


LOAN_ECONOMICS_SQL = with_ctes(ECON_CTE) + """
SELECT sk_loan_fact, is_default,
       CAST(gross_num AS DOUBLE) / 1200 AS gross_interest,
       CAST(loss_dec AS DOUBLE) AS expected_loss,
       CAST(profit_num AS DOUBLE) / 1200 AS net_profit,
       CAST(roi_num AS DOUBLE) / 1200 AS roi,
       customer_segment
FROM econ"""


def credit_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Each loan's credit tier from its own score."""
    return econ_ops.credit_tiers(Warehouse(spark, root).loans())


CREDIT_TIERS_SQL = with_ctes(ECON_CTE) + "SELECT sk_loan_fact, customer_segment FROM econ"


def top_products_by_default(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the highest default rate among those with three or more loans."""
    w = Warehouse(spark, root)
    return reports.top_products_by_default(economics(w, ["sk_product"]), w.products())


TOP_PRODUCTS_BY_DEFAULT_SQL = with_ctes(ECON_CTE) + f"""
, per AS (
  SELECT sk_product, any_value(product_name) AS product_name, any_value(product_type) AS product_type,
         {TOTALS_SELECT}
  FROM econ JOIN dim_product USING (sk_product) GROUP BY sk_product HAVING count(*) >= 3),
scored AS (
  SELECT sk_product, product_name, product_type, n_loans AS total_loans,
         n_defaults AS total_defaults, {RATE.format(p="n_defaults", w="n_loans")} AS default_rate,
         CAST(sum_disbursed AS DECIMAL(25,2)) AS total_disbursed,
         round(CAST(sum_loss AS DOUBLE), 2) AS total_expected_loss
  FROM per)
SELECT CAST(row_number() OVER (ORDER BY default_rate DESC NULLS FIRST, total_loans DESC, sk_product) AS INTEGER)
         AS rank_no, *
FROM scored ORDER BY rank_no LIMIT 5"""


def flagship_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Which five products default most, from the raw extracts in one job.

    Current payments, default flags, economics, the product join, the
    three-loan minimum and the ranking form one plan; Spark reads only the
    columns the ranking needs.
    """
    return top_products_by_default(spark, root)


FLAGSHIP_TOP_PRODUCTS_SQL = TOP_PRODUCTS_BY_DEFAULT_SQL


def top_risk_segments_by_roi(spark: SparkSession, root: str) -> DataFrame:
    """The three stored customer risk segments with the highest mean ROI."""
    w = Warehouse(spark, root)
    return reports.top_risk_segments_by_roi(economics(w, ["sk_customer"]), w.customers())


RISK_SEGMENT_REPORT_SQL = f"""
, seg AS (
  SELECT c.risk_segment, {TOTALS_SELECT}
  FROM econ e JOIN {{customers}} c USING (sk_customer)
  WHERE c.risk_segment IS NOT NULL GROUP BY c.risk_segment),
scored AS (
  SELECT CAST(risk_segment AS SMALLINT) AS risk_segment,
         'Risk Segment ' || CAST(risk_segment AS VARCHAR) AS segment_label,
         n_loans AS total_loans, {AVG_ROI} AS avg_roi,
         {RATE.format(p="n_defaults", w="n_loans")} AS default_rate,
         {AVG_LOSS} AS avg_expected_loss, {PROFIT} AS total_profit
  FROM seg)
SELECT CAST(row_number() OVER (ORDER BY avg_roi DESC NULLS FIRST, risk_segment) AS INTEGER) AS rank_no, *
FROM scored ORDER BY rank_no LIMIT 3"""

TOP_RISK_SEGMENTS_BY_ROI_SQL = with_ctes(ECON_CTE) + RISK_SEGMENT_REPORT_SQL.format(customers="dim_customer")


def top_tiers_by_profit(spark: SparkSession, root: str) -> DataFrame:
    """The three credit tiers with the largest total net profit."""
    return reports.top_tiers_by_profit(economics(Warehouse(spark, root)))


TOP_TIERS_BY_PROFIT_SQL = with_ctes(ECON_CTE) + f"""
, per AS (SELECT customer_segment, {TOTALS_SELECT} FROM econ GROUP BY customer_segment),
scored AS (
  SELECT customer_segment, n_loans AS total_loans, {PROFIT} AS total_profit, {AVG_ROI} AS avg_roi,
         CAST(sum_disbursed AS DECIMAL(25,2)) AS total_disbursed,
         {RATE.format(p="n_defaults", w="n_loans")} AS default_rate
  FROM per)
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC NULLS FIRST, customer_segment) AS INTEGER) AS rank_no, *
FROM scored ORDER BY rank_no LIMIT 3"""


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The one-row portfolio summary."""
    return reports.portfolio_kpis(economics(Warehouse(spark, root)))


PORTFOLIO_KPIS_SQL = with_ctes(ECON_CTE) + f"""
, t AS (SELECT {TOTALS_SELECT}, sum(credit_score) AS sum_score, count(credit_score) AS n_score FROM econ)
SELECT n_loans AS total_loans, {RATE.format(p="n_defaults", w="n_loans")} AS total_default_rate,
       {AVG_ROI} AS avg_roi, {PROFIT} AS total_profit,
       CAST(sum_disbursed AS DECIMAL(25,2)) AS total_disbursed,
       round(CAST(sum_score AS DOUBLE) / nullif(n_score, 0), 0) AS avg_credit_score
FROM t"""


def product_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top-default products re-ranked by disbursed amount, with a display intensity."""
    return reports.product_leaderboard(top_products_by_default(spark, root))


PRODUCT_LEADERBOARD_SQL = f"""
WITH top AS ({TOP_PRODUCTS_BY_DEFAULT_SQL}),
mm AS (SELECT min(CAST(total_disbursed AS DOUBLE)) AS lo, max(CAST(total_disbursed AS DOUBLE)) AS hi FROM top)
SELECT CAST(row_number() OVER (ORDER BY total_disbursed DESC NULLS LAST, sk_product) AS INTEGER) AS position,
       sk_product, total_disbursed,
       CASE WHEN total_disbursed IS NULL THEN NULL WHEN hi = lo THEN 0.5
            ELSE (CAST(total_disbursed AS DOUBLE) - lo) / (hi - lo) END AS intensity
FROM top, mm"""


def tier_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top credit tiers ranked by profit, with a linearly falling display intensity."""
    return reports.tier_leaderboard(top_tiers_by_profit(spark, root))


TIER_LEADERBOARD_SQL = f"""
WITH top AS ({TOP_TIERS_BY_PROFIT_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY total_profit DESC NULLS FIRST, customer_segment) - 1 AS i,
             count(*) OVER () AS n FROM top)
SELECT CAST(i + 1 AS INTEGER) AS position, customer_segment, total_profit,
       CASE WHEN n = 1 THEN 1.0 ELSE 1 - CAST(i AS DOUBLE) / (n - 1) END AS intensity
FROM o"""


def enriched_loans(spark: SparkSession, root: str) -> DataFrame:
    """The wide per-loan dashboard view of the current primary segmentation."""
    w = Warehouse(spark, root)
    loans = w.loans()
    assign = primary_assignment(w.assignments(), loans)
    return reports.enriched_loans(assign, economics(w), loans, w.products(), w.branches())


ENRICHED_LOANS_SQL = with_ctes(ECON_CTE, PRIMARY_CTE) + """
SELECT a.sk_loan_fact, a.cluster_label, coalesce(a.cluster_name, 'Unknown') AS cluster_name,
       a.umap_x, a.umap_y,
       CAST(e.credit_score AS DOUBLE) AS credit_score, CAST(e.dti_ratio AS DOUBLE) AS dti_ratio,
       CAST(e.pd_score AS DOUBLE) AS pd_score, CAST(e.approved_amount AS DOUBLE) AS approved_amount,
       CAST(e.final_rate AS DOUBLE) AS final_rate, CAST(e.appraised_value AS DOUBLE) AS appraised_value,
       CAST(e.tenor_months AS DOUBLE) AS tenor_months,
       coalesce(e.app_status, 'Unknown') AS app_status,
       coalesce(b.branch_name, 'Unknown') AS branch,
       coalesce(p.product_type, 'Unknown') AS product_type,
       coalesce(CAST(e.roi_num AS DOUBLE) / 1200, 0.0) AS roi,
       coalesce(CAST(e.profit_num AS DOUBLE) / 1200, 0.0) AS net_profit,
       coalesce(CAST(e.loss_dec AS DOUBLE), 0.0) AS expected_loss,
       e.is_default
FROM prim a JOIN econ e USING (sk_loan_fact)
LEFT JOIN dim_branch b ON b.sk_branch = e.sk_branch
LEFT JOIN dim_product p ON p.sk_product = e.sk_product"""


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each cluster of the current primary segmentation."""
    w = Warehouse(spark, root)
    assign = primary_assignment(w.assignments())
    econ = economics(w, VARS7)
    return reports.segment_profile(reports.labelled_economics(assign, econ))


def profile_select_sql(source: str) -> str:
    """Per-label profile over ``source`` rows joined to ``econ``."""
    means = ",\n  ".join(
        f"round(CAST(sum(e.{v}) AS DOUBLE) / nullif(count(e.{v}), 0), {4 if v == 'pd_score' else 2})"
        f" AS avg_{v}" for v in VARS7)
    return f"""
SELECT a.cluster_label, max(a.cluster_name) AS cluster_name, count(*) AS cluster_size,
  round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_pct,
  round(100.0 * count(*) FILTER (WHERE e.is_default) / count(*), 2) AS default_rate,
  round(CAST(sum(e.roi_num) AS DOUBLE) / nullif(12 * count(e.roi_num), 0), 2) AS avg_roi,
  {means},
  bool_or(a.is_noise) AS is_noise
FROM {source} a JOIN econ e USING (sk_loan_fact)
GROUP BY a.cluster_label"""


SEGMENT_PROFILE_SQL = with_ctes(ECON_CTE, PRIMARY_CTE) + profile_select_sql("prim")


