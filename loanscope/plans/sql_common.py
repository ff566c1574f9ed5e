"""SQL building blocks shared by the reference statements of the queries.

They are written for DuckDB over views named like the warehouse tables.
"""

# Current payments, per-loan default flags and loan economics with the
# decimal numerators the Spark operators use.
ECON_CTE = """
cur_pay AS (
  SELECT * FROM fact_loan_payment
  QUALIFY row_number() OVER (PARTITION BY sk_payment_fact ORDER BY extract_ts DESC) = 1),
flags AS (
  SELECT sk_loan_fact,
         bool_or(coalesce(sk_payment_status = 1, false) OR coalesce(days_late, 0) > 90) AS has_default
  FROM cur_pay GROUP BY sk_loan_fact),
econ AS (
  SELECT l.*, coalesce(f.has_default, false) AS is_default,
         CAST(disbursed_amount AS DECIMAL(20,2)) * final_rate * tenor_months AS gross_num,
         pd_score * 0.45 * CAST(disbursed_amount AS DECIMAL(20,2)) AS loss_dec,
         CAST(disbursed_amount AS DECIMAL(20,2)) * (final_rate * tenor_months - 540 * pd_score) AS profit_num,
         CASE WHEN disbursed_amount > 0 THEN final_rate * tenor_months - 540 * pd_score END AS roi_num,
         CASE WHEN credit_score IS NULL THEN 'Elite'
              WHEN credit_score < 500 THEN 'Sub-Prime' WHEN credit_score < 600 THEN 'Near-Prime'
              WHEN credit_score < 700 THEN 'Prime' WHEN credit_score < 750 THEN 'Super-Prime'
              ELSE 'Elite' END AS customer_segment
  FROM fact_loan_lending l LEFT JOIN flags f USING (sk_loan_fact))"""

# Current primary assignment of loans that exist.
PRIMARY_CTE = """
prim AS (
  SELECT * EXCLUDE (algorithm) FROM cluster_assignment WHERE algorithm = 'UMAP + HDBSCAN'
  QUALIFY row_number() OVER (PARTITION BY sk_loan_fact ORDER BY created_at DESC) = 1),
prim_loans AS (
  SELECT * FROM prim WHERE sk_loan_fact IN (SELECT sk_loan_fact FROM fact_loan_lending))"""

# Group totals in the same shape as the Spark reports.
TOTALS_SELECT = """
  count(*) AS n_loans,
  count(*) FILTER (WHERE is_default) AS n_defaults,
  sum(roi_num) AS sum_roi, count(roi_num) AS n_roi,
  sum(loss_dec) AS sum_loss, count(loss_dec) AS n_loss,
  sum(profit_num) AS sum_profit, sum(disbursed_amount) AS sum_disbursed"""

RATE = "round(100.0 * {p} / nullif({w}, 0), 2)"
AVG_ROI = "round(CAST(sum_roi AS DOUBLE) / nullif(12 * n_roi, 0), 2)"
PROFIT = "round(CAST(sum_profit AS DOUBLE) / 1200, 2)"
AVG_LOSS = "round(CAST(sum_loss AS DOUBLE) / nullif(n_loss, 0), 2)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
