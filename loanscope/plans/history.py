"""Queries on how loans developed: vintages, score backtest and roll rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import history
from loanscope.plans.sql_common import AVG_ROI, ECON_CTE, PROFIT, RATE, TOTALS_SELECT, with_ctes
from loanscope.sources.tables import Warehouse


def default_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Loans of each disbursement month that have defaulted by each month since."""
    w = Warehouse(spark, root)
    return history.default_vintages(w.loans(), w.payments())


DEFAULT_VINTAGES_SQL = with_ctes(ECON_CTE) + """,
first_default AS (
  SELECT sk_loan_fact, date_trunc('month', DATE '2024-01-01' + CAST(min(sk_date_due) - 1 AS INTEGER)) AS bad_month
  FROM cur_pay WHERE sk_date_due IS NOT NULL AND (sk_payment_status = 1 OR days_late > 90) GROUP BY sk_loan_fact),
cohort AS (
  SELECT sk_loan_fact, date_trunc('month', DATE '2024-01-01' + CAST(sk_date_disbursement - 1 AS INTEGER)) AS cohort_month
  FROM fact_loan_lending WHERE sk_date_disbursement IS NOT NULL),
aged AS (
  SELECT c.*, greatest(0, datediff('month', cohort_month, bad_month)) AS age, bad_month IS NOT NULL AS bad
  FROM cohort c LEFT JOIN first_default USING (sk_loan_fact)),
steps AS (
  SELECT cohort_month, 0 AS age FROM cohort UNION SELECT cohort_month, age FROM aged WHERE bad)
SELECT CAST(s.cohort_month AS DATE) AS cohort_month, CAST(s.age AS INTEGER) AS months_on_book, count(*) AS loans,
       count(*) FILTER (WHERE bad AND a.age = s.age) AS new_defaults,
       count(*) FILTER (WHERE bad AND a.age <= s.age) AS total_defaults,
       round(100.0 * count(*) FILTER (WHERE bad AND a.age <= s.age) / count(*), 2) AS default_rate
FROM steps s JOIN aged a USING (cohort_month) GROUP BY s.cohort_month, s.age"""


def pd_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed default rates by decile of the PD score."""
    w = Warehouse(spark, root)
    return history.pd_backtest(w.loans(), w.payments())


PD_BACKTEST_SQL = with_ctes(ECON_CTE) + """,
scored AS (
  SELECT CAST(ntile(10) OVER (ORDER BY pd_score, sk_loan_fact) AS INTEGER) AS bucket, pd_score, has_default
  FROM fact_loan_lending JOIN flags USING (sk_loan_fact) WHERE pd_score IS NOT NULL),
per AS (
  SELECT bucket, count(*) AS loans, 100 * avg(pd_score) AS predicted_rate, count(*) FILTER (WHERE has_default) AS defaults
  FROM scored GROUP BY bucket)
SELECT bucket, loans, predicted_rate, defaults, 100.0 * defaults / loans AS observed_rate,
       100.0 * sum(defaults) OVER (ORDER BY bucket DESC) / nullif(sum(defaults) OVER (), 0) AS captured_pct
FROM per"""


def roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Moves of loans between arrears buckets from one month-end to the next."""
    return history.roll_rates(Warehouse(spark, root).payments())


ROLL_RATES_SQL = with_ctes(ECON_CTE) + """,
due AS (
  SELECT sk_loan_fact, DATE '2024-01-01' + CAST(sk_date_due - 1 AS INTEGER) AS due_on,
         CASE WHEN sk_payment_status IN (2, 3) THEN DATE '2024-01-01' + CAST(coalesce(sk_date_paid, sk_date_due) - 1 AS INTEGER) END AS paid_on
  FROM cur_pay WHERE sk_loan_fact IS NOT NULL AND sk_date_due IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(due_on)), date_trunc('month', max(due_on)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM due),
states AS (
  SELECT sk_loan_fact, month,
         last_day(month) - min(due_on) FILTER (WHERE due_on <= last_day(month) AND (paid_on IS NULL OR paid_on > last_day(month))) AS days
  FROM due, months GROUP BY sk_loan_fact, month HAVING min(due_on) <= last_day(month)),
named AS (
  SELECT sk_loan_fact, month, CASE WHEN coalesce(days, 0) = 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
                                   WHEN days <= 90 THEN '61-90' ELSE '90+' END AS to_bucket
  FROM states),
moves AS (
  SELECT month, coalesce(lag(to_bucket) OVER (PARTITION BY sk_loan_fact ORDER BY month), 'new') AS from_bucket, to_bucket FROM named)
SELECT month, from_bucket, to_bucket, count(*) AS loans,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY month, from_bucket) AS share_pct
FROM moves GROUP BY month, from_bucket, to_bucket"""


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """The portfolio summary as it was known at the end of each month."""
    w = Warehouse(spark, root)
    return history.kpi_history(w.loans(), w.payments())


KPI_HISTORY_SQL = with_ctes(ECON_CTE) + f""",
months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(extract_ts) FROM fact_loan_lending)),
    greatest((SELECT max(extract_ts) FROM fact_loan_lending), (SELECT max(extract_ts) FROM fact_loan_payment)), INTERVAL 1 MONTH)) AS month),
known_pay AS (
  SELECT month, p.* FROM months JOIN fact_loan_payment p ON p.extract_ts < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, sk_payment_fact ORDER BY extract_ts DESC) = 1),
known_flags AS (
  SELECT month, sk_loan_fact, bool_or(coalesce(sk_payment_status = 1, false) OR coalesce(days_late, 0) > 90) AS bad
  FROM known_pay GROUP BY month, sk_loan_fact),
known AS (
  SELECT m.month, e.* REPLACE (coalesce(f.bad, false) AS is_default)
  FROM months m JOIN econ e ON e.extract_ts < m.month + INTERVAL 1 MONTH
  LEFT JOIN known_flags f ON f.month = m.month AND f.sk_loan_fact = e.sk_loan_fact),
t AS (SELECT month, {TOTALS_SELECT}, sum(credit_score) AS sum_score, count(credit_score) AS n_score FROM known GROUP BY month)
SELECT CAST(month AS DATE) AS month, n_loans AS total_loans, {RATE.format(p="n_defaults", w="n_loans")} AS total_default_rate,
       {AVG_ROI} AS avg_roi, {PROFIT} AS total_profit, CAST(sum_disbursed AS DECIMAL(25,2)) AS total_disbursed,
       round(CAST(sum_score AS DOUBLE) / nullif(n_score, 0), 0) AS avg_credit_score
FROM t"""
