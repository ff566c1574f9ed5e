import datetime

import pytest
from pyspark.sql import functions as F

from loanscope.operators import history
from loanscope.plans import history as H
from loanscope.plans.portfolio import portfolio_kpis
from loanscope.sources.tables import Warehouse
from tests.oracle import assert_matches_sql

CASES = [(H.default_vintages, H.DEFAULT_VINTAGES_SQL), (H.pd_backtest, H.PD_BACKTEST_SQL), (H.roll_rates, H.ROLL_RATES_SQL),
         (H.kpi_history, H.KPI_HISTORY_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, root), root, sql)


def test_repeated_payments_change_nothing(spark, odd):
    w = Warehouse(spark, odd)
    twice = w.payments().unionByName(w.payments())
    for query in (history.default_vintages, history.pd_backtest, history.kpi_history):
        assert sorted(query(w.loans(), twice).collect()) == sorted(query(w.loans(), w.payments()).collect())


def test_months_follow_each_other(spark, odd):
    moves = H.roll_rates(spark, odd).toPandas()
    arrived = moves.groupby(["month", "to_bucket"]).loans.sum().to_dict()
    left = moves[moves.from_bucket != "new"].groupby(["month", "from_bucket"]).loans.sum().to_dict()
    months = sorted(moves.month.unique())
    for this, following in zip(months, months[1:]):
        assert {b: n for (m, b), n in arrived.items() if m == this} == {b: n for (m, b), n in left.items() if m == following}


def test_a_late_loan_rolls_on(spark):
    # One made-up loan with a payment due on 10 January that is paid on 5 April, and a last one due in May.
    rows = [(1, 7, 2, 10, 96), (2, 7, 2, 140, None)]
    payments = spark.createDataFrame(rows, "sk_payment_fact long, sk_loan_fact long, sk_payment_status long, sk_date_due long, sk_date_paid long")
    got = history.roll_rates(payments.withColumn("extract_ts", F.lit(datetime.datetime(2024, 6, 1)))).orderBy("month").collect()
    assert [r.to_bucket for r in got] == ["1-30", "31-60", "61-90", "current", "current"]
    assert [r.from_bucket for r in got] == ["new", "1-30", "31-60", "61-90", "current"]


def test_a_restated_payment_ends_a_default_in_its_month(spark):
    # Made-up loans 1 and 2; loan 2 and its late payment are known from March and January on.
    when = {m: datetime.datetime(2024, m, 5) for m in range(1, 7)}
    loans = spark.createDataFrame([(1, when[1]), (2, when[3])], "sk_loan_fact long, extract_ts timestamp_ntz").selectExpr(
        "*", "100.00BD disbursed_amount", "10.00BD final_rate", "12 tenor_months", "0.1000BD pd_score", "600 credit_score")
    rows = [(1, 1, 1, when[2]), (1, 1, 2, when[5]), (2, 2, 1, when[1]), (3, 9, 1, when[6])]
    payments = spark.createDataFrame(rows, "sk_payment_fact long, sk_loan_fact long, sk_payment_status long, extract_ts timestamp_ntz")
    got = history.kpi_history(loans, payments.selectExpr("*", "0 days_late")).orderBy("month").collect()
    assert [(r.month.month, r.total_loans, r.total_default_rate) for r in got] == [
        (1, 1, 0.0), (2, 1, 100.0), (3, 2, 100.0), (4, 2, 100.0), (5, 2, 50.0), (6, 2, 50.0)]
    assert history.kpi_history(loans.limit(0), payments.selectExpr("*", "0 days_late")).isEmpty()


def test_the_last_month_equals_the_current_summary(spark, odd):
    *_, last = H.kpi_history(spark, odd).orderBy("month").collect()
    assert tuple(last)[1:] == tuple(portfolio_kpis(spark, odd).first())
