import pytest

from loanscope.plans import portfolio as P
from tests.oracle import assert_matches_sql

CASES = [
    (P.default_flags, P.DEFAULT_FLAGS_SQL),
    (P.loan_economics, P.LOAN_ECONOMICS_SQL),
    (P.credit_tiers, P.CREDIT_TIERS_SQL),
    (P.top_products_by_default, P.TOP_PRODUCTS_BY_DEFAULT_SQL),
    (P.top_risk_segments_by_roi, P.TOP_RISK_SEGMENTS_BY_ROI_SQL),
    (P.top_tiers_by_profit, P.TOP_TIERS_BY_PROFIT_SQL),
    (P.portfolio_kpis, P.PORTFOLIO_KPIS_SQL),
    (P.product_leaderboard, P.PRODUCT_LEADERBOARD_SQL),
    (P.tier_leaderboard, P.TIER_LEADERBOARD_SQL),
    (P.enriched_loans, P.ENRICHED_LOANS_SQL),
    (P.segment_profile, P.SEGMENT_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, root), root, sql)
