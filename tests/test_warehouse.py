import json

import pytest
from pyspark.sql import functions as F

from loanscope.operators import warehouse as wh
from loanscope.plans import warehouse as W
from loanscope.sources.publish import KeyViolation, latest_commit, read_published
from tests.oracle import assert_matches_sql, assert_same, run_sql

CASES = [
    (W.status_dimensions, W.STATUS_DIMENSIONS_SQL),
    (W.check_constraints, W.CHECK_CONSTRAINTS_SQL),
    (W.load_audit, W.LOAD_AUDIT_SQL),
    (W.append_with_keys, W.APPEND_WITH_KEYS_SQL),
    (W.read_table_with_fallback, W.READ_TABLE_WITH_FALLBACK_SQL),
]

JOBS = [
    (W.complete_dimensions, W.COMPLETE_DIMENSIONS_SQL),
    (W.load_loan_facts, W.LOAD_LOAN_FACTS_SQL),
    (W.load_payment_facts, W.LOAD_PAYMENT_FACTS_SQL),
    (W.export_assignments_csv, W.EXPORT_ASSIGNMENTS_CSV_SQL),
    (W.upsert_payment_extracts, W.UPSERT_PAYMENT_EXTRACTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, root), root, sql)


@pytest.mark.parametrize("query,sql", JOBS, ids=[c[0].__name__ for c in JOBS])
def test_jobs_match_sql(spark, odd, scratch_dir, query, sql):
    assert_matches_sql(query(spark, odd, out_root=scratch_dir), odd, sql)


def test_rerun_replaces_whole_table(spark, odd, scratch_dir):
    first = W.load_loan_facts(spark, odd, out_root=scratch_dir).count()
    second = W.load_loan_facts(spark, odd, out_root=scratch_dir).count()
    assert first == second == run_sql(odd, "SELECT count(*) AS n FROM fact_loan_lending")["n"][0]


def test_repeated_key_fails_and_keeps_previous(spark, odd, scratch_dir, tmp_path):
    W.load_loan_facts(spark, odd, out_root=scratch_dir)
    before = latest_commit(spark, scratch_dir, "fact_loan_lending")["version"]
    bad = str(tmp_path / "loans_with_repeat.parquet")
    loans = spark.read.parquet(f"{odd}/fact_loan_lending.parquet")
    loans.unionByName(loans.limit(1)).write.parquet(bad)
    with pytest.raises(KeyViolation):
        W.load_loan_facts(spark, odd, out_root=scratch_dir, source=bad)
    assert latest_commit(spark, scratch_dir, "fact_loan_lending")["version"] == before


def test_upsert_resumes_without_reapplying(spark, odd, scratch_dir):
    W.upsert_payment_extracts(spark, odd, out_root=scratch_dir, days_per_commit=40, max_commits=3)
    mid = latest_commit(spark, scratch_dir, W.UPSERTS)["note"]
    assert mid is not None
    final = W.upsert_payment_extracts(spark, odd, out_root=scratch_dir, days_per_commit=97)
    assert_same(final, run_sql(odd, W.LOAD_PAYMENT_FACTS_SQL))


def test_calendar(spark):
    cal = {r.sk_date: r for r in wh.calendar(spark).collect()}
    assert len(cal) == 300
    first, sixth = cal[1], cal[6]
    assert str(first.full_date) == "2024-01-01" and first.day_name == "Monday" and first.week == 1
    assert sixth.day_name == "Saturday" and sixth.is_weekend and not first.is_weekend
    assert cal[300].day == 300 and cal[60].month_name == "February"


def test_completion_is_idempotent(spark):
    dim = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "sk_x long, x_id long, name string")
    fact = spark.createDataFrame([(1,), (3,), (None,), (3,)], "sk_x long")
    once = wh.complete_dimension(dim, "sk_x", "x_id", [fact])
    twice = wh.complete_dimension(once, "sk_x", "x_id", [fact])
    rows = sorted(once.collect())
    assert rows == sorted(twice.collect())
    assert [(r.sk_x, r.x_id, r.name, r.is_inferred) for r in rows] == \
        [(1, 10, "a", False), (2, 20, "b", False), (3, 3, None, True)]


def test_build_dimensions_counts(spark, odd, scratch_dir):
    counts = {r.table_name: r.rows for r in W.build_dimensions(spark, odd, out_root=scratch_dir).collect()}
    assert counts["dim_date"] == 300
    assert counts["dim_payment_status"] == 4
    completed = run_sql(odd, W.COMPLETE_DIMENSIONS_SQL)
    assert counts["dim_customer"] == int((completed["dimension"] == "customer").sum())
    codes = run_sql(odd, W.STATUS_DIMENSIONS_SQL)
    assert counts["dim_application_status"] == int((codes["dimension"] == "application").sum())


def test_upserts_of_two_sources_stay_apart(spark, small, odd):
    for root in (small, odd):
        assert_matches_sql(W.upsert_payment_extracts(spark, root), root, W.UPSERT_PAYMENT_EXTRACTS_SQL)


def test_upsert_applies_rows_that_arrive_late(spark, odd, scratch_dir):
    payments = spark.read.parquet(f"{odd}/fact_loan_payment.parquet")
    early, late = f"{scratch_dir}/early", f"{scratch_dir}/late"
    payments.where("sk_payment_fact % 5 <> 0").write.parquet(f"{early}/fact_loan_payment.parquet")
    payments.write.parquet(f"{late}/fact_loan_payment.parquet")
    W.upsert_payment_extracts(spark, early, out_root=scratch_dir, days_per_commit=200)
    got = W.upsert_payment_extracts(spark, late, out_root=scratch_dir, days_per_commit=200)
    assert_matches_sql(got, odd, W.UPSERT_PAYMENT_EXTRACTS_SQL)


def test_upserts_rewrite_rows_only_a_few_times(spark, scratch_dir):
    # Made-up payments: 40 a day for 60 days, every third of which is restated 20 days later.
    first = spark.range(2400).selectExpr("id key", "id div 40 day", "0 late")
    rows = first.union(first.where("key % 3 = 0").selectExpr("key", "day + 20", "5"))
    payments = rows.selectExpr(
        "key sk_payment_fact", "key sk_loan_fact", "key sk_customer", "1L sk_payment_status", "day sk_date_paid", "day sk_date_due",
        "cast(10 as decimal(15,2)) principal", "cast(1 as decimal(15,2)) interest", "cast(11 as decimal(15,2)) total_paid",
        "cast(late as int) days_late", "cast(date_add(date'2024-01-01', cast(day as int)) as timestamp_ntz) extract_ts")
    payments.write.parquet(f"{scratch_dir}/fact_loan_payment.parquet")
    got = W.upsert_payment_extracts(spark, scratch_dir, out_root=scratch_dir, days_per_commit=4)
    assert {(r.sk_payment_fact, r.days_late) for r in got.collect()} == {(key, 5 if key % 3 == 0 else 0) for key in range(2400)}
    assert got.count() == 2400
    written = spark.read.parquet(f"{scratch_dir}/{W.UPSERTS}", pathGlobFilter="*.parquet", recursiveFileLookup=True).count()
    assert written < 3 * 3200


def test_a_late_row_rewrites_one_part_and_older_commits_stay_readable(spark, odd, scratch_dir):
    payments = spark.read.parquet(f"{odd}/fact_loan_payment.parquet")
    early, late = f"{scratch_dir}/early", f"{scratch_dir}/late"
    held_back = payments.agg({"sk_payment_fact": "min"}).first()[0]
    payments.where(f"sk_payment_fact <> {held_back}").write.parquet(f"{early}/fact_loan_payment.parquet")
    payments.write.parquet(f"{late}/fact_loan_payment.parquet")

    def commit(root):
        got = W.upsert_payment_extracts(spark, root, out_root=scratch_dir, days_per_commit=400, rows_per_part=2000)
        return got, json.loads(latest_commit(spark, scratch_dir, W.UPSERTS)["note"])

    before, first = commit(early)
    after, second = commit(late)
    assert len(first["parts"]) == len(second["parts"]) == first["of"] > 4
    assert sum(first["parts"][part] != second["parts"][part] for part in first["parts"]) == 1
    assert after.count() == before.count() + 1 == W.read_payment_parts(spark, scratch_dir, first).count() + 1
    assert_matches_sql(after, odd, W.UPSERT_PAYMENT_EXTRACTS_SQL)
