import random

import pytest

from loanscope.operators import customers as cu
from loanscope.plans import customers as C
from loanscope.sources.publish import read_published
from loanscope.sources.tables import Warehouse
from tests.oracle import assert_matches_sql, run_sql


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scratch_dir, scale):
    root = request.getfixturevalue(scale)
    assert_matches_sql(C.merge_customers(spark, root, out_root=scratch_dir), root, C.MERGE_CUSTOMERS_SQL)


def test_published_tables_keep_every_fact_and_merge_no_further(spark, odd, scratch_dir):
    same = {r.sk_customer: r.master_customer for r in C.merge_customers(spark, odd, out_root=scratch_dir).collect()}
    merged = read_published(spark, scratch_dir, C.MERGE_GROUP, "dim_customer")
    assert merged.columns == Warehouse(spark, odd).customers().columns
    assert sorted(r.sk_customer for r in merged.collect()) == sorted(set(same.values()))
    assert cu.same_customers(merged).where("registrations > 1").isEmpty()
    for table in ("fact_loan_lending", "fact_loan_payment"):
        keys = run_sql(odd, f"SELECT sk_customer FROM {table}").sk_customer.map(lambda k: same.get(k, k)).value_counts(dropna=False)
        got = read_published(spark, scratch_dir, C.MERGE_GROUP, table).select("sk_customer").toPandas().sk_customer
        assert got.value_counts(dropna=False).to_dict().items() >= keys[keys.index.notna()].to_dict().items()
        assert len(got) == keys.sum()


def test_long_chains_and_large_groups(spark):
    # Made-up rows: a chain of 300 ids in random order, 500 ids that share one key, and one id alone.
    chain = random.Random(5).sample(range(300), 300)
    rows = [(a, f"link {i}") for i, pair in enumerate(zip(chain, chain[1:])) for a in pair]
    rows += [(1000 + i, "crowd") for i in range(500)] + [(5000, "alone")]
    got = {r.id: r.master for r in cu.linked_by_keys(spark.createDataFrame(rows, "id long, key string")).collect()}
    assert got == {i: 0 for i in range(1, 300)} | {1000 + i: 1000 for i in range(1, 500)}


def test_first_known_values_survive(spark):
    # Made-up customers: 1 and 3 share a number written in two ways, 3 and 2 share their id.
    rows = [(3, 7, "12-34", "C", None), (1, 9, "1234", None, None), (2, 7, None, "B", 5), (4, 8, "n/a", "D", None), (5, 6, "-", None, None)]
    customers = spark.createDataFrame(rows, "sk_customer long, customer_id long, national_id string, full_name string, score int")
    same = cu.same_customers(customers)
    assert sorted(map(tuple, same.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert sorted(map(tuple, cu.merged_customers(customers, same).collect()), key=lambda r: r[0]) == [
        (1, 9, "1234", "B", 5), (4, 8, "n/a", "D", None), (5, 6, "-", None, None)]
    assert cu.same_customers(customers.limit(0)).isEmpty()
