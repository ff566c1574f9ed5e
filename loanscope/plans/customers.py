"""Jobs on the customer dimension as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import customers as cu
from loanscope.operators.common import stored
from loanscope.session import output_root
from loanscope.sources.publish import publish
from loanscope.sources.tables import Warehouse

MERGE_GROUP = "merged_customers"


def merge_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bring customers registered more than once, with their loans and payments, under one key.

    The customer, loan and payment tables are published as one version.
    Returns each old key's master key and number of registrations.
    """
    w = Warehouse(spark, root)
    same = stored(cu.same_customers(w.customers()))
    publish(spark, out_root or output_root(spark), MERGE_GROUP,
            {"dim_customer": cu.merged_customers(w.customers(), same), "fact_loan_lending": cu.with_master_keys(w.loans(), same),
             "fact_loan_payment": cu.with_master_keys(w.payments(), same)}, keys={"dim_customer": ["sk_customer"]})
    return same


MERGE_CUSTOMERS_SQL = """
WITH RECURSIVE keys AS (
  SELECT sk_customer, unnest(['c' || customer_id, 'n' || nullif(regexp_replace(national_id, '[^0-9]', '', 'g'), '')]) AS key
  FROM dim_customer),
reach(sk_customer, other) AS (
  SELECT sk_customer, sk_customer FROM dim_customer
  UNION
  SELECT r.sk_customer, b.sk_customer FROM reach r JOIN keys a ON a.sk_customer = r.other JOIN keys b USING (key))
SELECT sk_customer, min(other) AS master_customer, count(*) AS registrations FROM reach GROUP BY sk_customer"""
