"""Access to a warehouse folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.schemas import TABLE_DDL


class Warehouse:
    """Tables stored as ``<root>/<name>.parquet``.

    Known tables are read with their declared schema, so a file whose types
    drifted fails at read time instead of producing silently wrong sums.
    Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        ddl = TABLE_DDL.get(name)
        if ddl is not None:
            reader = reader.schema(ddl)
        return reader.parquet(self.path(name))

    def loans(self) -> DataFrame:
        return self.table("fact_loan_lending")

    def payments(self) -> DataFrame:
        return self.table("fact_loan_payment")

    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    def products(self) -> DataFrame:
        return self.table("dim_product")

    def branches(self) -> DataFrame:
        return self.table("dim_branch")

    def employees(self) -> DataFrame:
        return self.table("dim_employee")

    def collateral_types(self) -> DataFrame:
        return self.table("dim_collateral_type")

    def assignments(self) -> DataFrame:
        return self.table("cluster_assignment")

    def algo_comparison(self) -> DataFrame:
        return self.table("algo_comparison")
