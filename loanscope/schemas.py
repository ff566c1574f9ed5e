"""Declared schemas of the warehouse tables, in column order."""

from __future__ import annotations

from pyspark.sql.types import StructType

LOAN_DDL = (
    "sk_loan_fact bigint, sk_customer bigint, sk_product bigint, sk_branch bigint, "
    "sk_employee bigint, sk_collateral_type bigint, sk_date_application bigint, "
    "sk_date_approval bigint, sk_date_disbursement bigint, application_id bigint, "
    "approval_id bigint, disbursement_id bigint, assessment_id bigint, pledge_id bigint, "
    "app_status string, requested_amount decimal(15,2), approved_amount decimal(15,2), "
    "disbursed_amount decimal(15,2), tenor_months int, final_rate decimal(5,2), "
    "dti_ratio decimal(5,2), pd_score decimal(5,4), credit_score int, "
    "appraised_value decimal(15,2), extract_ts timestamp_ntz")

PAYMENT_DDL = (
    "sk_payment_fact bigint, sk_loan_fact bigint, sk_customer bigint, "
    "sk_payment_status bigint, sk_date_paid bigint, sk_date_due bigint, "
    "principal decimal(15,2), interest decimal(15,2), total_paid decimal(15,2), "
    "days_late int, extract_ts timestamp_ntz")

CUSTOMER_DDL = (
    "sk_customer bigint, customer_id bigint, national_id string, full_name string, "
    "date_of_birth date, occupation string, monthly_income decimal(15,2), "
    "risk_segment smallint, email string, phone string, credit_grade string, "
    "bureau_source string")

PRODUCT_DDL = (
    "sk_product bigint, product_id bigint, product_code string, product_name string, "
    "product_type string, interest_rate decimal(5,2), min_amount decimal(15,2), "
    "max_amount decimal(15,2), max_tenor_months int")

BRANCH_DDL = (
    "sk_branch bigint, branch_id bigint, branch_code string, branch_name string, "
    "city string, region string, opened_date date")

EMPLOYEE_DDL = "sk_employee bigint, employee_id bigint, full_name string, role string"

COLLATERAL_DDL = (
    "sk_collateral_type bigint, collateral_type_id bigint, type_name string, "
    "ltv_ratio decimal(5,2), description string")

ASSIGNMENT_DDL = (
    "sk_loan_fact bigint, cluster_label int, cluster_name string, is_noise boolean, "
    "probability double, umap_x double, umap_y double, risk_band string, "
    "created_at timestamp_ntz, algorithm string")

ALGO_COMPARISON_DDL = (
    "run_id bigint, algorithm string, business_separation double, "
    "cluster_stability double, silhouette_score double, davies_bouldin double, "
    "calinski_harabasz double, noise_rate double, bic double, aic double, "
    "created_at timestamp_ntz")

TABLE_DDL = {
    "fact_loan_lending": LOAN_DDL,
    "fact_loan_payment": PAYMENT_DDL,
    "dim_customer": CUSTOMER_DDL,
    "dim_product": PRODUCT_DDL,
    "dim_branch": BRANCH_DDL,
    "dim_employee": EMPLOYEE_DDL,
    "dim_collateral_type": COLLATERAL_DDL,
    "cluster_assignment": ASSIGNMENT_DDL,
    "algo_comparison": ALGO_COMPARISON_DDL,
}

# Key column of each table.
TABLE_KEY = {
    "fact_loan_lending": "sk_loan_fact",
    "fact_loan_payment": "sk_payment_fact",
    "dim_customer": "sk_customer",
    "dim_product": "sk_product",
    "dim_branch": "sk_branch",
    "dim_employee": "sk_employee",
    "dim_collateral_type": "sk_collateral_type",
}


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[table])


def column_names(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields]
