"""How loans develop after disbursement: defaults by age, arrears from month to month, and scores against outcomes.

Date keys count days from the calendar's first day, which has key 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.operators.current import current_payments, latest_per_key
from loanscope.operators.economics import default_events, economics_columns, loan_payment_flags
from loanscope.operators.quantiles import quantile_buckets
from loanscope.operators.reports import kpi_columns, kpi_totals

CALENDAR_START = "2024-01-01"
SETTLED = (2, 3)
#: Arrears in days up to which a loan belongs to each bucket.
BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
WORST_BUCKET = "90+"


def day(key: Column) -> Column:
    return F.date_add(F.lit(CALENDAR_START).cast("date"), (key - 1).cast("int"))


def month_number(key: Column) -> Column:
    """Months since year 0 of a date key's day."""
    return F.year(day(key)) * 12 + F.month(day(key)) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def default_vintages(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month of disbursement, how many loans have defaulted by each month since.

    A loan defaults once, in the month of its earliest due payment that is
    overdue or over 90 days late.  Month 0 is always there, later ones only
    if a loan of the cohort defaults in them.
    """
    bad = current_payments(payments, ["sk_payment_fact", "sk_loan_fact", "sk_payment_status", "sk_date_due", "days_late", "extract_ts"])
    first = bad.where(F.col("sk_date_due").isNotNull() & default_events(bad)).groupBy("sk_loan_fact").agg(F.min("sk_date_due").alias("due"))
    cohorts = loans.where("sk_date_disbursement is not null").select("sk_loan_fact", month_number(F.col("sk_date_disbursement")).alias("cohort"))
    age = F.greatest(month_number(F.col("due")) - F.col("cohort"), F.lit(0))
    # One row per cohort and age is left, so running totals are small.
    ages = cohorts.join(first, "sk_loan_fact", "left").groupBy("cohort", age.alias("age")).agg(F.count("*").alias("n"), F.count("due").alias("bad"))
    opened = ages.groupBy("cohort").agg(F.sum("n").alias("loans"))
    starts = opened.select("cohort", F.lit(0).alias("age"), F.lit(0).cast("long").alias("bad"))
    steps = ages.where("age is not null").select("cohort", "age", "bad").unionByName(starts).groupBy("cohort", "age").agg(F.sum("bad").alias("new_defaults"))
    total = F.sum("new_defaults").over(Window.partitionBy("cohort").orderBy("age"))
    return (steps.withColumn("total_defaults", total).join(opened, "cohort")
            .select(month_start(F.col("cohort")).alias("cohort_month"), F.col("age").cast("int").alias("months_on_book"), "loans",
                    "new_defaults", "total_defaults", F.round(F.lit(100.0) * F.col("total_defaults") / F.col("loans"), 2).alias("default_rate")))


def pd_backtest(loans: DataFrame, payments: DataFrame, tiles: int = 10) -> DataFrame:
    """Predicted and observed default rates by tile of the PD score, over scored loans with payments.

    The riskiest tile is the last; ``captured_pct`` is the share of all
    defaults that a tile and all riskier ones hold.
    """
    outcomes = loan_payment_flags(payments).select("sk_loan_fact", "has_default")
    scored = loans.where("pd_score is not null").select("sk_loan_fact", "pd_score").join(outcomes, "sk_loan_fact")
    per = quantile_buckets(scored, "pd_score", "sk_loan_fact", tiles).groupBy("bucket").agg(
        F.count("*").alias("loans"), F.sum("pd_score").alias("expected"), F.count_if("has_default").alias("defaults"))
    riskier = F.sum("defaults").over(Window.orderBy(F.desc("bucket")))  # as many rows as tiles
    return per.withColumn("riskier", riskier).select(
        "bucket", "loans", (F.lit(100.0) * F.col("expected").cast("double") / F.col("loans")).alias("predicted_rate"), "defaults",
        (F.lit(100.0) * F.col("defaults") / F.col("loans")).alias("observed_rate"),
        F.try_divide(F.lit(100.0) * F.col("riskier"), F.sum("defaults").over(Window.partitionBy())).alias("captured_pct"))


def arrears_bucket(days: Column) -> Column:
    """Bucket of a number of days in arrears; NULL counts as none."""
    name = F.lit(WORST_BUCKET)
    for bucket, most in reversed(BUCKETS.items()):
        name = F.when(days <= most, bucket).otherwise(name)
    return F.when(days.isNull(), next(iter(BUCKETS))).otherwise(name)


def roll_rates(payments: DataFrame) -> DataFrame:
    """How many loans moved from which arrears bucket to which, month-end by month-end.

    Arrears run from a loan's earliest payment that is due but not settled.
    A loan is "new" in the month of its first due date and stays until the
    last month in which any payment is due.
    """
    cur = current_payments(payments, ["sk_payment_fact", "sk_loan_fact", "sk_payment_status", "sk_date_due", "sk_date_paid", "extract_ts"])
    due = cur.where("sk_loan_fact is not null and sk_date_due is not null")
    last = due.agg(month_number(F.max("sk_date_due"))).scalar()
    settled = F.when(F.col("sk_payment_status").isin(*SETTLED), month_number(F.coalesce("sk_date_paid", "sk_date_due")))
    terms = due.select("sk_loan_fact", "sk_date_due", month_number(F.col("sk_date_due")).alias("first"), settled.alias("settled"), last.alias("last"))
    # A payment counts at the month-ends from its due date to the one before it is settled.
    until = F.least(F.coalesce(F.col("settled") - 1, F.col("last")), F.col("last"))
    unpaid = terms.where(until >= F.col("first")).select("sk_loan_fact", F.explode(F.sequence("first", until)).alias("month"), "sk_date_due")
    present = terms.groupBy("sk_loan_fact").agg(F.min("first").alias("first"), F.first("last").alias("last")).select(
        "sk_loan_fact", F.explode(F.sequence("first", "last")).alias("month"), F.lit(None).cast("long").alias("sk_date_due"))
    days = F.date_diff(F.last_day(month_start(F.col("month"))), day(F.col("oldest")))
    states = unpaid.unionByName(present).groupBy("sk_loan_fact", "month").agg(F.min("sk_date_due").alias("oldest")).select(
        "sk_loan_fact", "month", arrears_bucket(days).alias("to_bucket"))
    before = F.lag("to_bucket", 1, "new").over(Window.partitionBy("sk_loan_fact").orderBy("month"))
    moves = states.withColumn("from_bucket", before).groupBy("month", "from_bucket", "to_bucket").agg(F.count("*").alias("loans"))
    return moves.select(month_start(F.col("month")).alias("month"), "from_bucket", "to_bucket", "loans",
                        (F.lit(100.0) * F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "from_bucket"))).alias("share_pct"))


def default_changes(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """``month, defaults``: by how much the number of loans in default changed in a month, as far as it was known then.

    ``loans`` (sk_loan_fact, month) holds the month from which a loan is
    known.  A payment counts as last extracted until the month of its next extract.
    """
    seen = payments.select("sk_payment_fact", "sk_loan_fact", "sk_payment_status", "days_late", "extract_ts", timestamp_month("extract_ts").alias("month"))
    forms = latest_per_key(seen, ["sk_payment_fact", "month"], "extract_ts")
    until = F.lead("month").over(Window.partitionBy("sk_payment_fact").orderBy("month"))
    bad = forms.withColumn("until", until).where(default_events(forms))
    steps = F.explode(F.array(F.struct("month", F.lit(1).alias("step")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("step"))))
    moves = (bad.select("sk_loan_fact", steps.alias("s")).where("s.month is not null").join(loans.withColumnRenamed("month", "since"), "sk_loan_fact")
             .groupBy("sk_loan_fact", F.greatest("s.month", "since").alias("month")).agg(F.sum("s.step").alias("step")))
    by_loan = Window.partitionBy("sk_loan_fact").orderBy("month")
    states = moves.withColumn("bad", (F.sum("step").over(by_loan) > 0).cast("int"))
    return (states.withColumn("change", F.col("bad") - F.lag("bad", 1, 0).over(by_loan))
            .groupBy("month").agg(F.sum("change").alias("defaults")))


def timestamp_month(name: str) -> Column:
    return F.year(name) * 12 + F.month(name) - 1


def kpi_history(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """The portfolio's KPI row as it was known at the end of each month.

    Both tables are read once: what each month adds is summed up first, and
    running totals then cover one row per month.
    """
    month = timestamp_month("extract_ts")
    last = payments.agg(F.max(month)).scalar()
    months = loans.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", F.greatest("last", last))).alias("month"))
    worth = loans.select(month.alias("month"), "disbursed_amount", "credit_score", F.lit(False).alias("is_default"),
                         *[c.alias(name) for name, c in economics_columns().items()])
    added = worth.groupBy("month").agg(*kpi_totals()).drop("n_defaults")
    changes = default_changes(loans.select("sk_loan_fact", month.alias("month")), payments).withColumnRenamed("defaults", "n_defaults")
    per = months.join(added, "month", "left").join(changes, "month", "left").fillna(0, ["n_defaults"])
    running = Window.orderBy("month")  # as many rows as months
    totals = per.select("month", *[F.sum(c).over(running).alias(c) for c in per.columns if c != "month"])
    return totals.select(month_start(F.col("month")).alias("month"), *kpi_columns())
