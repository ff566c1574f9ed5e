"""Warehouse load and preparation jobs.

Jobs that store tables publish them as a new committed version under an
output root (see :mod:`loanscope.sources.publish`), so a rerun replaces the
tables whole and readers never see a half-written run.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.labels import OVERDUE_STATUS, PAYMENT_STATUS_CODES, PRIMARY_ALGORITHM
from loanscope.operators import evaluation as ev
from loanscope.operators import risk as risk_ops
from loanscope.operators import warehouse as wh
from loanscope.operators.current import current_payments, latest_per_key, primary_assignment
from loanscope.schemas import PAYMENT_DDL, TABLE_KEY
from loanscope.session import output_root, source_output
from loanscope.sources.loads import CSV_OPTIONS, CSV_READ_OPTIONS, load_extract, read_csv
from loanscope.sources.loads import read_table_with_fallback as read_with_fallback
from loanscope.sources.publish import latest_commit, new_version, publish, read_published, version_path
from loanscope.sources.tables import Warehouse


def status_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Payment and application status code tables keyed in ascending code order."""
    return wh.status_dimensions(spark, Warehouse(spark, root).loans())


STATUS_DIMENSIONS_SQL = """
WITH codes AS (
  SELECT 'payment' AS dimension, c AS code FROM (VALUES ('Overdue'), ('Paid'), ('Partial'), ('Pending')) t(c)
  UNION
  SELECT 'application', c FROM (VALUES ('Approved'), ('Disbursed'), ('Rejected'), ('Submitted'), ('Under Review')) t(c)
  UNION
  SELECT 'application', regexp_replace(app_status, '^\\s+|\\s+$', '', 'g') FROM fact_loan_lending
  WHERE app_status IS NOT NULL AND regexp_replace(app_status, '^\\s+|\\s+$', '', 'g') <> '')
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY code) AS BIGINT) AS sk_status, code
FROM codes"""


def _completed(w: Warehouse) -> dict[str, tuple[DataFrame, str]]:
    out = {}
    for name, (table, key, natural, sources) in wh.DIMENSIONS.items():
        facts = [w.table(t).select(F.col(c).alias(key)) for t, c in sources]
        out[name] = (wh.complete_dimension(w.table(table), key, natural, facts), key)
    return out


def complete_dimensions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Complete every dimension with flagged placeholder rows and store the completed tables.

    Returns (dimension, key, is_inferred) over the stored tables.
    """
    w = Warehouse(spark, root)
    out = out_root or output_root(spark)
    done = _completed(w)
    tables = {wh.DIMENSIONS[n][0]: df for n, (df, _) in done.items()}
    publish(spark, out, "dimensions", tables, keys={t: [TABLE_KEY[t]] for t in tables})
    stored = {n: (read_published(spark, out, "dimensions", wh.DIMENSIONS[n][0]), k) for n, (_, k) in done.items()}
    return wh.completion_summary(stored)


def _completion_sql() -> str:
    parts = []
    for name, (table, key, _, sources) in wh.DIMENSIONS.items():
        used = " UNION ".join(f"SELECT {c} AS k FROM {t} WHERE {c} IS NOT NULL" for t, c in sources)
        parts.append(f"SELECT '{name}' AS dimension, {key} AS key, false AS is_inferred FROM {table}")
        parts.append(f"SELECT DISTINCT '{name}', k, true FROM ({used}) u WHERE k NOT IN (SELECT {key} FROM {table} "
                     f"WHERE {key} IS NOT NULL)")
    return "\nUNION ALL ".join(parts)


COMPLETE_DIMENSIONS_SQL = _completion_sql()


def build_dimensions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The dimension stage: completed dimensions, the calendar and both code tables, stored together.

    Returns the row count of each stored table.
    """
    w = Warehouse(spark, root)
    out = out_root or output_root(spark)
    tables = {wh.DIMENSIONS[n][0]: df for n, (df, _) in _completed(w).items()}
    tables["dim_date"] = wh.calendar(spark)
    codes = wh.status_dimensions(spark, w.loans())
    tables["dim_payment_status"] = codes.filter(F.col("dimension") == "payment").select(
        F.col("sk_status").alias("sk_payment_status"), F.col("code").alias("status_code"))
    tables["dim_application_status"] = codes.filter(F.col("dimension") == "application").select(
        F.col("sk_status").alias("sk_app_status"), F.col("code").alias("app_status_code"))
    keys = {t: [TABLE_KEY[t]] for t in tables if t in TABLE_KEY}
    keys["dim_date"] = ["sk_date"]
    publish(spark, out, "dimension_stage", tables, keys=keys)
    counts = [read_published(spark, out, "dimension_stage", t).agg(
        F.lit(t).alias("table_name"), F.count("*").alias("rows")) for t in sorted(tables)]
    return wh.union_all(counts)


# Longest allowed text per column, by table.
LENGTH_LIMITS = {
    "fact_loan_lending": {"app_status": 20},
    "dim_customer": {"national_id": 20, "full_name": 100, "occupation": 50, "email": 100, "phone": 20,
                     "credit_grade": 3, "bureau_source": 30},
    "dim_product": {"product_code": 15, "product_name": 80, "product_type": 30},
    "dim_branch": {"branch_code": 10, "branch_name": 100, "city": 50, "region": 50},
    "dim_employee": {"full_name": 100, "role": 40},
    "dim_collateral_type": {"type_name": 60, "description": 150},
}
NOT_NULL = {"dim_customer": "customer_id", "dim_product": "product_id", "dim_branch": "branch_id",
            "dim_employee": "employee_id", "dim_collateral_type": "collateral_type_id"}
# (child table, column, parent table) foreign keys; payment status codes are checked against 1-4.
FOREIGN_KEYS = [
    ("fact_loan_lending", "sk_customer", "dim_customer"),
    ("fact_loan_lending", "sk_product", "dim_product"),
    ("fact_loan_lending", "sk_branch", "dim_branch"),
    ("fact_loan_lending", "sk_employee", "dim_employee"),
    ("fact_loan_lending", "sk_collateral_type", "dim_collateral_type"),
    ("fact_loan_payment", "sk_loan_fact", "fact_loan_lending"),
    ("fact_loan_payment", "sk_customer", "dim_customer"),
]


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of primary-key, not-null, foreign-key and length rules, one row per rule."""
    w = Warehouse(spark, root)
    frames = []
    for table, key in TABLE_KEY.items():
        frames.append(wh.primary_key_violations(w.table(table).select(key), table, key))
    for table, col in NOT_NULL.items():
        frames.append(wh.not_null_violations(w.table(table).select(col), table, col))
    codes = spark.range(1, len(PAYMENT_STATUS_CODES) + 1).select(F.col("id").alias("_pk"))
    parents = {"fact_loan_lending": {}, "fact_loan_payment": {"sk_payment_status": codes}}
    for child, col, parent in FOREIGN_KEYS:
        parents[child][col] = w.table(parent).select(F.col(TABLE_KEY[parent]).alias("_pk"))
    frames += [wh.foreign_key_violations(w.table(child), child, keys) for child, keys in parents.items()]
    frames += [wh.length_violations(w.table(table), table, limits) for table, limits in LENGTH_LIMITS.items()]
    return wh.union_all(frames)


def _constraints_sql() -> str:
    parts = []
    for table, key in TABLE_KEY.items():
        parts.append(f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name, "
                     f"CAST(coalesce(sum(CASE WHEN k IS NULL OR c > 1 THEN c ELSE 0 END), 0) AS BIGINT) AS violations "
                     f"FROM (SELECT {key} AS k, count(*) AS c FROM {table} GROUP BY {key})")
    for table, col in NOT_NULL.items():
        parts.append(f"SELECT '{table}', 'not_null', '{col}', count(*) FILTER (WHERE {col} IS NULL) FROM {table}")
    for child, col, parent in FOREIGN_KEYS:
        pk = TABLE_KEY[parent]
        parts.append(f"SELECT '{child}', 'foreign_key', '{col}', count(*) FROM {child} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)")
    parts.append("SELECT 'fact_loan_payment', 'foreign_key', 'sk_payment_status', count(*) FROM fact_loan_payment "
                 "WHERE sk_payment_status IS NOT NULL AND sk_payment_status NOT IN (1, 2, 3, 4)")
    for table, limits in LENGTH_LIMITS.items():
        for col, n in limits.items():
            parts.append(f"SELECT '{table}', 'length', '{col}', count(*) FILTER (WHERE length({col}) > {n}) "
                         f"FROM {table}")
    return "\nUNION ALL ".join(parts)


CHECK_CONSTRAINTS_SQL = _constraints_sql()

AUDIT_TABLES = ["fact_loan_lending", "fact_loan_payment", "dim_customer", "dim_product", "dim_branch",
                "dim_employee", "dim_collateral_type", "cluster_assignment", "algo_comparison"]


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Post-load audit: table row counts, overdue payments, noise assignments and the top algorithm."""
    w = Warehouse(spark, root)
    frames = [w.table(t).agg(F.lit(t).alias("item"), F.count("*").alias("n"),
                             F.lit(None).cast("string").alias("detail")) for t in AUDIT_TABLES]
    cur = current_payments(w.payments(), ["sk_payment_fact", "sk_payment_status", "extract_ts"])
    frames.append(cur.agg(F.lit("overdue_payments").alias("item"),
                          F.count_if(F.col("sk_payment_status") == OVERDUE_STATUS).alias("n"),
                          F.lit(None).cast("string").alias("detail")))
    prim = primary_assignment(w.assignments())
    frames.append(prim.agg(F.lit("noise_assignments").alias("item"), F.count_if(F.col("is_noise")).alias("n"),
                           F.lit(None).cast("string").alias("detail")))
    comp = w.algo_comparison()
    ranked = ev.rank_algorithms(comp).join(ev.latest_run(comp, prefer_larger_id=False).select("run_id"), "run_id")
    top = (ranked.orderBy(F.col("composite_rank").asc_nulls_last(), F.col("algorithm").asc()).limit(1)
           .select(F.lit("top_algorithm").alias("item"), F.col("composite_rank").cast("bigint").alias("n"),
                   F.col("algorithm").alias("detail")))
    frames.append(top)
    return wh.union_all(frames)


def load_audit_sql() -> str:
    from loanscope.plans.evaluation import RANK_CTE
    counts = "\nUNION ALL ".join(f"SELECT '{t}' AS item, count(*) AS n, CAST(NULL AS VARCHAR) AS detail FROM {t}"
                                 for t in AUDIT_TABLES)
    return f"""WITH {RANK_CTE.strip()},
lr AS (SELECT run_id FROM algo_comparison ORDER BY created_at DESC, run_id ASC LIMIT 1),
cp AS (SELECT * FROM fact_loan_payment
       QUALIFY row_number() OVER (PARTITION BY sk_payment_fact ORDER BY extract_ts DESC) = 1),
ca AS (SELECT * FROM cluster_assignment WHERE algorithm = 'UMAP + HDBSCAN'
       QUALIFY row_number() OVER (PARTITION BY sk_loan_fact ORDER BY created_at DESC) = 1)
{counts}
UNION ALL SELECT 'overdue_payments', count(*) FILTER (WHERE sk_payment_status = 1), NULL FROM cp
UNION ALL SELECT 'noise_assignments', count(*) FILTER (WHERE is_noise), NULL FROM ca
UNION ALL (SELECT 'top_algorithm', composite_rank, algorithm FROM ranked JOIN lr USING (run_id)
           ORDER BY composite_rank ASC NULLS LAST, algorithm LIMIT 1)"""


LOAD_AUDIT_SQL = load_audit_sql()

# Loans extracted before this time are the existing table; later ones are new arrivals.
NEW_LOANS_FROM = "2024-09-01 00:00:00"


def append_with_keys(spark: SparkSession, root: str, cutoff: str = NEW_LOANS_FROM) -> DataFrame:
    """Consecutive surrogate keys for newly arrived loans after the existing maximum key."""
    loans = Warehouse(spark, root).loans().select("sk_loan_fact", "extract_ts")
    ts = F.lit(cutoff).cast("timestamp_ntz")
    existing = loans.filter(F.col("extract_ts") < ts)
    new = loans.filter(F.col("extract_ts") >= ts)
    return wh.append_with_keys(existing, new, "sk_loan_fact", ["extract_ts"])


APPEND_WITH_KEYS_SQL = f"""
SELECT sk_loan_fact AS source_key,
       CAST(coalesce((SELECT max(sk_loan_fact) FROM fact_loan_lending
                      WHERE extract_ts < TIMESTAMP '{NEW_LOANS_FROM}'), 0)
            + row_number() OVER (ORDER BY extract_ts, sk_loan_fact) AS BIGINT) AS new_key
FROM fact_loan_lending WHERE extract_ts >= TIMESTAMP '{NEW_LOANS_FROM}'"""


def load_loan_facts(spark: SparkSession, root: str, out_root: str | None = None,
                    fmt: str = "parquet", source: str | None = None) -> DataFrame:
    """Load the loan extract with its declared schema and replace the loan table.

    The job fails, leaving the previous table in place, when a loan key is
    NULL or repeated.
    """
    w = Warehouse(spark, root)
    loans = load_extract(spark, source or w.path("fact_loan_lending"), "fact_loan_lending", fmt)
    out = out_root or output_root(spark)
    publish(spark, out, "fact_loan_lending", {"fact_loan_lending": loans},
            keys={"fact_loan_lending": ["sk_loan_fact"]})
    return read_published(spark, out, "fact_loan_lending", "fact_loan_lending")


LOAD_LOAN_FACTS_SQL = "SELECT * FROM fact_loan_lending"


def load_payment_facts(spark: SparkSession, root: str, out_root: str | None = None,
                       fmt: str = "parquet", source: str | None = None) -> DataFrame:
    """Load the payment extracts, keep the current row per payment key and replace the payment table."""
    w = Warehouse(spark, root)
    raw = load_extract(spark, source or w.path("fact_loan_payment"), "fact_loan_payment", fmt)
    out = out_root or output_root(spark)
    publish(spark, out, "fact_loan_payment", {"fact_loan_payment": current_payments(raw)},
            keys={"fact_loan_payment": ["sk_payment_fact"]})
    return read_published(spark, out, "fact_loan_payment", "fact_loan_payment")


LOAD_PAYMENT_FACTS_SQL = """
SELECT * FROM fact_loan_payment
QUALIFY row_number() OVER (PARTITION BY sk_payment_fact ORDER BY extract_ts DESC) = 1"""


def warehouse_load_facts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The fact-load stage: both facts replaced, customers regraded, load counts recorded.

    The three tables and the counts are published as one version.  Returns
    the graded customer dimension.
    """
    w = Warehouse(spark, root)
    out = out_root or output_root(spark)
    loans = load_extract(spark, w.path("fact_loan_lending"), "fact_loan_lending")
    payments = current_payments(load_extract(spark, w.path("fact_loan_payment"), "fact_loan_payment"))
    graded = risk_ops.backfill_customers(w.customers(), risk_ops.customer_risk_segments(loans))
    publish(spark, out, "fact_load_stage",
            {"fact_loan_lending": loans, "fact_loan_payment": payments, "dim_customer": graded},
            keys={"fact_loan_lending": ["sk_loan_fact"], "fact_loan_payment": ["sk_payment_fact"],
                  "dim_customer": ["sk_customer"]})
    stored_pay = read_published(spark, out, "fact_load_stage", "fact_loan_payment")
    stored_loans = read_published(spark, out, "fact_load_stage", "fact_loan_lending")
    counts = spark.range(1).select(
        stored_loans.agg(F.count("*")).scalar().alias("loans"),
        stored_pay.agg(F.count("*")).scalar().alias("payments"),
        stored_pay.agg(F.count_if(F.col("sk_payment_status") == OVERDUE_STATUS)).scalar().alias("overdue"))
    publish(spark, out, "fact_load_counts", {"load_counts": counts})
    return read_published(spark, out, "fact_load_stage", "dim_customer")


#: Published table that the upserts maintain, and how many source rows each of its parts starts with.
UPSERTS, ROWS_PER_PART = "payment_parts", 5_000_000
#: Deliveries of one size that a part holds before they are merged into one, and tasks that share the rows of a part.
RUNS, TASKS_PER_PART = 8, 8


def _runs(held: str | list) -> list:
    """A part's deliveries, oldest first, as [version, how often merged]; earlier commits name one version alone."""
    return [[held, 1]] if isinstance(held, str) else held


def _read_runs(spark: SparkSession, out_root: str, runs: dict[str, list]) -> DataFrame:
    paths = [f"{version_path(out_root, UPSERTS, version, 'fact_loan_payment')}/part={part}" for part, held in runs.items() for version, _ in held]
    return spark.read.schema(PAYMENT_DDL).parquet(*paths) if paths else spark.createDataFrame([], PAYMENT_DDL)


def read_payment_parts(spark: SparkSession, out_root: str, state: dict) -> DataFrame:
    """The payment table as a commit's ``state`` describes it: of every key the latest row that any delivery holds."""
    runs = {part: _runs(held) for part, held in state["parts"].items()}
    rows = _read_runs(spark, out_root, runs)
    if all(len(held) == 1 for held in runs.values()):
        return rows
    return latest_per_key(rows.repartition("sk_payment_fact"), ["sk_payment_fact"], "extract_ts")


def _merge_payments(spark: SparkSession, out_root: str, state: dict, batch: DataFrame, until: str) -> dict:
    """Add ``batch`` to the parts that hold its keys, commit them and return the new state.

    A part's ``RUNS`` latest deliveries of one size become a single one, so a row is
    rewritten only a few times however many batches follow.
    """
    part = F.pmod(F.xxhash64("sk_payment_fact"), F.lit(state["of"])).cast("int")
    version = new_version()
    merged, parts = {}, dict(state["parts"])
    for touched in sorted(str(r[0]) for r in batch.select(part).distinct().collect()):
        kept, level, merged[touched] = _runs(parts.get(touched, [])), 0, []
        while len(same := [run for run in kept if run[1] == level]) >= RUNS - 1:
            merged[touched] += same
            kept, level = [run for run in kept if run[1] > level], level + 1
        parts[touched] = [*kept, [version, level]]
    rows = (_read_runs(spark, out_root, merged).unionByName(batch)
            .withColumns({"part": part, "task": F.pmod(F.xxhash64("sk_payment_fact", F.lit(3)), F.lit(TASKS_PER_PART))}).repartition("part", "task"))
    latest = latest_per_key(rows, ["part", "task", "sk_payment_fact"], "extract_ts").drop("task")  # needs no further shuffle
    state = {"until": until, "of": state["of"], "parts": parts}
    publish(spark, out_root, UPSERTS, {"fact_loan_payment": latest}, keys={"fact_loan_payment": ["sk_payment_fact"]},
            version=version, note=json.dumps(state), partition_by={"fact_loan_payment": ["part"]})
    return state


def upsert_payment_extracts(spark: SparkSession, root: str, out_root: str | None = None, days_per_commit: int = 31,
                            max_commits: int | None = None, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Merge payment extracts day by day into the payment table, resuming after a stop.

    The table is split into parts by a hash of the payment key.  Batches
    are the calendar days of ``extract_ts`` in order.  Each commit merges up
    to ``days_per_commit`` of them (the latest extract of a key wins) and
    writes their rows to the parts that hold their keys.  Its record names the last
    day applied and the deliveries in every part, so readers always see the
    table as of a whole commit and a restarted run continues after that day.
    The grouping of days does not change the result.  ``max_commits`` stops
    early (to resume later).  Rows that arrive for a day already applied are
    merged first.  Without ``out_root`` every source has a table of its own.
    """
    w = Warehouse(spark, root)
    out = out_root or source_output(spark, w.path("fact_loan_payment"))
    src = w.payments()
    day = F.to_date("extract_ts")
    days = [r[0] for r in src.select(day.alias("day")).distinct().orderBy("day").collect()]
    last = latest_commit(spark, out, UPSERTS)
    state = json.loads(last["note"]) if last else {"until": "", "of": max(1, math.ceil(src.count() / rows_per_part)), "parts": {}}
    if last:
        # Rows that came after their day was applied: keys the table lacks or has from an older extract.
        known = read_payment_parts(spark, out, state).select("sk_payment_fact", F.col("extract_ts").alias("held_ts"))
        late = (src.where(day <= F.lit(state["until"]).cast("date")).join(known, "sk_payment_fact", "left")
                .where(F.col("held_ts").isNull() | (F.col("extract_ts") > F.col("held_ts"))).select(src.columns))
        if not late.isEmpty():
            state = _merge_payments(spark, out, state, late, state["until"])
    pending = [d for d in days if d.isoformat() > state["until"]]
    for start in range(0, len(pending), days_per_commit)[:max_commits]:
        chunk = pending[start:start + days_per_commit]
        state = _merge_payments(spark, out, state, src.where(day.between(chunk[0], chunk[-1])), chunk[-1].isoformat())
    return read_payment_parts(spark, out, state)


UPSERT_PAYMENT_EXTRACTS_SQL = LOAD_PAYMENT_FACTS_SQL


def export_assignments_csv(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the current primary assignments as a CSV folder with a header line.

    Returns the rows read back from the written folder with the same schema.
    """
    w = Warehouse(spark, root)
    out = out_root or output_root(spark)
    rows = primary_assignment(w.assignments(), algorithm=PRIMARY_ALGORITHM)
    version = publish(spark, out, "assignment_export", {"assignments": rows}, fmt="csv", options=CSV_OPTIONS,
                      read_options=CSV_READ_OPTIONS)
    return read_csv(spark, version_path(out, "assignment_export", version, "assignments"), rows.schema)


EXPORT_ASSIGNMENTS_CSV_SQL = """
SELECT * EXCLUDE (algorithm) FROM cluster_assignment WHERE algorithm = 'UMAP + HDBSCAN'
QUALIFY row_number() OVER (PARTITION BY sk_loan_fact ORDER BY created_at DESC) = 1"""

# Optional JDBC source for table reads; when unset or unreachable the exports are read.
JDBC_URL_CONF = "spark.loanscope.jdbc.url"


def read_table_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """The loan table from the database when one is configured and reachable, else from its export."""
    w = Warehouse(spark, root)
    url = spark.conf.get(JDBC_URL_CONF, None)
    return read_with_fallback(spark, "fact_loan_lending", w.path("fact_loan_lending"), jdbc_url=url,
                              key="sk_loan_fact")


READ_TABLE_WITH_FALLBACK_SQL = "SELECT * FROM fact_loan_lending"


