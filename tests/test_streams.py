import os

import pytest
from pyspark.sql import functions as F

from loanscope.plans import streams as S
from loanscope.streaming.assignments import current_from_stream, start_assignment_stream
from loanscope.streaming.payments import payment_flags, start_payment_flags
from tests.oracle import assert_matches_sql, assert_same, run_sql


@pytest.mark.parametrize("query,sql", [
    (S.payment_stream_default_flags, S.PAYMENT_STREAM_DEFAULT_FLAGS_SQL),
    (S.assignment_stream_current, S.ASSIGNMENT_STREAM_CURRENT_SQL),
], ids=["payments", "assignments"])
def test_stream_equals_batch(spark, odd, scratch_dir, query, sql):
    assert_matches_sql(query(spark, odd, out_root=scratch_dir), odd, sql)


def _split_files(spark, src, dest, ts, parts):
    """Write the table as several files, newest extracts first, to arrive out of order."""
    df = spark.read.parquet(src).withColumn("_b", F.pmod(F.dayofyear(ts), F.lit(parts)))
    for b in sorted(range(parts), reverse=True):
        df.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(dest, f"part{b:02d}"))


def test_payment_stream_out_of_order_with_restart(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    _split_files(spark, f"{odd}/fact_loan_payment.parquet", src, "extract_ts", 4)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    files = sorted(os.path.join(src, d) for d in os.listdir(src))
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    # Files arrive in two waves; the stream stops in between and resumes from its checkpoint.
    for f in files[:2]:
        os.symlink(f, os.path.join(feed, os.path.basename(f)))
    start_payment_flags(spark, feed + "/*", out, ckpt, max_files=1)
    for f in files[2:]:
        os.symlink(f, os.path.join(feed, os.path.basename(f)))
    start_payment_flags(spark, feed + "/*", out, ckpt, max_files=1)
    assert_same(payment_flags(spark, out), run_sql(odd, S.PAYMENT_STREAM_DEFAULT_FLAGS_SQL))


def test_assignment_stream_restart(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    _split_files(spark, f"{odd}/cluster_assignment.parquet", src, "created_at", 3)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    start_assignment_stream(spark, src + "/*", out, ckpt, max_files=1)
    start_assignment_stream(spark, src + "/*", out, ckpt, max_files=1)
    assert_same(current_from_stream(spark, out), run_sql(odd, S.ASSIGNMENT_STREAM_CURRENT_SQL))
