"""Exact global ranks and equal-count tiles without a single-partition window.

``ntile(n).over(Window.orderBy(...))`` makes Spark move every row into one
partition.  Here rows are range-partitioned on the full order (value, then
key), so a heavily tied value is still split across partitions by its key;
each partition is sorted locally and numbered with
``monotonically_increasing_id`` (partition index in the high bits, position
in the low bits).  The numbered frame is checkpointed to the shared
checkpoint folder so the ids stay fixed if a task is retried, then the
per-partition counts (one row per partition) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.operators.common import stored
from loanscope.session import shared_dir

_LOW_BITS = 33
# Percentile sketches are off by at most n / SKETCH_ACCURACY ranks.
SKETCH_ACCURACY = 10_000


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "_rank",
                partitions: int | None = None, count_col: str = "_n") -> DataFrame:
    """Add a 1-based position in ``order`` and the total row count.

    ``order`` must make rows distinct (end it with a key) for the rank to
    be deterministic.  Returns the input columns plus ``rank_col`` and
    ``count_col``.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = _partitions(spark, partitions)
    numbered = (df.repartitionByRange(n_parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    with_part = numbered.withColumn("_pid", F.shiftright("_mid", _LOW_BITS))
    counts = with_part.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    # One row per partition: a running sum over them gives the offsets.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(Window.partitionBy()).alias(count_col))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (with_part.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_off") + local + 1)
            .drop("_mid", "_pid", "_off"))


def ntile_of_rank(rank: Column, total: Column, n: int) -> Column:
    """The ``NTILE(n)`` tile of a 1-based rank among ``total`` rows.

    The first ``total mod n`` tiles hold one row more than the rest.
    """
    q = F.floor(total / n)
    m = total - q * n
    c = m * (q + 1)
    return F.when(rank <= c, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        m + F.floor(F.try_divide(rank - 1 - c, q)) + 1).cast("int")


def qcut_of_rank(rank: Column, total: Column, n: int) -> Column:
    """Tile by the rank-then-equal-width rule: ``max(1, ceil((r-1) n / (N-1)))``."""
    return F.greatest(F.lit(1), F.ceil(F.try_divide((rank - 1) * n, total - 1))).cast("int")


def quantile_buckets(df: DataFrame, value: str, key: str, n: int, method: str = "ntile",
                     bucket_col: str = "bucket", partitions: int | None = None) -> DataFrame:
    """Equal-count buckets of ``value`` over the whole frame.

    Rows are ordered by ``value`` ascending with NULLs last, ties by ``key``
    ascending (NULL key last).  ``method="ntile"`` follows SQL ``NTILE``;
    ``"qcut"`` the rank-then-cut rule.
    """
    order = [F.col(value).asc_nulls_last(), F.col(key).asc_nulls_last()]
    ranked = global_rank(df, order, partitions=partitions)
    tile = ntile_of_rank if method == "ntile" else qcut_of_rank
    return ranked.withColumn(bucket_col, tile(F.col("_rank"), F.col("_n"), n))


def _counted_cells(vals: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                   margin: float) -> DataFrame:
    """Per group, the values near the wanted ranks with their counts, and one count for every stretch between them.

    The stretches (``_gap``) follow the bound of the nearest range below, so
    that running sums over (``_v``, ``_gap``) are true ranks.  ``_before``
    counts a group's values in earlier cells, ``n`` all of them.
    """
    v = F.col(value)
    wanted = [min(1.0, max(0.0, q)) for p in probs.values() for q in (p - margin, p + margin)]
    sketch = stored(vals.groupBy(*groups).agg(
        F.count("*").alias("n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.percentile_approx(v, F.array(*[F.lit(q) for q in wanted]), F.lit(SKETCH_ACCURACY)).alias("_b")))
    bounds = [F.col("_min") if q == 0 else F.col("_max") if q == 1 else F.col("_b")[i] for i, q in enumerate(wanted)]
    near, below = F.lit(False), F.lit(None)
    for lo, hi in zip(bounds[::2], bounds[1::2]):
        near = near | v.between(lo, hi)
        below = F.greatest(below, F.when(v > hi, hi))
    cells = (vals.join(sketch, groups).withColumn("_gap", ~near).withColumn("_v", F.when(near, v).otherwise(below))
             .groupBy(*groups, "_v", "_gap").agg(F.count("*").alias("_c"), F.first("n").alias("n")))
    # Ranges of cells are summed first, so that no group has to fit into one task.
    ranged = stored(cells.repartitionByRange(_partitions(vals.sparkSession, None), *groups, "_v", "_gap")
                    .withColumn("_pid", F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*groups, "_pid").agg(F.sum("_c").alias("_sum")).select(
        *groups, "_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*groups, "_pid").orderBy("_v", "_gap").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_in", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
            .join(offsets, [*groups, "_pid"]).withColumn("_before", F.col("_off") + F.col("_in")))


def grouped_quantiles(long_df: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group, without sorting the values.

    Quantile p of the n sorted non-NULL values v1..vn is the linear
    interpolation at position 1 + p(n-1).  A first pass brackets every
    quantile with a mergeable sketch; a second counts the values inside the
    brackets one by one and all others in bulk, so about a thousandth of the
    values is shuffled.  Should a wanted rank lie outside its bracket, both
    passes repeat with wider ones.  Returns one row per group that has values,
    with ``n`` and one column per name in ``probs``.  With a decimal ``value``
    the interpolation is exact decimal arithmetic, so a later rounding sees
    the true midpoint.  The groups' columns must not be NULL.
    """
    vals = long_df.filter(F.col(value).isNotNull()).select(*groups, value)
    pos = {name: F.lit(1.0) + F.lit(p) * (F.col("n") - 1) for name, p in probs.items()}
    margin = 3 / SKETCH_ACCURACY
    while True:
        cells = _counted_cells(vals, groups, value, probs, margin)
        aggs, missed = [F.first("n").alias("n")], F.lit(False)
        for name in probs:
            for end, rank in (("lo", F.floor(pos[name])), ("hi", F.ceil(pos[name]))):
                here = (F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_c"))
                missed = missed | (here & F.col("_gap"))
                aggs.append(F.max(F.when(here, F.col("_v"))).alias(f"_{name}_{end}"))
            aggs.append(F.first((pos[name] - F.floor(pos[name])).cast("decimal(20,10)")).alias(f"_{name}_f"))
        found = stored(cells.groupBy(*groups).agg(*aggs, F.max(missed).alias("_missed")))
        if found.filter("_missed").isEmpty():
            break
        margin *= 30
    return found.select(*groups, "n", *[
        (F.col(f"_{name}_lo") + F.col(f"_{name}_f") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")))
        .alias(name) for name in probs])
