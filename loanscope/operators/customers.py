"""Recognise customers registered more than once and bring their rows under one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators.common import stored


def _to_the_end(moves: DataFrame) -> DataFrame:
    """Follow the parents in ``moves`` (id, parent) to the end of each chain."""
    while True:
        onward = moves.select(F.col("id").alias("parent"), F.col("parent").alias("onward"))
        longer = stored(moves.join(onward, "parent", "left").select("id", F.coalesce("onward", "parent").alias("parent"), F.col("onward").isNotNull().alias("moved")))
        moves = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return moves


def linked_by_keys(keys: DataFrame) -> DataFrame:
    """``id, master`` of every id in ``keys`` (id, key) that is linked to a smaller one, where master is the smallest.

    Ids are linked if they share a key, directly or through others.  Each
    round moves ids to the smallest id they share a key with and keeps only
    keys that still hold several, so the work shrinks to the linked rows.
    """
    found, links = None, keys
    while True:
        shared = links.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").drop("high")
        links = stored(links.join(shared, "key"))
        moves = links.groupBy("id").agg(F.min("low").alias("parent")).where("parent < id")
        if links.isEmpty():
            return keys.select("id", F.col("id").alias("master")).limit(0) if found is None else found
        moves = _to_the_end(stored(moves))
        links = links.join(moves, "id", "left").select(F.coalesce("parent", "id").alias("id"), "key").distinct()
        latest = moves.select("id", F.col("parent").alias("master"))
        if found is not None:
            again = moves.select(F.col("id").alias("master"), "parent")
            latest = latest.unionByName(found.join(again, "master", "left").select("id", F.coalesce("parent", "master").alias("master")))
        found = stored(latest)


def same_customers(customers: DataFrame) -> DataFrame:
    """Per customer row its master key and how many rows share it.

    Rows are the same customer if they share ``customer_id`` or the digits of
    ``national_id``, directly or through others.
    """
    digits = F.nullif(F.regexp_replace("national_id", "[^0-9]", ""), F.lit(""))
    both = F.array(F.concat(F.lit("customer "), "customer_id"), F.concat(F.lit("national "), digits))
    keys = customers.select(F.col("sk_customer").alias("id"), F.explode(both).alias("key")).where("key is not null")
    linked = linked_by_keys(keys)
    sizes = linked.groupBy(F.col("master").alias("master_customer")).agg((F.count("*") + 1).alias("n"))
    return (customers.select("sk_customer").join(linked.withColumnRenamed("id", "sk_customer"), "sk_customer", "left")
            .select("sk_customer", F.coalesce("master", "sk_customer").alias("master_customer")).join(sizes, "master_customer", "left")
            .select("sk_customer", "master_customer", F.coalesce("n", F.lit(1).cast("long")).alias("registrations")))


def merged_customers(customers: DataFrame, same: DataFrame) -> DataFrame:
    """One row per customer: in each column the first value known, by ascending key."""
    firsts = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("sk_customer"))).alias(c) for c in customers.columns if c != "sk_customer"]
    merged = customers.join(same.select("sk_customer", "master_customer"), "sk_customer").groupBy("master_customer").agg(*firsts)
    return merged.withColumnRenamed("master_customer", "sk_customer").select(customers.columns)


def with_master_keys(facts: DataFrame, same: DataFrame) -> DataFrame:
    """``facts`` with each customer's master key.  Keys that are NULL or unknown stay."""
    moved = same.where("master_customer <> sk_customer").select("sk_customer", "master_customer")
    return (facts.join(moved, "sk_customer", "left").withColumn("sk_customer", F.coalesce("master_customer", "sk_customer"))
            .select(facts.columns))
