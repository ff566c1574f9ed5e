"""Prepare a text corpus for training: reject poor documents, cut boilerplate lines, keep one document of each group of
near copies, take out documents that hold benchmark items, and encode what is left.

Run it on a folder with the tables ``documents``, ``labels`` and ``benchmark``::

    spark-submit --py-files loanscope.zip corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm import bpe, decontamination, near_duplicates, quality, site_lines
from loanscope.llm.tables import stored, table


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is within their language's threshold."""
    return quality.judge_quality(docs, table(spark, folder, "labels")).where("accepted").select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur over their site; ``n_chars`` follows the text."""
    cut = site_lines.drop_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.  Rows without an id stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = stored(groups.where("not kept").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def take_out_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, in place of its text, and whether they decode to exactly that text.

    Columns of the same names as the new ones are replaced.
    """
    encoded = bpe.encode_documents(docs)
    kept = [c for c in docs.columns if c not in ("text", "token_ids", "n_tokens", "round_trip")]
    return encoded.select(*kept, "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality", accept_quality),
    ("boilerplate lines", cut_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", take_out_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
