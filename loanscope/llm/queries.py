"""The corpus jobs over a data folder: each reads its tables whole and returns its full result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanscope.llm import (bpe, decontamination, html_text, lexical, near_duplicates, nearest, quality_rules,
                           recurrent, site_lines, warc)
from loanscope.llm import token_lengths as lengths
from loanscope.llm.tables import table
from loanscope.session import shared_dir


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that most pages of its site carry."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return site_lines.drop_boilerplate(docs)


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, at 85 percent of three-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, percent=85)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, with their places."""
    return decontamination.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    archives = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    index = warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.read_records(index, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of encoded document lengths with totals for every context limit."""
    return lengths.length_histogram(lengths.encoded_lengths(table(spark, folder, "documents")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a recurrent model and under word frequencies."""
    return recurrent.score_documents(table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements and failed rules, and whether the current policy keeps it."""
    ledger = quality_rules.rule_ledger(table(spark, folder, "documents"))
    return ledger.select("*", (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("web-1").alias("kept"))
