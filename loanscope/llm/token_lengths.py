"""An exact histogram of encoded document lengths, and the totals it answers for every context limit."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.bpe import PIECES
from loanscope.llm.tables import stored

#: Lengths that are summed together before the running sums over the histogram.
SPAN = 1024
_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(ranks: bytes, key: str) -> tiktoken.Encoding:
    if key not in _encodings:
        pairs = map(bytes.split, ranks.splitlines())
        _encodings[key] = tiktoken.Encoding(key, pat_str=PIECES, special_tokens={},
                                            mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
    return _encodings[key]


def encoded_lengths(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``n_tokens`` of every text, one row each; a null text has none."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    key = os.path.basename(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, key)
        for batch in batches:
            sizes = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], names=["n_tokens"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs in ``lengths(n_tokens)``, answering for a context limit of that length.

    * ``n_docs``: documents of exactly this length; ``docs_up_to``: of at most
      this length; ``docs_longer``: of more, which the limit would cut;
    * ``quantile``: share of documents up to this length;
    * ``tokens``: tokens of all documents; ``tokens_kept``: of all documents
      after cutting each to this length; ``tokens_cut``: the rest.

    Between two lengths of the table, ``tokens_kept`` grows by ``docs_longer``
    per token, so the table answers for every limit.  An empty input gives an
    empty table.
    """
    # Used twice below, and small; the texts behind it are encoded once.
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    counts = counts.withColumn("span", F.floor(F.col("n_tokens") / SPAN))
    # Running sums in two steps: over whole spans of lengths, then inside each span.
    spans = counts.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t"))
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = spans.select("span", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in "dt"],
                         *[F.sum(c).over(whole).alias(f"{c}_all") for c in "dt"])
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("d_later")
    tokens = F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0)) + F.col("t_later")
    cut = F.col("above") - F.col("n_tokens") * F.col("docs_longer")
    return (counts.join(spans, "span").withColumns({"docs_longer": docs, "above": tokens})
            .select("n_tokens", "n_docs", (F.col("d_all") - F.col("docs_longer")).alias("docs_up_to"), "docs_longer",
                    (1 - F.col("docs_longer") / F.col("d_all")).alias("quantile"), F.col("t_all").alias("tokens"),
                    (F.col("t_all") - cut).alias("tokens_kept"), cut.alias("tokens_cut")))
