"""Quality rules for documents, each evaluated once and kept as one bit per document.

The ledger holds every document's measurements and a number whose bit i says
that rule i failed.  A policy is a choice of rules: applying one, comparing two,
or asking what a rule adds to the others reads the ledger alone, never a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LETTER = re.compile(r"[^\W\d_]")
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words", "n_cut_lines")

#: What makes a document fail, by name.  A rule's place is its bit: append new rules, never reorder or reuse old ones.
RULES: dict[str, Column | str] = {
    "few words": "n_words < 50",
    "repeated passages": "100 * n_repeat_words > 50 * n_words",
    "short words": "word_chars < 2 * n_words",
    "long words": "word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "100 * n_dup_lines > 50 * n_lines",
    "few letters": "100 * n_letter_words < 70 * n_words",
    "cut lines": "100 * n_cut_lines > 30 * n_lines",
}

#: Policies by version.  A published version keeps its rules, so that old decisions can be repeated.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few words", "repeated passages"),
    "web-1": tuple(RULES),
}


def repeated_words(words: list[str]) -> int:
    """Words inside runs of three words that occur twice or more, all occurrences included."""
    if len(words) < 4:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 1_000_000:  # keeps the product below within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, run, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[run] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The text's ``MEASURES``.  Lines are counted if they hold a word."""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words), sum(1 for word in words if _LETTER.search(word)),
            sum(line.rstrip().endswith(("...", "…")) for line in lines))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([measure(text.as_py() or "") for text in batch.column(1)], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], names=["doc_id", *MEASURES])


def bits(names: tuple[str, ...]) -> int:
    """The number with the bits of the named rules set."""
    places = list(RULES)
    return sum(1 << places.index(name) for name in names)


def rule_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, its ``MEASURES`` and ``failed``, the bits of the rules that it fails: one row per input row.

    Whole texts are read.  A null or empty text has no words and fails "few
    words" alone.  Repeated ids keep a row each; other columns are left out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = ", ".join([f"doc_id {dict(rows.dtypes)['doc_id']}", *[f"{m} long" for m in MEASURES]])
    failed = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return rows.mapInArrow(_measured, schema).withColumn("failed", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that fail it alone.

    Without a rule, the policy would keep the documents that fail it alone.
    Documents are first counted by their failed bits, so that few rows are
    left however many documents there are.
    """
    chosen = F.lit(bits(POLICIES[policy]))
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(chosen).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bits((name,))).cast("long").alias("bit"))
                                for name in POLICIES[policy]]))
    return (patterns.select("failed", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_alone")))
