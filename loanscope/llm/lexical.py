"""Ranked lexical search over an index whose documents are grouped by length.

A term's impact on a score depends on how often a document holds it and on the
document's normaliser ``m``, a whole number that grows with its length.  The
index keeps documents of equal ``m`` together, a stratum, with each term's
postings ordered by frequency.  An impact is then computed once per frequency in
a stratum, and the highest one bounds what any document of the stratum can score.
A search visits strata from the highest bound down and ends where no bound can
reach the results that it has.  It finds exactly the documents a full ranking would.

Postings are dealt by document into shards of bounded size, each searched for
blocks of queries; only the best of each shard are compared at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.tables import stored
from loanscope.llm.words import mix, word_chunks

#: Postings that one task searches at a time, and query terms that it searches for.
SHARD_POSTINGS, BLOCK_TERMS = 1_000_000, 20_000
# A term is a run of ASCII letters, digits and any characters beyond ASCII.
_GAPS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, terms, offsets in word_chunks(batch.column(1), _GAPS):
            lengths = np.diff(offsets)
            row = np.repeat(np.arange(stop - start), lengths)
            _, first, times = np.unique(mix(terms + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_counts=True)
            rows = np.concatenate([row[first], np.arange(stop - start)])
            held = np.concatenate([terms[first].view(np.int64), np.zeros(stop - start, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows + start)), pa.array(held, mask=np.arange(len(rows)) >= len(first)),
                 pa.array(np.concatenate([times, lengths]))], names=["id", "term", "times"])


def term_counts(rows: DataFrame) -> DataFrame:
    """``id, term, times`` of whole texts, ``rows`` being ids and texts: a row per distinct term, and one without a term for all.

    Terms are 64-bit hashes; A-Z count as a-z.
    """
    return rows.mapInArrow(_counted, f"id {rows.dtypes[0][1]}, term long, times long")


@dataclass
class Index:
    """Postings (doc_id, m, term, tf, shard), terms with their weights, and the number of shards."""

    postings: DataFrame
    weights: DataFrame
    shards: int


def build_index(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Index:
    """Index the whole texts of all documents for the given ``terms`` (one column ``term``, distinct).

    Lengths and document counts cover every term of every document.  Rows that
    share an id count as parts of one document; rows without an id are left out.
    """
    counts = term_counts(docs.where(F.col(doc_id).isNotNull()).select(doc_id, text))
    wanted = terms.withColumn("wanted", F.lit(True))
    found = stored(counts.join(wanted, "term", "left").where("term is null or wanted").select(F.col("id").alias("doc_id"), "term", "times"))
    lengths = found.where("term is null").groupBy("doc_id").agg(F.sum("times").alias("length")).where("length > 0")
    documents, total = lengths.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    m = F.lit(25) + F.expr(f"(75 * length * {documents}L) div {max(total, 1)}L")
    postings = stored(found.where("term is not null").join(lengths, "doc_id")
                      .groupBy("doc_id", m.alias("m"), "term").agg(F.sum("times").alias("tf")))
    frequencies = postings.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(F.lit(1000.0) * F.ln(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    shards = max(1, math.ceil(postings.count() / SHARD_POSTINGS))
    return Index(postings.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))),
                 stored(frequencies.select("term", weight.alias("weight"))), shards)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Strata:
    """A shard's postings: by term, then stratum, then frequency.  A cell is one term in one stratum."""

    def __init__(self, postings: pa.Table, terms: pa.Array):
        term = pc.index_in(postings["term"], value_set=terms).to_numpy()
        m, tf = postings["m"].to_numpy(), postings["tf"].to_numpy()
        normalisers, stratum = np.unique(m, return_inverse=True)
        order = np.lexsort((tf, stratum, term))
        term, stratum, m, tf = term[order], stratum[order], m[order], tf[order]
        self.ids = postings["doc_id"].to_numpy()[order]
        self.count = len(normalisers)
        changes = np.diff(term) | np.diff(stratum)
        self.starts = np.flatnonzero(np.concatenate([[True], changes != 0]))
        self.sizes = np.diff(np.append(self.starts, len(tf)))
        # One impact per frequency in a stratum; it grows with the frequency.
        levels, level = np.unique(np.stack([m, tf]), axis=1, return_inverse=True)
        self.impact = ((1_000_000_000 * levels[1]) // (1000 * levels[1] + 8 * levels[0]))[level.reshape(-1)]
        self.stratum = stratum[self.starts]
        self.highest = self.impact[self.starts + self.sizes - 1]
        self.term_cells = np.searchsorted(term[self.starts], np.arange(len(terms) + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``most`` best documents for weighted terms, best first, ties by id."""
        width = self.term_cells[terms + 1] - self.term_cells[terms]
        cells, weight = _spans(self.term_cells[terms], width), np.repeat(weights, width)
        bounds = np.zeros(self.count, np.int64)
        np.add.at(bounds, self.stratum[cells], weight * self.highest[cells])
        visits = np.argsort(-bounds, kind="stable")
        place = np.empty(self.count, np.int64)
        place[visits] = np.arange(self.count)
        turn = place[self.stratum[cells]]
        ids, scores, at, step = self.ids[:0], np.zeros(0, np.int64), 0, 8
        while at < self.count:
            limit = bounds[visits[at]]
            if limit <= 0 or (len(ids) == most and limit < scores[-1]):
                break
            now = (turn >= at) & (turn < at + step)
            rows = _spans(self.starts[cells[now]], self.sizes[cells[now]])
            docs, which = np.unique(self.ids[rows], return_inverse=True)
            added = np.zeros(len(docs), np.int64)
            np.add.at(added, which, np.repeat(weight[now], self.sizes[cells[now]]) * self.impact[rows])
            ids, scores = np.concatenate([ids, docs[added > 0]]), np.concatenate([scores, added[added > 0]])
            best = np.lexsort((ids, -scores))[:most]
            ids, scores, at, step = ids[best], scores[best], at + step, step * 2
        return ids, scores


def search(index: Index, queries: DataFrame, most: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: each query's ``most`` best documents with a score above 0, ties to the smaller id.

    ``queries`` has ``item_id``, ``term`` and ``times``, how often the query repeats the term.
    """
    weighted = stored(queries.join(index.weights, "term").select("item_id", "term", (F.col("times") * F.col("weight")).alias("weight")))
    blocks = max(1, math.ceil(weighted.count() / BLOCK_TERMS))
    asked = weighted.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    wanted = asked.select("term", F.col("block").alias("part")).distinct()
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(index.shards - 1).cast("long"))))
    item_type, doc_type = dict(queries.dtypes)["item_id"], dict(index.postings.dtypes)["doc_id"]

    def best(postings: pa.Table, asked: pa.Table) -> pa.Table:
        results = []
        if postings.num_rows and asked.num_rows:
            terms = pc.unique(asked["term"])
            strata = Strata(postings, terms)
            asked = asked.sort_by("item_id")
            numbers, weights = pc.index_in(asked["term"], value_set=terms).to_numpy(), asked["weight"].to_numpy()
            items, first = np.unique(asked["item_id"].to_numpy(), return_index=True)
            for item, start, end in zip(items, first, [*first[1:], len(numbers)]):
                ids, scores = strata.search(numbers[start:end], weights[start:end], most)
                results.append(pa.table({"item_id": np.full(len(ids), item), "doc_id": ids, "score": scores}))
        empty = pa.table({"item_id": asked["item_id"][:0], "doc_id": postings["doc_id"][:0], "score": pa.array([], pa.int64())})
        return pa.concat_tables(results) if results else empty

    found = (index.postings.join(wanted, "term").groupBy("shard", "part").cogroup(everywhere.groupBy("shard", "block"))
             .applyInArrow(best, f"item_id {item_type}, doc_id {doc_type}, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def query_terms(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, term, times`` of every item.  Repeated rows count once; different texts under one id form one query."""
    return (term_counts(items.where(F.col(item_id).isNotNull()).select(item_id, text).distinct()).where("term is not null")
            .groupBy(F.col("id").alias("item_id"), "term").agg(F.sum("times").alias("times")))


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Items and documents without a term, null and empty texts among them, have
    no results.  Other columns are left out.  ``rank`` counts from 1.
    """
    queries = stored(query_terms(items))
    return search(build_index(docs, queries.select("term").distinct()), queries, most)
