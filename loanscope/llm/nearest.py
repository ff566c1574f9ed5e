"""Approximate nearest neighbours with a forest of sorted hash strings.

Rows are dealt to blocks of bounded size.  In a block, each tree hashes every
vector to a string of ``BITS`` signs of random projections and keeps the
strings sorted, so all strings with a common prefix lie side by side.  A query
descends every tree to its longest matching prefix, then goes up in all trees
at once, one bit at a time, until enough rows share its prefixes in some tree.
Those rows are compared exactly.  Every query visits every block, so the work
of a block is bounded and nothing depends on how vectors cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 32, 32
#: Share of a block's rows that must be candidates before a query stops going up.
#: Vectors without any clusters need this much for nine of ten neighbours; clustered ones need less.
SHARE = 0.6
BLOCK_ROWS, QUERY_ROWS = 50_000, 10_000


class HashForest:
    """Sorted hash strings of one block of vectors, for largest inner products."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        # One more coordinate gives all rows the same length, so that nearness by angle is nearness by inner product.
        level = np.column_stack([vectors, np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))])
        self.planes = np.random.default_rng(seed).normal(size=(TREES, level.shape[1], BITS))
        hashes = [self._strings(level, planes) for planes in self.planes]
        self.order = [np.argsort(h, kind="stable") for h in hashes]
        self.sorted = [h[o] for h, o in zip(hashes, self.order)]

    @staticmethod
    def _strings(level: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(level @ planes > 0, axis=1).view(">u4").ravel().astype(np.int64)

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Mask of at least ``least`` rows that share the longest prefixes with ``query``."""
        strings = np.einsum("d,tdb->tb", np.append(query, 0.0), self.planes) > 0
        own = np.packbits(strings, axis=1).view(">u4").ravel().astype(np.int64)
        found = np.zeros(len(self.vectors), bool)
        for free in range(BITS + 1):
            low = own >> free << free
            places = [(int(np.searchsorted(s, a)), int(np.searchsorted(s, a + (1 << free)))) for s, a in zip(self.sorted, low)]
            if sum(b - a for a, b in places) < least:
                continue
            for order, (a, b) in zip(self.order, places):
                found[order[a:b]] = True
            if np.count_nonzero(found) >= least:
                break
        return found


def _search(k: int, share: float):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
            forest = HashForest(vectors)
            least = min(len(ids), max(int(share * len(ids)), 25 * k))
            for query_id, query in zip(queries["query_id"], queries["vector"]):
                query = np.asarray(query, np.float64)
                near = np.flatnonzero(forest.candidates(query, least) & (ids != query_id))
                if not len(near):
                    continue
                rough = vectors[near] @ query
                if len(near) > k:
                    limit = np.partition(rough, len(near) - k)[len(near) - k]
                    near = near[rough >= limit - 1e-9 * max(1.0, abs(limit))]
                # Summed row by row in one order, so that equal vectors have equal scores.
                score = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
                    share: float = SHARE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Both tables have ids and vectors in the columns named.  Returns ``query_id,
    rank, vec_id, score``, ranks from 1, ties to the smaller id.  A query is no
    neighbour of its own id.  Null, empty and zero vectors, and those with null
    or non-finite components, take no part; vectors are compared with those of
    their own length only.
    """
    def usable(df: DataFrame, name: str) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(vec_id).cast("long").alias(name), F.col(vector).cast("array<double>").alias("vector"))
                .where(F.col(name).isNotNull() & finite & F.exists("vector", lambda x: x != 0))
                .withColumn("length", F.size("vector")))

    rows, asked = usable(vectors, "vec_id"), usable(queries, "query_id")
    blocks, parts = max(1, -(-rows.count() // BLOCK_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"))
    posed = asked.select("*", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"), every(blocks).alias("block"))
    key = ["length", "block", "part"]
    found = dealt.groupBy(*key).cogroup(posed.groupBy(*key)).applyInPandas(_search(k, share), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
