"""Find passages of evaluation benchmarks in training documents.

A copy of an item that is similar enough leaves a stretch of its words
unchanged, whose length follows from the item's.  Every item is covered by word
windows of about two thirds of that stretch, each with a SimHash fingerprint.  A
document is cut into windows of the same sizes, at steps so short that the
stretch holds one of them whole, so no altered copy is missed.  An
index over quarters of the fingerprint finds every item window within
``RADIUS`` bits: if at most seven bits differ, some quarter differs in at most
one.  The passage around each hit is then compared with the item exactly, by
its counted five-word shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.words import shingles, text_hashes, word_chunks

SHINGLE_WORDS, SIMILARITY = 5, 0.8
RADIUS, QUARTERS = 7, 4
#: Words of benchmark text that one pass over the documents compares; a larger benchmark takes more passes.
PASS_WORDS = 200_000

#: The eight bits of every byte value as eight 16-bit counts.
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int16).view(np.uint64)
_FLIPS = np.concatenate([[0], 1 << np.arange(16)]).astype(np.uint16)


def unchanged_words(words: int) -> int:
    """How many successive words of an item every copy of at least ``SIMILARITY`` keeps.

    With s shingles, such a copy lacks at most s / 9 of them.  A changed, added or
    missing word takes four of them at least and brings four or five others, so at most
    s / 40 such places part the remaining ones.
    """
    made = words - SHINGLE_WORDS + 1
    return words if made < 1 else (made - made // 9) // (made // 40 + 1) + SHINGLE_WORDS - 1


def window_size(words: int) -> int:
    """Window length for an item: the largest of the sizes 1, 2, 3, ..., each about a sixth more, within 2/3 of its unchanged words."""
    size, most = 1, max(1, unchanged_words(words) * 2 // 3)
    while (larger := max(size + 1, size * 7 // 6)) <= most:
        size = larger
    return size


def fingerprints(words: np.ndarray, size: int, starts: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """SimHash of the ``size`` words from each start: every bit is the majority of that bit in the words' hashes."""
    sums = bit_sums(words) if sums is None else sums
    ones = (sums[starts + size] - sums[starts]).view(np.int16)
    return np.packbits(ones > size // 2, axis=1).view(np.uint64).ravel()


def bit_sums(words: np.ndarray) -> np.ndarray:
    """Running count of ones in each of the 64 bit positions, four counts to a 64-bit number.

    Differences are right for windows below 32,768 words, even where a count
    has run over into its neighbour.
    """
    sums = np.zeros((len(words) + 1, 16), np.uint64)
    np.cumsum(_ONES[words.view(np.uint8)].reshape(-1, 16), axis=0, out=sums[1:])
    return sums


def row_shingles(words: np.ndarray, span: int) -> list[int]:
    return shingles(words, np.array([0, len(words)]), span)[0].tolist() if span else []


class _Index:
    """Item windows by size, found through any quarter of their fingerprints."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.words = [text_hashes(text) for _, text in items]
        self.spans = [min(len(w), SHINGLE_WORDS) for w in self.words]
        self.grams = [Counter(row_shingles(w, span)) for w, span in zip(self.words, self.spans)]
        by_size: dict[int, list[int]] = {}
        for i, w in enumerate(self.words):
            if len(w):
                by_size.setdefault(window_size(len(w)), []).append(i)
        self.sizes = {}
        for size, members in by_size.items():
            prints, owner, offset = [], [], []
            for i in members:
                at = np.arange(len(self.words[i]) - size + 1)
                prints.append(fingerprints(self.words[i], size, at))
                owner.append(np.full(len(at), i))
                offset.append(at)
            prints, owner, offset = map(np.concatenate, (prints, owner, offset))
            quarters = prints.view(np.uint16).reshape(-1, QUARTERS)
            tables = []
            for q in range(QUARTERS):
                value = (quarters[:, q][:, None] ^ _FLIPS).ravel()
                order = np.argsort(value, kind="stable")
                tables.append((order // len(_FLIPS), np.searchsorted(value[order], np.arange(65537))))
            step = min(unchanged_words(len(self.words[i])) for i in members) - size + 1
            self.sizes[size] = (step, prints, owner, offset, tables)

    def hits(self, words: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int, int]]:
        """``(row, item, start)`` of passages that may be the item; ``start`` counts words from the row's first."""
        found: set[tuple[int, int, int]] = set()
        if not len(words):
            return found
        sums = bit_sums(words)
        row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for size, (step, prints, owner, offset, tables) in self.sizes.items():
            starts = np.arange(0, len(words) - size + 1, step)
            starts = starts[row_of[starts] == row_of[starts + size - 1]]
            if not len(starts):
                continue
            own = fingerprints(words, size, starts, sums)
            quarters = own.view(np.uint16).reshape(-1, QUARTERS)
            for q, (entries, first) in enumerate(tables):
                low, high = first[quarters[:, q]], first[quarters[:, q].astype(np.int64) + 1]
                window = np.repeat(np.arange(len(own)), high - low)
                entry = entries[np.arange(len(window)) + np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)]
                near = np.bitwise_count(own[window] ^ prints[entry]) <= RADIUS
                for w, e in zip(window[near], entry[near]):
                    row = row_of[starts[w]]
                    found.add((int(row), int(owner[e]), int(starts[w] - offset[e] - offsets[row])))
        return found

    def similarity(self, item: int, grams: list[int], start: int) -> tuple[float, int, int]:
        """Weighted Jaccard similarity of item and passage, with the passage's start and length.

        ``grams`` are a text's shingles, each as long as the item's.
        The passage runs from the first to the last shingle that it shares
        with the item, so a word glued to its edge doesn't count against it.
        Added and missing words move its ends, so a wider passage is tried as well.
        """
        own, size, span = self.grams[item], len(self.words[item]), self.spans[item]
        best = (0.0, start, 0)
        for more in (size // 8 + 1, 0):
            first = max(0, start - more)
            part = grams[first:max(first, start + size + more - span + 1)]
            shared = [k for k, g in enumerate(part) if g in own]
            if len(shared) < SIMILARITY * own.total():  # too few in the wider passage are too few in any
                break
            passage = Counter(part[shared[0]:shared[-1] + 1])
            common = (passage & own).total()
            found = (common / (passage.total() + own.total() - common), first + shared[0],
                     shared[-1] + span - shared[0])
            best = max(best, found, key=lambda f: f[0])
        return best


def _scan(items: list[tuple[int, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(items)
        for batch in batches:
            out = []
            for first, _, words, offsets in word_chunks(batch.column(1)):
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                grams = {}
                for row, item, start in sorted(index.hits(words, offsets)):
                    key = row, index.spans[item]
                    if key not in grams:
                        grams = {key: row_shingles(words[offsets[row]:offsets[row + 1]], index.spans[item])}
                    found = index.similarity(item, grams[key], start)
                    if found[0] >= SIMILARITY and found[0] > best.get((row, item), (0.0,))[0]:
                        best[row, item] = found
                out += [(batch.column(0)[first + row].as_py(), index.ids[item], *found) for (row, item), found in best.items()]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "item_id", "similarity", "start_word", "n_words"])

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that the document holds.

    Columns: ``doc_id, item_id, similarity, start_word, n_words`` (the most
    similar passage, the earlier of equal ones).  A benchmark of up to
    ``PASS_WORDS`` words travels to the tasks whole; a larger one is cut into
    such parts, each compared with all documents.  Null and empty texts match
    nothing; of items with fewer than five words all words must match.
    Repeated rows are reported each.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("words")).where("trim(words) <> ''")
    words = items.agg(F.coalesce(F.sum(F.size(F.split("words", r"\s+"))), F.lit(0))).first()[0]
    parts = max(1, -(-words // PASS_WORDS))
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, item_id long, similarity double, start_word long, n_words long"
    return reduce(DataFrame.unionAll, (
        plain.mapInArrow(_scan([tuple(r) for r in items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == k).collect()]), schema)
        for k in range(parts)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id are judged as one document."""
    from loanscope.llm.tables import stored

    leaked = stored(benchmark_passages(docs, benchmark, doc_id, text).select(F.col("doc_id").alias("leaked_id")).distinct())
    return docs.join(leaked, docs[doc_id].cast("long").eqNullSafe(leaked["leaked_id"]), "left_anti")
