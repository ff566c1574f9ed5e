"""Near-duplicate documents: MinHash bands, odd sketches, and a check on whole shingle sets.

1. Every text becomes a set of word shingles, a MinHash sample of it, and an
   odd sketch: a bitmap that holds the parity of the samples hashed to each
   bit.  Texts with equal sets form a class that goes on as one document.
2. Classes that share a band of samples are candidates.  The number of bits in
   which two odd sketches differ estimates their similarity; pairs clearly
   below the threshold are dropped.  What remains joined is a candidate group.
3. The sets of a candidate group meet in one task, or block by block if they
   are large, where similarities are computed exactly.  Only links that join
   two parts leave the task, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.components import connected_components
from loanscope.llm.tables import sorted_runs, stored
from loanscope.llm.words import distinct, mix, shingles, word_chunks

BANDS, ROWS = 24, 5
SKETCH_BITS = 512
#: Standard errors by which an estimate may fall short of the threshold.
SLACK = 3.5
#: Rows of one band's bucket that are compared at once.
BUCKET_ROWS = 20_000
#: Shingles of a candidate group that one task compares at once.
BLOCK_SHINGLES = 4_000_000

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1 << 63, size=(BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _rng.integers(1 << 63, size=(BANDS * ROWS, 1), dtype=np.uint64)


def _sketches(size: int):
    """Arrow function: ``(doc_id, text)`` to set size, set key, band keys and odd sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, words, offsets in word_chunks(batch.column(1)):
                grams, starts = shingles(words, offsets, size)
                n = stop - first
                counts, keys = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
                samples = np.zeros((n, BANDS * ROWS), np.uint64)
                for i in range(n):
                    own = distinct(grams[starts[i]:starts[i + 1]])
                    counts[i] = len(own)
                    if len(own):
                        keys[i] = own.sum(dtype=np.uint64), mix(own + np.uint64(1)).sum(dtype=np.uint64)
                        for at in range(0, len(own), 4096):
                            low = ((own[at:at + 4096] * _FACTORS + _SALTS) >> np.uint64(32)).min(axis=1)
                            samples[i] = low if at == 0 else np.minimum(samples[i], low)
                bands = np.zeros((n, BANDS), np.uint64)
                for r in range(ROWS):
                    bands = mix(bands + samples[:, r::ROWS] + np.uint64(r + 1))
                bits = np.zeros((n, SKETCH_BITS), np.uint8)
                place = (mix(samples + _SALTS.T) % np.uint64(SKETCH_BITS)).astype(np.int64)
                np.add.at(bits, (np.arange(n)[:, None], place), 1)
                packed = np.packbits(bits & 1, axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(counts),
                    pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                    pa.array([row.tobytes() for row in packed], pa.binary())],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "sketch"])

    return run


def _difference_limit(threshold: float) -> int:
    """Most bits in which sketches of texts at ``threshold`` differ, but for ``SLACK`` standard errors."""
    samples = BANDS * ROWS
    similarity = threshold - SLACK * (threshold * (1 - threshold) / samples) ** 0.5
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * samples * (1 - similarity)))
    return int(expected + SLACK * (expected / 2) ** 0.5)


def _forest(n: int, near) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest; ``near(i, rest)`` tells which of ``rest`` are linked with ``i``."""
    rest = np.arange(n)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            hit = near(node, rest)
            for other in rest[hit]:
                yield node, other
            queue.extend(rest[hit])
            rest = rest[~hit]


def _candidate_links(limit: int):
    """Arrow function over rows sorted by bucket: links between classes whose sketches are close."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, key = None, None
        for rows, whole in sorted_runs(batches, ["band", "bucket"], BUCKET_ROWS):
            ids = rows.column("doc_id").to_numpy()
            band, bucket = rows.column("band").to_numpy(), rows.column("bucket").to_numpy()
            out: list[tuple[int, int]] = []
            if not whole and key != (band[0], bucket[0]):
                hub, key = ids[0], (band[0], bucket[0])
            if key is not None:
                # A bucket too large to compare at once stays together; the exact check splits it.
                same = (band == key[0]) & (bucket == key[1])
                out += [(hub, x) for x in ids[same] if x != hub]
                rows, ids, band, bucket = rows.filter(pa.array(~same)), ids[~same], band[~same], bucket[~same]
            if len(ids):
                bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
                edge = np.flatnonzero((band[1:] != band[:-1]) | (bucket[1:] != bucket[:-1])) + 1
                starts, stops = np.concatenate([[0], edge]), np.concatenate([edge, [len(ids)]])
                pair = starts[stops - starts == 2]
                close = np.bitwise_count(bits[pair] ^ bits[pair + 1]).sum(axis=1) <= limit
                out += zip(ids[pair[close]], ids[pair[close] + 1])
                for a, b in zip(starts[stops - starts > 2], stops[stops - starts > 2]):
                    own = bits[a:b]
                    out += [(ids[a + i], ids[a + j]) for i, j in _forest(
                        b - a, lambda i, rest: np.bitwise_count(own[rest] ^ own[i]).sum(axis=1) <= limit)]
            if out:
                yield _pairs(out)

    return run


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _exact_links(size: int, percent: int):
    """Arrow function over texts sorted by group and block pair: links that hold on the whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sorted_runs(batches, ["component", "pair"], 1 << 62):
            group, pair = rows.column("component").to_numpy(), rows.column("pair").to_numpy()
            ids = rows.column("doc_id").to_numpy()
            sets: list[np.ndarray] = []
            for chunk in rows.column("text").chunks:
                for first, stop, words, offsets in word_chunks(chunk):
                    grams, starts = shingles(words, offsets, size)
                    sets += [distinct(grams[starts[i]:starts[i + 1]]) for i in range(stop - first)]
            edge = np.flatnonzero((group[1:] != group[:-1]) | (pair[1:] != pair[:-1])) + 1
            out: list[tuple[int, int]] = []
            for a, b in zip([0, *edge], [*edge, len(ids)]):
                out += [(ids[a + i], ids[a + j]) for i, j in _forest(b - a, _linked(sets[a:b], percent))]
            if out:
                yield _pairs(out)

    return run


def _linked(sets: list[np.ndarray], percent: int):
    lengths = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    # Numbers in place of hashes: a set is then marked in a table and the others are looked up in it.
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(int(numbers.max(initial=0)) + 1, bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        # Sizes alone rule out most texts that are not alike.
        low, high = np.minimum(lengths[rest], lengths[i]), np.maximum(lengths[rest], lengths[i])
        hit = 100 * low >= percent * high
        own = numbers[starts[i]:starts[i + 1]]
        marked[own] = True
        for at in np.flatnonzero(hit):
            j = rest[at]
            common = int(np.count_nonzero(marked[numbers[starts[j]:starts[j + 1]]]))
            hit[at] = 100 * common >= percent * (lengths[i] + lengths[j] - common)
        marked[own] = False
        return hit

    return near


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    have ``100 * intersection >= percent * union``; a component is named by its
    smallest id, whose document is kept.  Texts that are null, empty or without
    words are linked with nothing.  Rows with one id count as copies of one
    document each; only the columns named here are read, so others may have any
    name.  Rows without an id are left out.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    sketched = stored(plain.mapInArrow(
        _sketches(shingle_words),
        "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, sketch binary"))
    key = ["n_shingles", "key_a", "key_b"]
    classes = stored(sketched.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id")))

    heads = (sketched.where("n_shingles > 0").join(classes.select(*key, F.col("first_id").alias("doc_id")), [*key, "doc_id"], "left_semi")
             .dropDuplicates(["doc_id"]))
    buckets = heads.select("doc_id", "sketch", F.posexplode("bands").alias("band", "bucket"))
    links = (buckets.repartition("band", "bucket").sortWithinPartitions("band", "bucket", "doc_id")
             .mapInArrow(_candidate_links(_difference_limit(percent / 100)), "a long, b long"))
    groups = stored(connected_components(links))

    # A large group is cut into blocks, and every pair of blocks is compared in a task of its own.
    member = groups.join(heads.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    total = F.sum("n_shingles")
    blocks = member.groupBy("component").agg(
        F.when(total <= BLOCK_SHINGLES, 1).otherwise(F.ceil(2 * total / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (member.join(blocks, "component").withColumn("own", own)
             .select(F.col("node").alias("doc_id"), "component", F.explode(F.transform(
                 F.sequence(F.lit(0), F.col("blocks") - 1),
                 lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other))).alias("pair")))
    confirmed = (plain.dropDuplicates(["doc_id"]).join(dealt, "doc_id").repartition("component", "pair")
                 .sortWithinPartitions("component", "pair", "doc_id")
                 .select("component", "pair", "doc_id", "text")
                 .mapInArrow(_exact_links(shingle_words, percent), "a long, b long"))
    final = connected_components(confirmed).select(F.col("node").alias("first_id"), "component")
    named = classes.join(final, "first_id", "left").select(*key, F.coalesce("component", "first_id").alias("component_id"))
    result = sketched.join(named, key, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
