"""Ranked search on made-up texts, against scores of every document."""

import collections
import math
import random
import re

import pytest

from loanscope.llm import lexical

PLAIN = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(PLAIN))


def ranking(docs, items, most):
    held = {d: c for d, c in ((d, collections.Counter(terms(t))) for d, t in docs) if c}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    frequency = collections.Counter(t for c in held.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for d, c in held.items():
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            scores += [(-score, d)] if score > 0 else []
        rows += [(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["amber", "Brook", "cedar", "élan", "Élan", "ÉLAN", "x1", "naïve", "北京", "the", "The", "a_b", "\U0001f600"]
    docs = [(i, " ".join(rng.choice(words) + rng.choice([" ", ", ", "\x00", "\n"]) for _ in range(rng.randrange(1, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, docs[0][1]), (304, docs[0][1]), (305, "amber " * 100_000)]
    return docs, [(1, "amber amber cedar"), (2, "Élan naïve"), (3, None), (4, "unheard of"), (5, "the THE 北京 \U0001f600 brook x1")]


@pytest.mark.parametrize("postings, block", [(1_000_000, 20_000), (300, 2)])
def test_search_equals_full_ranking(spark, texts, monkeypatch, postings, block):
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    docs, items = texts
    got = lexical.rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, term int"),
                                 spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == ranking(docs, items, 10)


def test_empty_tables(spark, texts):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in zip(texts, ("doc_id long, text string", "item_id long, text string")))
    assert lexical.rank_documents(docs.where("false"), items).count() == 0
    assert lexical.rank_documents(docs, items.where("false")).count() == 0
