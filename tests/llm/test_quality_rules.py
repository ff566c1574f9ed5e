"""The rule ledger on made-up texts, against plain counting."""

import random
import re

import pytest

from loanscope.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = ["".join(rng.choice(["one", "two", "Two", "drei", "#", "<b>", "…"]) + rng.choice(" \n\t") for _ in range(rng.randrange(1, 150)))
            for _ in range(60)]
    prose = " ".join(f"word{i}" for i in range(200))
    return [*made, None, "", " \n ", "same line\nsame line\n\nsame line", prose, prose, prose + " # * $ % & | < > " * 5, "long " * 200_000]


def test_ledger_and_policies(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, failed int")
    ledger = rules.rule_ledger(docs).cache()
    rows = {r.doc_id: r for r in ledger.select("*", rules.passes("base").alias("base"), rules.passes("web-1").alias("web")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1]):
        r = rows[i]
        n, _, _, _, again = found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == counted(text)
        assert r.base == (n >= 50 and 100 * again <= 50 * n)
        assert r.base or not r.web
    assert rows[len(texts) - 1].n_repeat_words == 200_000
    assert rows[60].failed == rules.bits(("few words",)) and rows[64].web and not rows[66].web

    # What a rule adds is what the policy would keep without it.
    table = {r.rule: r for r in rules.ablation(ledger, "web-1").collect()}
    for name in rules.RULES:
        others = rules.bits(tuple(n for n in rules.RULES if n != name))
        assert table[name].n_failed == sum(bool(r.failed & rules.bits((name,))) for r in rows.values())
        assert table[name].n_alone == sum(not r.web and not r.failed & others for r in rows.values())


def test_no_documents(spark):
    ledger = rules.rule_ledger(spark.createDataFrame([], "doc_id string, text string"))
    assert ledger.count() == 0 and rules.ablation(ledger, "base").count() == 0
