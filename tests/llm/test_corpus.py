"""Corpus operators on small made-up rows, odd ones included, against brute force, round trips and held-out text."""

import gzip
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanscope.llm import (bpe, decontamination, html_text, near_duplicates, nearest, recurrent, site_lines,
                           token_lengths, warc)
from loanscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PLAIN = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(PLAIN))


def prose(rng, n, vocabulary="amber brook cedar delta ember frost grove heath inlet jetty knoll larch".split()):
    """Made-up text: words drawn from a short list, many with a number behind them."""
    return " ".join(rng.choice(vocabulary) + (str(rng.randrange(40)) if rng.random() < 0.7 else "") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randrange(40, 120)), "en", f"site{i % 2}", 0) for i in range(60)]
    for i in range(60, 80):  # near copies: one or two words changed
        words = rows[i - 60][1].split()
        for _ in range(rng.randrange(1, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), "en", "site0", 0))
    rows += [(80, rows[0][1].upper(), "en", "site1", 0), (81, None, None, None, None), (82, "", "en", "site1", 0), (83, " \n\t ", "en", "", 0),
             (84, "Lone", "en", "site1", 0), (85, "lone", "de", "site0", 0), (86, prose(rng, 30_000), "en", "site0", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, size, percent):
    sets = {}
    for row in docs.collect():
        words = words_of(row.text)
        sets[row.doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    clashing = docs.withColumnsRenamed({"lang": "component", "source": "pair"})
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(clashing, size, percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == component
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert len(set(component.values())) < len(sets) - 15


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 100)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == whole


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_boilerplate_equals_plain_counting(spark):
    rng = random.Random(6)
    lines = [f"line {i}" for i in range(200)]
    weights = [1 / (1 + i) for i in range(200)]
    rows = [(i, "\n".join(rng.choices(lines, weights, k=rng.randrange(1, 12))), "en", f"site{i % 7 % 5}", 0) for i in range(400)]
    rows += [(400 + i, "only here\nfooter" + str(i), "en", "tiny", 0) for i in range(4)] + [(500, "x\n" * 50_000, "en", "tiny", 0)]
    pages = {}
    for _, text, _, site, _ in rows:
        pages.setdefault(site, set()).add(text)
    counts = {site: Counter(line for text in texts for line in set(text.split("\n")) if line) for site, texts in pages.items()}
    clashing = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"lang": "n_dropped", "n_chars": "site"})
    for r in site_lines.drop_boilerplate(clashing).collect():
        text, site = next((t, s) for i, t, _, s, _ in rows if i == r.doc_id)
        cut = {line for line, n in counts[site].items() if n >= 3 and n > 0.05 * len(pages[site])}
        assert r.text == "\n".join(line for line in text.split("\n") if line not in cut)
    assert "only here" not in {r.text for r in site_lines.drop_boilerplate(clashing).where("source = 'tiny'").collect()}


def test_frequent_words(spark):
    rng = random.Random(9)
    words = [(rng.randrange(-2 ** 63, 2 ** 63), rng.choice([1] * 50 + [2, 3, 9])) for _ in range(5000)]
    counts = spark.createDataFrame(words, "word long, n long")
    for most in (10, 500, 2000, 6000):
        got = [tuple(r) for r in recurrent.frequent_words(counts, most).collect()]
        assert got == sorted(words, key=lambda w: (-w[1], w[0]))[:most]


def test_articles_within_wrappers_and_broken_pages():
    assert html_text.main_text("<div class='content has-sidebar'><h1>Title</h1><p>Story text</p></div>") == "Title\nStory text"
    assert html_text.main_text("<form id='aspnetForm'><p>Story text</p></form>") == "Story text"
    assert html_text.main_text("<article><section id='search'>One</section><section id='navigation'>Two</section></article>") == "One\nTwo"
    assert html_text.main_text("A&<b>copy</b>") == "A&copy"
    began = time.monotonic()
    for piece in ("<a ", "<!", "<script ", '<a "', "</i><b>", "<b></p>"):
        html_text.main_text(piece * (500_000 // len(piece)))
    assert time.monotonic() - began < 60


def test_notices_repeated_inside_articles(spark):
    notice = "<div>Subscribe to our letter</div>"
    rows = [(i, f"https://a.example/{i}", f"<article><p>Story {i} is about something else</p>{notice}</article>") for i in range(20)]
    rows += [(100 + i, "https://b.example/", f"<article><p>Told again and again</p>{notice}</article>") for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert all(got[i] == f"Story {i} is about something else" for i in range(20))
    assert len(got) == 40 and got[100] == "Told again and again\nSubscribe to our letter"  # one page, however often it is repeated
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_site_lines(spark):
    rows = [(i, f"Read more\n\nown line {i}\n read more", "en", "a", 0) for i in range(30)]
    rows += [(100 + i, "A page that is copied often", "en", "a", 0) for i in range(30)]
    rows += [(200, "Read more\nelse", "en", "b", 0), (201, None, "en", None, 0)]
    got = {r.doc_id: r for r in site_lines.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3].text == "\nown line 3"
    assert got[110].text == rows[30][1] and got[110].n_dropped == 0
    assert got[200].text == "Read more\nelse" and got[201].text is None and got[201].n_lines == 0
    assert site_lines.drop_boilerplate(empty(spark)).count() == 0


def test_benchmark_passages(spark, docs):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate((15, 19, 38, 59, 300))] + [(7, None), (8, " "), (9, "two words")]
    texts = [(1000 + i, f"{prose(rng, 57 + i)} \"{text}\" {prose(rng, 33)}", "en", "x", 0) for i, text in items[:5]]
    changed = items[3][1].split()
    changed[1] = "other"
    texts.append((1010, prose(rng, 20) + " " + " ".join(changed), "en", "x", 0))
    all_docs = docs.unionAll(spark.createDataFrame(texts, SCHEMA))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(all_docs, benchmark).collect()}
    assert found == {(1000 + i, i) for i in range(5)} | {(1010, 3)}
    assert decontamination.without_leaks(all_docs, benchmark).count() == docs.count()
    assert decontamination.benchmark_passages(all_docs, benchmark.limit(0)).count() == 0


def shingle_similarity(one, two):
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (one, two))
    return (a & b).total() / (a | b).total()


def test_altered_benchmark_copies_are_found(spark):
    rng = random.Random(12)
    items = {n: [f"w{rng.randrange(5000)}" for _ in range(n)] for n in (15, 30, 45, 50, 65, 100, 200, 900)}
    rows, wanted = [], set()
    for i in range(1600):
        n = rng.choice(list(items))
        copy = list(items[n])
        for _ in range(rng.randrange(1, 2 + n // 45)):  # replace, add or drop up to six words in a row
            at, run = rng.randrange(n), rng.randrange(1, 7)
            copy[at:at + rng.choice((0, run))] = [f"new{rng.randrange(99)}" for _ in range(rng.choice((0, run)))]
        if shingle_similarity(copy, items[n]) >= 0.8:
            wanted.add((i, n))
        before, after = ([f"x{rng.randrange(5000)}" for _ in range(rng.randrange(60))] for _ in range(2))
        rows.append((i, " ".join(before + copy + after)))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert len(wanted) > 500 and not wanted - {(r.doc_id, r.item_id) for r in found}
    for r in found:  # every reported passage is as similar as it says
        passage = rows[r.doc_id][1].split()[r.start_word:r.start_word + r.n_words]
        assert r.similarity == pytest.approx(shingle_similarity(passage, items[r.item_id])) and r.similarity >= 0.8


def test_short_benchmark_items_match_whole(spark):
    texts = spark.createDataFrame([(1, "here are two words again"), (2, "two other words"), (3, "Two words"), (4, "two"), (5, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, "two words"), (10, "again")], "item_id long, text string")
    found = decontamination.benchmark_passages(texts, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 9, 1.0, 2, 2), (1, 10, 1.0, 4, 1), (3, 9, 1.0, 0, 2)]


TEXTS = ["", None, " ", "  two  spaces ", "It's we'll they'd 'tis", "tab\t and\nline \n\n end ", "<|endoftext|>a <|endoftext|> b", "日本語 и ещё — ñandú 🙂🙂", "aaaaaaaaaaaaaaaaaaaaaaaa",
         "1234567 89,0.5%%% ***", " x   y z", "x" * 3000, "don't\r\nstop " * 50]


def test_encoding_equals_the_tokenizers_library(spark, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab'sThe \n\té1.!<|") for _ in range(200)) for _ in range(60)]
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).withColumnRenamed("lang", "row")
    for r in bpe.encode_documents(frame).collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids, repr(r.text)
        assert r.decoded == (r.text or "")
    for r in bpe.encoding_digests(frame).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_length_histogram_answers_every_limit(spark):
    sizes = [0, 1, 1, 5, 5, 5, 1023, 1024, 5000, 5000]
    got = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in sizes], "n_tokens long")).collect()
    assert {r.n_tokens for r in got} == set(sizes)
    for r in got:
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in sizes) and r.tokens_kept + r.tokens_cut == r.tokens == sum(sizes)
        assert r.docs_longer == sum(n > r.n_tokens for n in sizes) and r.docs_up_to + r.docs_longer == len(sizes)
    assert token_lengths.length_histogram(token_lengths.encoded_lengths(empty(spark))).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[40:60] = vectors[40]  # ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None]), (9005, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(frame, frame.where("vec_id % 20 = 0"), k=20).toPandas()
    hits = 0
    for i in range(0, 1500, 20):
        score = (vectors * vectors[i]).sum(axis=1)
        score[i] = -np.inf
        own = got[got.query_id == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own.score, score[own.vec_id])
        hits += len(set(np.lexsort((np.arange(1500), -score))[:20]) & set(own.vec_id))
    assert hits / (75 * 20) >= 0.9
    assert got[got.query_id == 40].vec_id.tolist()[:5] == [41, 42, 43, 44, 45] or got[got.query_id == 40].score.is_monotonic_decreasing
    assert got.vec_id.max() < 1500


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a="</p>"</script></head><body><nav><a href="/">Home</a></nav>
<div class="ad big">Buy</div><article><h1>Tea &amp; more</h1><p>One <b>two
 three<p>Caf&eacute; &lt;b&gt;<div class="comments">nice!</div><form>Mail</form></article><footer>End</footer></body></html>"""


def test_page_text(spark):
    shared = "<div><p>Join our club</p></div>"
    rows = [(i, "http://a.example/x", f"<body>{shared}<p>Story {i}</p></body>") for i in range(10)]
    rows += [(20, "http://b.example/", PAGE), (21, None, None), (22, "", ""), (23, "x", "<p>cut <b"), (24, "y", "<div>" * 5000 + "deep")]
    got = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in range(10)] == [f"Story {i}" for i in range(10)]
    assert got[20].text == "Tea & more\nOne two three\nCafé <b>" and got[20].n_chars == len(got[20].text)
    assert got[21].text == got[22].text == "" and got[23].text.startswith("cut") and got[24].text == "deep"


@pytest.mark.parametrize("wrapper", ['div id="page"', 'form id="all"', 'div class="has-sidebar"', "nav"])
def test_articles_survive_what_surrounds_them(spark, wrapper):
    name = wrapper.split()[0]
    page = (f"<body><{wrapper}><ul><li>Same links</li></ul><article><h2 id='search'>Search {{0}}</h2><section id='related-work'>Work {{0}}</section>"
            f"<div class='related'>More</div></article><footer>Same end</footer></{name}><div id='comments'><article>Nice</article></div></body>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(10)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Search {i}\nWork {i}" for i in range(10)}


def test_archives_round_trip(spark, scratch_dir):
    copy = "<p>same</p>" * 20
    rows = [(5, "http://a/", copy), (3, "http://b/", copy), (9, None, copy), (1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u v", "é" * 90)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir)
    got = {r.page_id: r for r in warc.read_records(index, scratch_dir).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 4: None, 6: None, 7: None}
    for page_id, _, page in rows:
        raw = (page or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert r.payload == (None if r.refers_to else page or "") and r.record_type == ("revisit" if r.refers_to else "response")
    assert warc.read_records(index.where("page_id = 7"), scratch_dir).first().payload == "é" * 90
    for name in os.listdir(scratch_dir):
        if name.endswith(".gz"):
            with gzip.open(os.path.join(scratch_dir, name)) as file:
                assert file.read().startswith(b"WARC/1.1\r\n")


def test_likelihoods(spark):
    rng = random.Random(4)
    # Made-up text in which each word tells the next, so that a model with memory does better than frequencies.
    line = [f"w{i}" for i in range(12)]
    rows = [(i, " ".join(line[(k + rng.randrange(12) * (k % 12 == 0)) % 12] for k in range(60)), "en", "x", 0) for i in range(150)]
    frame = spark.createDataFrame(rows + [(900, None, None, None, 0), (901, "never seen", "en", "x", 0)], SCHEMA)
    got = recurrent.score_documents(frame).toPandas().set_index("doc_id")
    assert len(got) == 152 and got.n_tokens[900] == 1 and got.n_tokens[901] == 3
    held = got[got.held_out & (got.index < 900)]
    assert len(held) > 5 and (held.score > held.base_score + 10).all()
    assert recurrent.score_documents(empty(spark)).count() == 0


def test_network_learns_from_every_text():
    network, before = recurrent.Network(), recurrent.Network().p["read"]
    network.train([np.append(np.full(1000, i, np.int32), np.int32(0)) for i in range(1, 101)], steps=5)
    assert (network.p["read"] != before)[1:101].any(axis=1).all()


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = recurrent.Network()
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    symbols = rng.integers(0, recurrent.HEAD + recurrent.MIDDLE + 1, size=(6, 3))
    state = rng.normal(size=(3, recurrent.HIDDEN))
    grads, _, _ = network.gradients(symbols, state)
    loss = lambda: -network.gradients(symbols, state)[2] * 15
    for name in ("carry", "classes", "read"):
        at = (int(symbols[1, 0]), 3) if name == "read" else (2, 3)
        network.p[name][at] += 1e-5
        up = loss()
        network.p[name][at] -= 2e-5
        down = loss()
        network.p[name][at] += 1e-5
        assert grads[name][at] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-6)


def test_pipeline_stages_keep_the_columns(spark, docs, scratch_dir):
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, docs.where("doc_id = 5").first().text)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.schema.names == docs.schema.names
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 5 not in ids and 0 in ids and 80 not in ids and {81, 82, 84} <= ids
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.where("round_trip").count() == result.count() == len(ids)


def test_log_shares_of_rows_far_apart():
    x = np.array([[0.0, 1.0, 2.0], [-300.0, -301.0, -302.0], [200.0, 0.0, 0.0]], np.float32)
    got = recurrent._log_softmax(x)
    wide = x.astype(np.float64)
    assert got == pytest.approx(wide - np.logaddexp.reduce(wide, axis=1, keepdims=True), abs=1e-4)
