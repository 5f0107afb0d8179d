"""Near duplicates, vector search, pages and URLs on small tables made up for these tests."""

import random

import numpy as np
import pytest
import xxhash

from reelflow.llm import simhash, vector_dedup
from reelflow.llm.components import connected_components
from reelflow.llm.html_text import extract_pages, main_text
from reelflow.llm.maxscore import top_k_vectors
from reelflow.llm.runs import Forest
from reelflow.llm.url_filter import filter_urls
from reelflow.llm.vector_dedup import near_duplicate_vectors


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, "É one two three four")]
    for i in range(60):
        text = rng.choices(words, k=200)
        for copy in range(5):
            changed = text[:]
            for _ in range(copy // 2):
                changed[rng.randrange(200)] = "new"
            rows.append((10 * i + copy, " ".join(changed)))
    return rows


@pytest.mark.parametrize("block_rows", [4096, 8])
def test_near_duplicates_match_all_pairs(spark, copies, block_rows, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    prints = np.array([plain_fingerprint(t) for _, t in copies], np.uint64)
    forest = Forest(len(copies))
    forest.link(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
    ids = np.array([i for i, _ in copies])
    expected = {int(i): (f"{int(p):016x}", int(ids[forest.root == r].min())) for i, p, r in zip(ids, prints, forest.root)}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in copies], "doc_id bigint, text string, component_id string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == expected
    kept = simhash.keep_one_each(docs.union(docs).union(spark.createDataFrame([(None, "no id", "x")], docs.schema)))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted({c for _, c in expected.values()} | {None}, key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_partition_thresholds_leave_no_gap():
    rng = np.random.default_rng(1)
    bits = (rng.random((500, 64)) < rng.random(64)).astype(float)
    plan = simhash.plan_partitions(500, bits.T @ bits)
    assert sum(t for _, t in plan) - (simhash.PARTITIONS - len(plan)) == simhash.MAX_DISTANCE - simhash.PARTITIONS + 1
    used = [bit for group, _ in plan for bit in group]
    assert len(used) == len(set(used))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        v = rng.standard_normal(16)
        rows += [(4 * i + c, (v + 0.1 * c * rng.standard_normal(16)).tolist(), i % 3) for c in range(4)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] + [1.0] * 15, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 16, [1.0] * 16, [2.0] * 16]
    return rows + [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(6000, [1.0] * 16, None), (6001, [1.0] * 16, 2)]


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def test_search_matches_all_scores(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int")
    whole = {i: np.floor(1024 * np.pad(np.array(v, np.float32).astype(float), (0, 16 - len(v)))) for i, v, _ in vectors if usable(v)}
    expected = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = top_k_vectors(table.filter("vec_id % 100 = 0"), table)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_k_vectors(table.limit(0), table).count() == 0 and top_k_vectors(table, table.limit(0)).count() == 0


def test_vector_links_match_all_cosines(spark, vectors):
    ids = [i for i, _, _ in vectors]
    units = np.array([np.array(v, np.float32).astype(float) if usable(v) and len(v) and any(v) else np.zeros(16) for _, v, _ in vectors])
    norms = np.linalg.norm(units, axis=1)
    units /= np.where(norms > 0, norms, 1)[:, None]
    labels = np.array([-1 if label is None else label for _, _, label in vectors])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(near, False)
    forest = Forest(len(ids))
    forest.link(*np.nonzero(near))
    expected = [(i, int(n), ids[r], ids[r] == i) for i, n, r in zip(ids, near.sum(axis=1), forest.root)]
    table = spark.createDataFrame([(*v, 9) for v in vectors], "vec_id bigint, embedding array<float>, label int, id int")
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == sorted(expected)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("length", [0.6, 2])
def test_links_among_vectors_that_lie_close_together(spark, length):
    pairs = 20_000
    rng = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    common, own = np.eye(32)[0], rng.standard_normal((pairs, 32)) * (np.arange(32) > 0)
    first = unit(length * common + unit(own))  # a mean cosine of 0.26 or 0.8
    side = rng.standard_normal(first.shape)
    side = unit(side - (side * first).sum(axis=1, keepdims=True) * first)
    second = 0.935 * first + np.sqrt(1 - 0.935 ** 2) * side
    rows = [(2 * i + k, v.tolist(), 1) for i, pair in enumerate(zip(first, second)) for k, v in enumerate(pair)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    component = {r.vec_id: r.component_id for r in found}
    assert sum(component[2 * i] != component[2 * i + 1] for i in range(pairs)) < 0.001 * pairs
    assert vector_dedup.passes_needed(200_000, common=0.7) > vector_dedup.passes_needed(200_000) > 0


def test_every_label_goes_through_the_sorted_passes():
    sizes = [1, 100, 300, 1_000, 5_000, 20_000, 1_000_000]
    passes = [vector_dedup.passes_needed(rows) for rows in sizes]
    assert passes[0] == 1 and passes == sorted(passes) and passes[2] > 1


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header>
<div class="menu"><a href="/">Home</a></div><div class="post"><h2>Title &amp; more</h2>
<p>Some   long text that\ngoes on, with a <a href="x">link</a> in it.<p>Another<br>paragraph, <b>bold.</p></div>
<div id="comments"><p>A reader's long remark that isn't part of it.</p></div><footer>&copy; f</footer>"""


@pytest.mark.parametrize("wrapper", ['article class="post category-social"', 'div class="content no-sidebar"',
                                     'article class="post comments-open"', 'main class="has-banner"'])
def test_words_in_a_class_do_not_drop_the_article(wrapper):
    text = "A long text that goes on and on. " * 9
    end = wrapper.split()[0]
    page = (f"<body><div class='sidebar'>Other</div><{wrapper}><h1>Title</h1><p>{text}</p><div class='share'>Share it</div></{end}>"
            f"<div id='comments'><article class='comment'><p>A remark</p></article></div></body>")
    assert main_text(page) == f"Title\n{text.strip()}"
    assert main_text(f"<article><p>{text}</p></article><div class='comments'>{f'<p>{text}</p>' * 5}</div>") == text.strip()


def test_sections_beside_the_densest_keep_headline_and_short_paragraphs():
    long, short = "word " * 59 + "words", "short " * 19 + "shorts"
    page = (f"<html><body><div><h1>Headline</h1><section>{f'<p>{long}</p>' * 5}</section>"
            f"<section><p>{long}</p><p>{short}</p></section></div><div><a href='/'>Home</a></div></body></html>")
    assert main_text(page).split("\n") == ["Headline", *[long] * 6, short]


def test_main_text_of_pages(spark):
    assert main_text(PAGE) == ("Title & more\nSome long text that goes on, with a link in it.\nAnother paragraph, bold.")
    assert main_text("<article><h1>T</h1><p>one</p></article><div class='ad'>buy</div>") == "T\none"
    odd = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<"), (4, "u", "<script>x"), (None, "u", "<p>a")]
    rows = extract_pages(spark.createDataFrame(odd, "page_id bigint, url string, html string")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in rows[1:]] == [(2, "", 0), (3, "", 0), (4, "<", 1), (4, "", 0), (None, "a", 1)]


def test_rules_and_links_decide_urls(spark):
    to = lambda host: f'<a href="https://{host}/x">x</a>'
    pages = [(1, "http://A.Org/p?q", None), (2, "https://m.example.org/es/1", ""), (3, "http://example.org/en/17#a", None),
             (4, "http://bad.com/de/1", None), (5, "http://farm.net/", to("bad.com")), (6, "http://fine.net/", None),
             (7, "http://a.org/x", to("fine.net")), (8, None, to("a.org")), (9, "no host", None), (10, "http://a.org", None)]
    found = {r.page_id: r for r in filter_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(1, 11)] == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"), (None, "block"),
        (None, "allow"), ("org/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (found[1].host, found[1].path, found[8].host, found[9].path, found[10].path) == ("a.org", "/p", "", "", "")
    assert filter_urls(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_distrust_reaches_the_first_of_thirty_hosts(spark):
    chain = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">next</a>') for i in range(30)]
    pages = spark.createDataFrame([*chain, (30, "http://h30.net/bad", "")], "page_id bigint, url string, html string")
    assert {r.verdict for r in filter_urls(pages, rules=[("block", "h30.net/bad")]).collect()} == {"block"}
