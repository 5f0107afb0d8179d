"""Main texts of pages made up for these tests, some against a plain version of the density rule."""

import random
from xml.etree import ElementTree as ET

import pytest

from reelflow.llm.html_text import extract_pages, main_text

LONG = ("A sentence with quite a few words, to be read by people. " * 6).strip()


@pytest.mark.parametrize("html, text", [
    # A form around the whole page, as server frameworks write it.
    (f"<body><form action='/'><h1>Head</h1><p>{LONG}</p><p>{LONG}</p><input></form></body>", f"Head\n{LONG}\n{LONG}"),
    (f"<article><p>{LONG}</p><form><p>Your name</p><label>mail</label></form></article>", LONG),
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><form><p>Write to us</p></form>", f"{LONG}\n{LONG}"),
    # A head that is never closed.
    (f"<html><head><title>No</title><meta name=x><h1>Head</h1><p>{LONG}</p>", f"Head\n{LONG}"),
    (f"<head><title>No</title>{LONG}", LONG),
    # Articles side by side.
    (f"<nav><a>No</a></nav><article><p>{LONG}</p></article><article><p>{LONG}</p><p>{LONG}</p></article>", "\n".join([LONG] * 3)),
    # A drawing and a script within a sentence.
    (f"<article><p>See <svg><g><title>no</title><path d='1'/></g></svg>this <script>no()</script>sign.</p><p>{LONG}</p></article>",
     f"See this sign.\n{LONG}"),
    (f"<article><p>{LONG}</p>The end <script>never closed", f"{LONG}\nThe end"),
    (f"<article><p>{LONG * 3000}</p></article>", LONG * 3000),
])
def test_text_of_uncommon_pages(html, text):
    assert main_text(html) == text


def random_page(rng, depth=0):
    node = ET.Element("section")
    for _ in range(rng.randint(1, 4)):
        if depth < 4 and rng.random() < 0.5:
            node.append(random_page(rng, depth + 1))
        else:
            leaf = ET.SubElement(node, "section")
            inner = ET.SubElement(leaf, "a") if rng.random() < 0.3 else leaf
            inner.text = "".join(rng.choices("abcdef", k=rng.choice([3, 20, 90, 400])))
    return node


def density(node):
    plain = [n for n in node.iter() if n.tag != "a"]
    return sum(len(n.text or "") for n in plain) / len(plain)


def plain_main_text(page):
    """The subtree with the largest sum of its children's densities, and all others that reach the sparsest one around it."""
    parents = {child: node for node in page.iter() for child in node}
    nodes = [n for n in page.iter() if n.tag != "a"]
    chosen = max(nodes, key=lambda n: sum(density(child) for child in n if child.tag != "a"))
    path = [chosen]
    while path[-1] in parents:
        path.append(parents[path[-1]])
    least = min(map(density, path))
    kept = {n for top in nodes if top is chosen or top not in path and density(top) >= least for n in top.iter()}
    return "\n".join(n.text for n in page.iter() if n.text and n in kept)


def test_pages_without_an_article_match_a_plain_density_rule():
    rng = random.Random(8)
    for _ in range(500):
        page = random_page(rng)
        # The parser counts the document around the page as one more element.
        around = ET.Element("html")
        around.append(page)
        assert main_text(ET.tostring(page, encoding="unicode")) == plain_main_text(around)


def test_tables_without_rows_and_with_clashing_columns(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    assert extract_pages(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, f"<p>{LONG}</p>", "other", "x"), (None, "u", None, None, None)]
    found = {(r.page_id, r.url, r.text, r.n_chars) for r in extract_pages(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, None, LONG, len(LONG)), (None, "u", "", 0)}
