"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import ship_package

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run within a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br button cite code data datalist del dfn em font i iframe img input
    ins kbd label mark math noscript object picture q rp rt ruby s samp script select small span strike strong sub sup
    svg template textarea time tt u var wbr""".split())
#: Elements that never hold the text of an article.
ASIDE = frozenset("""aside button datalist dialog footer head iframe input menu nav noscript object option script
    select style svg template textarea title""".split())
#: Elements that a page's head may hold; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Words in a class, id or role that mark other parts of a page.
ASIDE_WORDS = re.compile(r"""(?<![a-z])(ad|ads|advert|adverts|advertisement|advertising|banner|breadcrumb|breadcrumbs|
    comment|comments|complementary|consent|contentinfo|cookie|cookies|disqus|footer|masthead|menu|nav|navbar|navigation|
    newsletter|notice|popup|promo|promoted|related|respond|share|sharing|sidebar|signup|social|sponsor|sponsored|
    subscribe|toolbar|widget)(?![a-z])""", re.VERBOSE)
#: Elements that belong to the text beside them, however short they are.
BESIDE = frozenset("blockquote h1 h2 h3 h4 h5 h6 hgroup p pre".split())
#: Elements whose end an opening tag implies, and the elements that bound this.
IMPLIED_END = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
               "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
               "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}


class _Page(HTMLParser):
    """The elements of a page, parents first, and its blocks of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["html"], [0]
        self.own_chars, self.in_link, self.aside, self.marks = [0], [False], [False], [""]
        self.open = [0]
        self.lines: list[list[tuple[int, str]]] = []
        self.line: list[tuple[int, str]] = []

    def end_head(self) -> None:
        if self.tags[self.open[-1]] == "head":
            self.open.pop()

    def end_block(self) -> None:
        # An element that is set aside within a sentence, such as a drawing, doesn't end it.
        if self.line and not self.aside[self.open[-1]]:
            self.lines.append(self.line)
            self.line = []

    def close_to(self, tags: set[str], bounds: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            self.close_to({"p"}, {"td", "th", "table", "button", "object", "svg", "article", "section", "div"})
            if tag in IMPLIED_END:
                self.close_to(*IMPLIED_END[tag])
        elif tag == "br":
            self.line.append((self.open[-1], " "))
        parent = self.open[-1]
        marks = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        # A header within an article holds its headline.
        aside = (self.aside[parent] or tag in ASIDE
                 or tag == "header" and not any(self.tags[n] in ("article", "main") for n in self.open))
        self.tags.append(tag)
        self.parents.append(parent)
        self.own_chars.append(0)
        self.in_link.append(self.in_link[parent] or tag == "a")
        self.aside.append(aside)
        marked = tag == "form" or marks and tag not in ("html", "body") and ASIDE_WORDS.search(marks)
        self.marks.append(marks or tag if marked else "")
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_to({tag}, {"td", "th", "table", "article", "body"} - {tag} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        node = self.open[-1]
        if self.aside[node]:
            return
        self.line.append((node, data))
        self.own_chars[node] += len(data.strip())

    def drop_marked(self) -> None:
        """Set aside forms and elements whose class, id or role says so, except those around the page's text.

        A word never drops ``main``, the longest article, an article that is in
        no other, or what holds one of the first two.  An element with most of
        the page's text goes only if the word is its whole name and an article
        stands elsewhere, as with long comments. Forms within an article always go.
        """
        if not any(self.marks):
            return
        n, chars = len(self.tags), self.own_chars[:]
        in_article = [False] * n
        for node in range(1, n):
            parent = self.parents[node]
            in_article[node] = in_article[parent] or self.tags[parent] == "article"
        for node in range(n - 1, 0, -1):
            chars[self.parents[node]] += chars[node]
        bodies = [node for node in range(n) if self.tags[node] == "main" and chars[node]]
        articles = [node for node in range(n) if self.tags[node] == "article" and chars[node]]
        bodies += [max(articles, key=chars.__getitem__)] if articles else []
        around = set()
        for node in bodies:
            while node not in around:
                around.add(node)
                node = self.parents[node]
        for node in range(1, n):
            if self.marks[node] and node not in around and (self.tags[node] != "article" or in_article[node]):
                named = any(ASIDE_WORDS.fullmatch(word) for word in self.marks[node].split())
                named |= self.tags[node] == "form" and in_article[node]
                self.aside[node] |= 2 * chars[node] <= chars[0] or named and bool(bodies)
            self.aside[node] |= self.aside[self.parents[node]]
            if self.aside[node]:
                self.own_chars[node] = 0

    def blocks(self) -> Iterator[tuple[int, str]]:
        """Blocks of text that are not set aside, each with the element it begins in."""
        for line in self.lines:
            kept = [(node, data) for node, data in line if not self.aside[node]]
            text = " ".join("".join(data for _, data in kept).split())
            if text:
                yield kept[0][0], text


def main_text(html: str | None) -> str:
    """Blocks of a page's main text, joined by newlines.

    A node's density is its characters per tag, without links on either side.
    The main text is in the node whose children have the largest sum of
    densities, widened to the article around it and to further articles that
    are as dense as the sparsest node around it.  Without an article, other
    elements belong to it whole if they are as dense as the sparsest node
    around it, and so do headlines and paragraphs that stand directly beside it
    or beside an element around it.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.open = [0]
    page.end_block()
    page.drop_marked()
    n = len(page.tags)
    chars, tags = page.own_chars[:], [0 if aside else 1 for aside in page.aside]
    link_chars = [c if link else 0 for c, link in zip(chars, page.in_link)]
    link_tags = [int(tag == "a" and not aside) for tag, aside in zip(page.tags, page.aside)]
    for node in range(n - 1, 0, -1):
        for sums in (chars, tags, link_chars, link_tags):
            sums[page.parents[node]] += sums[node]
    if not chars[0]:
        return ""
    densities = [(c - lc) / max(t - lt, 1) for c, t, lc, lt in zip(chars, tags, link_chars, link_tags)]
    sums = [0.0] * n
    for node in range(1, n):
        sums[page.parents[node]] += densities[node]
    chosen = max(range(n), key=lambda node: (sums[node], -node))
    path = [chosen]
    while path[-1]:
        path.append(page.parents[path[-1]])
    least = min(densities[node] for node in path)
    chosen = next((node for node in path[::-1] if page.tags[node] in ("article", "main")), chosen)
    whole, around = page.tags[chosen] in ("article", "main"), set(path)
    further = {node for node in range(n) if whole and page.tags[node] == "article" and densities[node] >= least}
    inside = [False] * n
    for node in range(n):
        parent = page.parents[node]
        beside = not whole and node not in around and not page.in_link[node] and (
            densities[node] >= least or parent in around and page.tags[node] in BESIDE)
        inside[node] = node == chosen or node in further or node > 0 and inside[parent] or beside
    return "\n".join(text for node, text in page.blocks()
                     if inside[node] or not whole and densities[node] >= least and not page.in_link[node])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    A null or empty ``html``, or a page without text, gives an empty text.
    Null ids and URLs stay null, repeated rows each appear, and other columns
    are ignored.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")
