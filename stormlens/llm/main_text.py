"""Extracts the main text of web pages by minimum cut.

A page is a row of text blocks.  Each block has a cost of calling it content and a cost of
calling it boilerplate, from the elements around it, its length and its links.  Blocks that
follow each other, and more so those of one parent element, cost something if they are
labelled differently.  The cheapest labelling of all blocks is a minimum cut between content
and boilerplate, which maximum flow finds.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that run within a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
             "math mfrac mi mn mo mrow ms msqrt msub msubsup msup mtext semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of the page's reading text.
SILENT = set("head script style noscript template svg iframe object select button textarea".split())
BOILERPLATE = set("nav footer aside form menu dialog".split())
# Elements that a head holds; any other ends it, as its end tag may be left out.
IN_HEAD = set("title script style noscript template base link meta".split())
# Elements that hold or head the article, whatever their class, id and role say.
UNNAMED = set("html body main article h1 h2 h3 h4 h5 h6".split())
# Words in class, id and role that often name what is not the article.
NOTICE = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|advertising|sponsor(ed)?|promo(tion)?|banner|cookies?|consent|gdpr|notice|"
    r"popup|modal|newsletter|subscribe|signup|login|comments?|replies|disqus|respond|sidebar|aside|widget|nav|"
    r"navbar|navigation|menu|breadcrumbs?|pagination|pager|footer|header|masthead|toolbar|share|sharing|social|"
    r"related|recommended|complementary|contentinfo|search|skip)(?![a-z])", re.IGNORECASE)
# Classes and ids of boxes that stand inside an article without being part of it.  They must match as a
# whole, so that names such as "comments-enabled" around an article lose nothing.
BOX = re.compile(
    r"((reader|user|article|post)[-_]?)?(comments?|replies|responses|disqus)([-_]?(list|section|area|thread|box|wrapper))?|respond|"
    r"(newsletter|subscribe|signup|promo|sponsor(ed)?|related|share|social)[-_]?(box|form|banner|links|buttons|posts|articles)?|"
    r"ads?|adverts?|advertisement|ad[-_]?(box|slot|unit|banner|container)", re.IGNORECASE)
# Elements of running text.
PROSE = set("p blockquote pre h1 h2 h3 h4 h5 h6".split())

CERTAIN = 50.0               # cost that no number of neighbours outweighs
NAMED = 2.0                  # cost of such a name, less than that of leaving out a long text
BOXED = 12.0                 # more than a text inside an article and its neighbours weigh
NAMED_OUTSIDE = 6.0          # the same outside the article of a page that marks its article
BESIDE, SAME_PARENT = 0.5, 1.0


@dataclass
class Block:
    text: str
    linked: int              # characters inside links
    parent: int              # number of the element that the block is in
    article: bool            # inside an article or main element
    heading: bool
    excluded: bool           # inside an element for boilerplate
    named: bool = False      # inside an element with a name that boilerplate often has
    boxed: bool = False      # inside a box within an article
    prose: bool = False      # directly in a paragraph or heading


@dataclass
class _Element:
    tag: str
    number: int
    article: bool = False
    excluded: bool = False
    silent: bool = False
    named: bool = False
    boxed: bool = False


@dataclass
class _Blocks(HTMLParser):
    """Cuts a page into blocks.  Unclosed elements end with the one around them."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack, self.count = [_Element("", 0)], 0
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.marked = False               # an article or main element has begun

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            inner = self.stack[-1]
            heading = re.fullmatch("h[1-6]", inner.tag) is not None
            self.blocks.append(Block(text, self.linked, self.stack[-2].number if len(self.stack) > 1 else 0,
                                     inner.article, heading, inner.excluded, inner.named, inner.boxed, inner.tag in PROSE))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self.stack.pop()
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links = 1
        named = tag not in UNNAMED and any(k in ("class", "id", "role") and v and NOTICE.search(v) for k, v in attrs)
        if tag in VOID or tag in INLINE:  # whatever their names, they belong to the sentence
            return
        self.end_block()
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.stack[-1].tag == tag:
            self.stack.pop()              # these end where the next of their kind begins
        outer = self.stack[-1]
        self.count += 1
        # A header within an article holds its title; elsewhere it is the site's.
        excluded = outer.excluded or tag in BOILERPLATE or tag == "header" and not outer.article
        # Later articles within a named element are comments or teasers.
        article = tag == "main" or tag == "article" and not (self.marked and outer.named)
        self.marked |= article
        # Headings may have such words as anchors.
        boxed = outer.article and tag not in UNNAMED and any(
            BOX.fullmatch(name) for k, v in attrs if k in ("class", "id") for name in (v or "").split())
        self.stack.append(_Element(tag, self.count, outer.article or article, excluded,
                                   outer.silent or tag in SILENT, outer.named or named, outer.boxed or boxed))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if any(e.tag == tag for e in self.stack[1:]):
            self.end_block()
            while self.stack.pop().tag != tag:
                pass
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].silent:
            self.parts.append(data)
            self.linked += self.links * len(data.strip())


def split_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space joined."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def label_costs(block: Block, marked: bool = False) -> tuple[float, float]:
    """Cost of calling a block content, and of calling it boilerplate.

    ``marked`` says that the page has text in an article or main element.
    """
    if block.excluded:
        return CERTAIN, 0.0
    linked = min(1.0, block.linked / len(block.text))
    as_content = 4 * linked + (0.0 if block.article or block.heading else 0.8)
    if block.boxed:
        as_content += BOXED
    elif block.named:
        as_content += NAMED_OUTSIDE if marked and not block.article else NAMED
    as_boilerplate = min(3.0, len(block.text) / 80) * (1 - linked) + (5.0 if block.article else 0.0)
    if block.prose and not marked:        # short pages have little else to tell them from menus
        as_boilerplate += 1 - linked
    return as_content, as_boilerplate


def content_side(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: True for blocks on the content side of a minimum cut.

    ``costs`` are those of content and of boilerplate for each block; an edge costs its weight
    if its blocks differ.  Maximum flow is found along shortest paths, level by level.
    """
    n = len(costs)
    source, sink = n, n + 1
    heads: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        for tail, head, weight in ((a, b, there), (b, a, back)):
            out[tail].append(len(heads))
            heads.append(head)
            room.append(weight)

    for i, (as_content, as_boilerplate) in enumerate(costs):
        both = min(as_content, as_boilerplate)     # is paid in any case
        if as_boilerplate > both:
            connect(source, i, as_boilerplate - both, 0.0)
        elif as_content > both:
            connect(i, sink, as_content - both, 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            at = queue.popleft()
            for e in out[at]:
                if room[e] > 1e-9 and level[heads[e]] < 0:
                    level[heads[e]] = level[at] + 1
                    queue.append(heads[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, at = [], source
            while tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-9 and level[heads[e]] == level[at] + 1:
                    break
                tried[at] += 1
            if tried[at] < len(out[at]):
                path.append(out[at][tried[at]])
                at = heads[path[-1]]
            elif path:
                at = heads[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The article of a page, one line a block; empty if there is none."""
    blocks = split_blocks(html or "")
    if not blocks:
        return ""
    edges, last_child = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, BESIDE))
        if block.parent in last_child:
            edges.append((last_child[block.parent], i, SAME_PARENT))
        last_child[block.parent] = i
    marked = any(b.article for b in blocks)
    kept = content_side([label_costs(b, marked) for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, kept, strict=True) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of ``html``, to every row; other columns pass through.

    Null html gives an empty text.  A column named ``text`` is replaced.
    """
    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(h) for h in batch.to_pylist()], pa.string())

    return pages.withColumn("text", extract("html"))


def page_main_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
