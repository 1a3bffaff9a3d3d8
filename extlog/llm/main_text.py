"""Main text of web pages by minimum-cut labelling.

A page is read into blocks: runs of text between block-level tags.  Each block gets
a cost for being called boilerplate and one for being called content, from the
elements it lies in, their class names, and a classifier of its text: its length, the share
of it that is links, and whether it ends a sentence.  The classifier learns from blocks of the
same pages whose elements or names already tell what they are.  The costs are capacities from the source and to the sink; neighbouring
blocks and blocks of the same parent element are joined by smoothness edges.  The
minimum cut is the cheapest labelling, and the blocks left on the source's side are
the main text.

Class names and ids are weaker evidence than elements.  A name such as "has-sidebar" may
describe a frame around the main text, so the names of elements around the page's main
container (its longest article, or else its longest run of paragraphs) don't count.  Nor does
a form that holds most of the page's text: some servers wrap whole pages in one.

Null pages are empty.  Broken markup is read as browsers do in the common cases: an
open paragraph ends where the next block starts, unclosed elements end with their
parent.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import free_name, read, stored

#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("script style title template noscript textarea select option datalist object iframe svg canvas audio video head".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening block element ends.
CLOSED_BY_BLOCK = frozenset(["p"])
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())

CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("nav footer header aside button menu dialog fieldset".split())
#: Elements of other languages inside a page, which a slash can close.
FOREIGN = frozenset(["svg"])
#: Words in class names and ids of elements that are not the main text.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar widget menu nav navbar navigation "
    "breadcrumb breadcrumbs footer header masthead toolbar cookie cookies consent gdpr notice notification alert popup modal overlay "
    "comment comments disqus reply replies respond share sharing social subscribe subscription newsletter signup login related recommended "
    "copyright legal disclaimer pagination pager skip search".split()
)
CONTENT_NAMES = frozenset("article content post entry story body main text".split())
ROLES = {"navigation": -1, "banner": -1, "contentinfo": -1, "complementary": -1, "search": -1, "dialog": -1, "alert": -1, "form": -1,
         "main": 1, "article": 1}

#: Capacities: evidence from elements outweighs any number of neighbours, evidence from the text alone does not.
ELEMENT, NAME, NEXT, SIBLING = 1000, 60, 12, 6
#: What a boilerplate name costs: a long paragraph with main text on both sides outweighs it.
BAD_NAME = 55
#: The text alone never counts more than this against main text, or for it: a boilerplate name outweighs it.
LEAST, MOST = -75, 35
#: Capacity of one unit of the classifier's log-odds.
UNIT = 10
#: Pages, on average, that the classifier is fitted on.
FIT_PAGES = 1000
#: Elements that are parts of a run of paragraphs, not containers of one.
PARAGRAPHS = frozenset("p pre h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote table tbody tr td th figure figcaption hr".split())

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class TextWeights(NamedTuple):
    """What signs of a block's text count for main text, as capacities; the values here serve pages that tell nothing."""

    length: float = 40
    stop: float = 10
    links: float = -60
    start: float = -15

    def lead(self, signs: tuple[float, float, float]) -> int:
        """How much more it costs to call a text boilerplate than to call it content."""
        return round(min(MOST, max(LEAST, self.start + sum(w * x for w, x in zip(self, signs)))))


@dataclass
class Element:
    """An open element: its tag, number, and what it says about the text in it."""

    tag: str
    number: int
    boilerplate: int = 0
    content: int = 0
    #: Numbers of the elements with boilerplate names around it, itself included.
    named: tuple[int, ...] = ()
    #: Numbers of the forms around it, itself included.
    forms: tuple[int, ...] = ()
    #: Whether a boilerplate name is all that the element itself says.
    only_named: bool = False


@dataclass
class Block:
    """A run of text, the element it lies in, and the evidence of all elements around it."""

    parent: int
    boilerplate: int
    content: int
    named: tuple[int, ...]
    forms: tuple[int, ...]
    container: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    def signs(self) -> tuple[float, float, float]:
        """Length in tens of characters up to 400, as a share; whether a sentence ends it; tenths of it in links."""
        text = self.text
        links = 10 * self.linked // max(1, sum(map(len, self.parts))) / 10
        return min(len(text), 400) // 10 / 40, float(text.endswith((".", "!", "?", "…", "。"))), links

    def known(self, frames: tuple[int, ...]) -> bool | None:
        """Whether elements and names alone make it main text; None if they don't tell."""
        if self.boilerplate or any(n not in frames for n in self.named + self.forms):
            return False
        return True if self.content >= ELEMENT else None

    def costs(self, frames: tuple[int, ...] = (), weights: TextWeights = TextWeights()) -> tuple[int, int]:
        """What it costs to call the block boilerplate, and to call it content; names of ``frames`` don't count."""
        lead = weights.lead(self.signs())
        boilerplate = self.boilerplate + 3 * ELEMENT * any(n not in frames for n in self.forms)
        if any(n not in frames for n in self.named):
            return max(lead, 0), boilerplate + BAD_NAME + max(-lead, 0)
        return self.content + max(lead, 0), boilerplate + max(-lead, 0)


class PageReader(HTMLParser):
    """Reads a page into blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0)]
        self.elements = 0
        self.unseen = 0
        self.links = 0
        self.blocks: list[Block] = []
        self.block: Block | None = None

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        outer = self.open[-1]
        self.elements += 1
        found = Element(tag, self.elements, outer.boilerplate, outer.content, outer.named, outer.forms)
        if tag == "form":
            found.forms += (found.number,)
        bad_name = good_name = False
        if tag in CONTENT_TAGS:
            found.content = ELEMENT
        elif tag in BOILERPLATE_TAGS:
            found.boilerplate = 3 * ELEMENT
        for key, value in attrs:
            if key == "role" and value in ROLES:
                found.boilerplate, found.content = (3 * ELEMENT, found.content) if ROLES[value] < 0 else (found.boilerplate, ELEMENT)
            elif key in ("class", "id") and value and tag not in ("body", "html", "main"):
                names = {n.lower() for n in _NAME.findall(value)}
                bad_name |= bool(names & BOILERPLATE_NAMES)
                good_name |= bool(names & CONTENT_NAMES)
            elif key in ("hidden", "aria-hidden") and value != "false":
                found.boilerplate = 3 * ELEMENT
        if good_name:
            found.content = max(found.content, NAME)
        if bad_name:
            found.named += (found.number,)
            found.only_named = not found.content
        return found

    def _close(self, at: int) -> None:
        for e in self.open[at:]:
            self.unseen -= e.tag in UNSEEN
            self.links -= e.tag == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br" and self.block:
                self.block.parts.append(" ")
        else:
            self.block = None
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in CLOSED_BY_BLOCK or self.open[at].tag == tag and tag in CLOSED_BY_SAME:
                    self._close(at)
                    break
                if self.open[at].tag not in INLINE:
                    break
        if tag == "body":
            self._close(1)  # an unclosed head ends here
        if tag not in VOID:
            self.open.append(self._element(tag, attrs))
            self.unseen += tag in UNSEEN
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN:
            self.handle_endtag(tag)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if ...]>`` are skipped up to the next ``>``, whatever they hold."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block = None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        if self.block is None:
            if data.isspace():
                return
            around = next(e for e in reversed(self.open) if e.tag not in INLINE)
            container = next(e for e in reversed(self.open) if e.tag not in INLINE and e.tag not in PARAGRAPHS)
            self.block = Block(around.number, self.open[-1].boilerplate, self.open[-1].content, self.open[-1].named, self.open[-1].forms, container)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len(data)


def frames(blocks: list[Block]) -> tuple[int, ...]:
    """Elements that only frame the page, though they look like boilerplate.

    They are those with boilerplate names around the main container, which is that with the
    most text outside links, an article's counting fivefold; and forms with over half of the page's text.
    """
    containers: dict[int, Element] = {}
    size: dict[int, int] = defaultdict(int)
    for b in blocks:
        if not b.boilerplate and not b.container.only_named:
            containers[b.container.number] = b.container
            size[b.container.number] += max(0, len(b.text) - b.linked)
    main = max(containers, key=lambda n: size[n] * (ELEMENT + 4 * containers[n].content), default=None)
    inside: dict[int, int] = defaultdict(int)
    for b in blocks:
        inside[0] += len(b.text)
        for form in b.forms:
            inside[form] += len(b.text)
    wide = tuple(form for form, n in inside.items() if 2 * n > inside[0])
    return wide + (containers[main].named if main is not None else ())


def smoothness(blocks: list[Block]) -> dict[tuple[int, int], int]:
    """Capacities between blocks: each and the next, and each and the next of the same parent."""
    edges: dict[tuple[int, int], int] = defaultdict(int)
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        if i:
            edges[i - 1, i] += NEXT
        if b.parent in last:
            edges[last[b.parent], i] += SIBLING
        last[b.parent] = i
    return edges


def source_side(costs: list[tuple[int, int]], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Minimum cut: True for nodes left with the source.

    ``costs`` has each node's capacity from the source and to the sink.  A node whose
    terminals differ by more than all its other edges can only be on one side; such
    nodes are settled first and their edges become terminal capacities of their
    neighbours.  The rest is cut by augmenting shortest paths.  Of equal cuts, the
    one with the fewest nodes on the source's side is taken.
    """
    near: list[dict[int, int]] = [{} for _ in costs]
    for (a, b), c in edges.items():
        near[a][b] = near[b][a] = c
    lead = [s - t for s, t in costs]  # only the difference of a node's terminals matters
    side: list[bool | None] = [None] * len(costs)
    todo = deque(range(len(costs)))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(lead[i]) > sum(near[i].values()):
            side[i] = lead[i] > 0
            for j, c in near[i].items():
                lead[j] += c if side[i] else -c
                del near[j][i]
                todo.append(j)
    rest = [i for i, s in enumerate(side) if s is None]
    source, sink = -1, -2
    room: dict[int, dict[int, int]] = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
    for i in rest:
        if lead[i] > 0:
            room[source][i], room[i][source] = lead[i], 0
        elif lead[i] < 0:
            room[i][sink], room[sink][i] = -lead[i], 0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, c in room[a].items():
                if c > 0 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            break
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    for i in rest:
        side[i] = i in came
    return [bool(s) for s in side]


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page that hold text."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return [b for b in reader.blocks if b.text]


def main_text(html: str | None, weights: TextWeights = TextWeights()) -> str:
    """The main text of one page: its content blocks in page order, one per line."""
    blocks = page_blocks(html)
    around = frames(blocks)
    keep = source_side([b.costs(around, weights) for b in blocks], smoothness(blocks))
    return "\n".join(b.text for b, k in zip(blocks, keep) if k)


def fitted_weights(pages: DataFrame, html: str = "html") -> TextWeights:
    """Weights of a logistic regression on blocks that elements and names label, from about FIT_PAGES pages.

    Blocks are counted by their signs, which take few different values, so the table that the
    regression reads stays small.  Pages whose blocks are all of one kind, or unlabelled, give the weights set by default.
    """

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch["html"]:
                blocks = page_blocks(page)
                around = frames(blocks)
                rows += [(*b.signs(), float(known)) for b in blocks if (known := b.known(around)) is not None]
            yield pd.DataFrame(rows, columns=["length", "stop", "links", "label"], dtype="float64")

    texts = pages.select(F.col(html).alias("html"))
    share = min(1.0, FIT_PAGES / max(1, texts.count()))
    blocks = texts.sample(share, seed=1).mapInPandas(labelled, "length double, stop double, links double, label double")
    counts = stored(blocks.groupBy("length", "stop", "links", "label").agg(F.count(F.lit(1)).cast("double").alias("n")), "labelled-blocks")
    if counts.select("label").distinct().count() < 2:
        return TextWeights()
    signs = VectorAssembler(inputCols=["length", "stop", "links"], outputCol="signs").transform(counts)
    model = LogisticRegression(featuresCol="signs", weightCol="n", regParam=0.01).fit(signs)
    return TextWeights(*(UNIT * float(w) for w in (*model.coefficients, model.intercept)))


def with_main_text(pages: DataFrame, name: str, html: str = "html", weights: TextWeights | None = None) -> DataFrame:
    """``pages`` with the main text of each as a column ``name``; ``weights`` are fitted to the pages unless given."""
    weights = weights or fitted_weights(pages, html)

    @F.pandas_udf(T.StringType())
    def extract(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda page: main_text(page, weights), na_action=None)

    return pages.withColumn(name, extract.asNondeterministic()(F.col(html)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = with_main_text(pages, free_name(pages, "text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
