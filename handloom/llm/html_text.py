"""Extract the main text of web pages with gradient-boosted trees over DOM nodes.

A page is parsed into its block elements. Each is described by its depth, how much text and how many
links its subtree holds, how it compares with its siblings, and the words in its tag, class and id.
Boosted trees give the chance that a block holds main text. The blocks are then decided together, from
the leaves up: a block can only be kept inside kept ones, and dropping a block drops all it holds, so
the choice with the largest joint probability never contradicts itself.

The trees learn from a bounded sample of pages, those that mark their article if there are any. From its paragraphs and its
other texts further pages are put together, with other layouts, names and inserts, so that the model
does not depend on one site's markup.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import dataclass
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handloom.llm.tables import in_slices
from handloom.session import new_run_folder

# Elements that start a block of their own, those without an end tag, and those whose text is never shown
# or belongs to a form control.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot
th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("""script style head title template noscript button select option textarea svg iframe object canvas
audio video datalist""".split())
# Elements that an opening tag ends if they are still open, up to the nearest of the containers.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
CONTAINERS = frozenset("html body div section article main table ul ol dl td th form aside nav header footer blockquote".split())
# Words in tags, classes and ids that speak for main text or against it.
FOR = frozenset("article main content post entry story text body prose".split())
AGAINST = frozenset("""nav navigation navbar menu breadcrumb breadcrumbs header masthead footer aside sidebar side widget ad ads
advert advertisement sponsored sponsor promo banner notice cookie cookies consent alert popup modal newsletter subscribe signup
form login search share sharing social related recommended comment comments reply replies discussion disqus respond pagination
pager tags meta copyright legal toolbar dialog""".split())
# Elements that hold a piece of a longer text.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKS = re.compile(r"[.,;:!?]")


class Page(HTMLParser):
    """The block elements of a page in order, and its runs of text with the block that holds each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.marked = [-1], ["#page"], [frozenset()], [False]
        self.runs: list[list] = []
        self.open: list[tuple[str, int]] = []
        self.links = self.unseen = 0
        self.fresh = True
        self.feed(html)
        self.close()

    @property
    def block(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _pop(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.links -= tag == "a"
            self.unseen -= tag in UNSEEN
            self.fresh |= tag in BLOCKS
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        ends = ("p",) if tag in BLOCKS and tag not in ENDS else ENDS.get(tag, ())
        for depth in range(len(self.open) - 1, -1, -1) if ends else ():
            if self.open[depth][0] in ends:
                self._pop(depth)
                break
            if self.open[depth][0] in CONTAINERS:
                break
        block = self.block
        if tag in BLOCKS:
            words = [tag]
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    words += (w.lower() for w in _NAME_PARTS.findall(value))
            self.parent.append(block)
            self.tag.append(tag)
            self.names.append(frozenset(words))
            self.marked.append(any(name == "data-main-text" for name, _ in attrs))
            block, self.fresh = len(self.tag) - 1, True
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self.open.append((tag, block))
            self.links += tag == "a"
            self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._pop(depth)
                break

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        if self.fresh or not self.runs:
            self.runs.append([self.block, [], 0])
            self.fresh = False
        self.runs[-1][1].append(data)
        if self.links:
            self.runs[-1][2] += len(data)

    def texts(self) -> list[tuple[int, str, int]]:
        """(block, text, characters in links) of every run that isn't blank."""
        return [(block, text, links) for block, parts, links in self.runs if (text := " ".join("".join(parts).split()))]


def describe(page: Page) -> np.ndarray:
    """A row of features for each block."""
    n = len(page.tag)
    chars, links, marks, blocks, first = [0] * n, [0] * n, [0] * n, [1] * n, [None] * n
    before = 0
    for block, text, linked in page.texts():
        chars[block] += len(text)
        links[block] += linked
        marks[block] += len(_MARKS.findall(text))
        first[block] = before if first[block] is None else first[block]
        before += len(text)
    children = [0] * n
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        chars[up] += chars[i]
        links[up] += links[i]
        marks[up] += marks[i]
        blocks[up] += blocks[i]
        children[up] += 1
        if first[i] is not None:
            first[up] = first[i] if first[up] is None else min(first[i], first[up])
    depth, good, bad, place = [0] * n, [0] * n, [0] * n, [0] * n
    rows = np.zeros((n, 17))
    for i in range(n):
        up, tag, names = max(page.parent[i], 0), page.tag[i], page.names[i]
        own_good, own_bad = len(names & FOR), len(names & AGAINST)
        if i:
            depth[i] = depth[up] + 1
            place[up] += 1
        good[i], bad[i] = good[up] + own_good, bad[up] + own_bad
        size = chars[i] or 1
        rows[i] = (depth[i], math.log1p(chars[i]), links[i] / size, chars[i] / max(before, 1), chars[i] / blocks[i],
                   marks[i] / size, (first[i] or 0) / max(before, 1), place[up], children[up], chars[i] / max(chars[up], 1),
                   own_good, own_bad, good[i], bad[i], tag == "p", tag[0] == "h" and tag[1:].isdigit(), blocks[i])
    return rows


def holds_main_text(page: Page) -> np.ndarray:
    """Which blocks hold marked text somewhere below them, in a page made for learning."""
    holds = [False] * len(page.tag)
    for block, _, _ in page.texts():
        holds[block] |= page.marked[block]
    for i in range(len(holds) - 1, 0, -1):
        holds[page.parent[i]] |= holds[i]
    return np.array(holds)


def article_parts(html: str, marked: bool = True) -> tuple[list[str], list[str]]:
    """The paragraphs of a page's article, and its other texts.

    The article is what an article or main element holds. If pages aren't ``marked`` that way, it is
    the block whose paragraphs hold the most text outside links.
    """
    page, against = Page(html), [False]
    for i in range(1, len(page.tag)):
        against.append(against[page.parent[i]] or bool(page.names[i] & AGAINST))
    roots = {i for i, tag in enumerate(page.tag) if tag in ("article", "main")}
    if not marked:
        plain = Counter()
        for block, text, links in page.texts():
            home = page.parent[block] if page.tag[block] in PARAGRAPHS else block
            plain[home] += 0 if against[block] else len(text) - links
        roots = {block for block, size in plain.most_common(1) if size}
    inside = [0 in roots]
    for i in range(1, len(page.tag)):
        inside.append((inside[page.parent[i]] or i in roots) and not page.names[i] & AGAINST)
    parts: tuple[list[str], list[str]] = ([], [])
    for block, text, _ in page.texts():
        parts[not inside[block]].append(text)
    return parts


def practice_page(main: list[str], other: list[str], draw: random.Random) -> str:
    """Lay the texts of a page out in a new way, with marks on the main text."""
    words, against = " ".join(other).split() or ["more"], sorted(AGAINST)
    plain = draw.random() < 0.5

    def short(n: int) -> str:
        return escape(" ".join(draw.choice(words) for _ in range(draw.randint(1, n))))

    def clutter(kind: str | None = None) -> str:
        name = kind or draw.choice(against)
        tag = name if name in BLOCKS and not plain else "div"
        label = draw.choice(['class="{}"', 'id="{}"', 'class="x {}-box"']).format(name) if tag == "div" else ""
        inside = draw.choice([lambda: short(25), lambda: "".join(f"<p>{short(40)}</p>" for _ in range(draw.randint(1, 6))), lambda: (
            "<ul>" + "".join(f'<li><a href="#">{short(3)}</a></li>' for _ in range(draw.randint(2, 9))) + "</ul>")])()
        return f"<{tag} {label}>{inside}</{tag}>"

    body = []
    for i, text in enumerate(main):
        tag = "h1" if i == 0 else draw.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote"])
        body.append(f"<{tag} data-main-text>{escape(text)}</{tag}>")
        if draw.random() < 0.1:
            body.append(clutter())
    wrap = draw.choice(["article", "main", "section", 'div class="content"', 'div id="post"', "div", "div"])
    parts = [clutter(k) for k in ("header", "nav", "ad") if draw.random() < 0.8]
    parts += [f"<{wrap}>", *body, f"</{wrap.split()[0]}>"]
    parts += [clutter(k) for k in ("sidebar", "comments", "form", "footer") if draw.random() < 0.6]
    return f"<html><body>{''.join(parts)}</body></html>"


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays (tree, node); leaves point to themselves."""

    feature: np.ndarray
    border: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, border, left, right, value in zip(self.feature, self.border, self.left, self.right, self.value):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = np.where(rows[each, feature[at]] <= border[at], left[at], right[at])
            total += value[at]
        return 2 * total


def learn_main_blocks(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = 150,
                      characters: int = 50_000, trees: int = 20, depth: int = 5, seed: int = 5) -> Trees | None:
    """Learn from the ``sample`` pages with an article whose ids have the smallest hashes.

    If no page has an article or main element with text, any pages serve, and their article is told by
    where most of the text is. Pages longer than ``characters`` are not used for learning. None if no
    page holds enough to learn from.
    """
    place = F.xxhash64(id_col)
    short = pages.filter(F.length(html_col) <= characters)

    @F.arrow_udf("boolean")
    def has_article(html: pa.Array) -> pa.Array:
        return pa.array([bool(article_parts(page)[0]) for page in html.to_pylist()], pa.bool_())

    def drawn(chosen: Column, marked: bool = True) -> list[tuple[list[str], list[str]]]:
        # Only hashes are ranked; the pages themselves are read once it is known which ones count.
        first = short.filter(chosen).select(place.alias("place")).orderBy("place").limit(sample).collect()
        rows = short.filter(place.isin([row[0] for row in first])).filter(chosen).orderBy(place, html_col).limit(sample)
        return [parts for row in rows.select(html_col).collect() if (parts := article_parts(row[0], marked))[0]]

    # The tag is quick to find. All pages that have it are parsed only if those drawn hold no text in it.
    tagged = F.col(html_col).rlike("(?i)<(article|main)")
    draw, features, labels = random.Random(seed), [], []
    for main, other in drawn(tagged) or drawn(tagged & has_article(html_col)) or drawn(F.trim(html_col) != "", marked=False):
        for _ in range(3):
            page = Page(practice_page(main[:draw.randint(1, 40)], other, draw))
            features.append(describe(page))
            labels.append(holds_main_text(page))
    if not labels or np.concatenate(labels).all():
        return None
    spark = pages.sparkSession
    table = spark.createDataFrame([(Vectors.dense(x), float(y)) for x, y in zip(np.concatenate(features), np.concatenate(labels))],
                                  ["features", "label"]).coalesce(1)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(table)
    path = new_run_folder(spark, "main_blocks_model")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    shape = (trees, max(r["id"] for r in nodes) + 1)
    found = Trees(np.zeros(shape, np.int64), np.full(shape, np.inf), *np.tile(np.arange(shape[1]), (2, trees, 1)), np.zeros(shape), depth)
    for r in nodes:
        at = r["treeID"], r["id"]
        found.value[at] = r["prediction"] * model.treeWeights[r["treeID"]]
        if r["leftChild"] >= 0:
            found.feature[at], found.border[at] = r["split"]["featureIndex"], r["split"]["leftCategoriesOrThreshold"][0]
            found.left[at], found.right[at] = r["leftChild"], r["rightChild"]
    return found


def kept_blocks(parent: list[int], log_odds: np.ndarray) -> list[bool]:
    """The most likely choice of blocks in which every kept block lies inside kept ones."""
    gain = log_odds.tolist()
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    kept = [gain[0] > 0]
    for i in range(1, len(gain)):
        kept.append(kept[parent[i]] and gain[i] > 0)
    return kept


def main_text(html: Column, trees: Trees | None) -> Column:
    """The main text of each page: blocks in page order, joined by two line breaks.

    White space inside a block becomes one space. NULL, empty and blank pages have an empty text, and
    so has every page if there was nothing to learn from.
    """
    def extract_some(pages: pa.Array) -> pa.Array:
        parsed = [Page(html or "") for html in pages.to_pylist()]
        if not parsed or trees is None:
            return pa.array([""] * len(parsed), pa.string())
        odds = np.split(trees.log_odds(np.concatenate([describe(p) for p in parsed])), np.cumsum([len(p.tag) for p in parsed])[:-1])
        texts = []
        for page, scores in zip(parsed, odds):
            kept = kept_blocks(page.parent, scores)
            texts.append("\n\n".join(text for block, text, _ in page.texts() if kept[block]))
        return pa.array(texts, pa.string())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return in_slices(extract_some, pages)
    return extract(html)
