"""Extract the main text of web pages.

A page becomes a flat list of text blocks. Each block is described by its own word count and
link density, those of its neighbours, and the kind of elements around it. A decision tree,
trained on a small table of labelled blocks, tells article text from everything else.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.llm.labelled_pages import LABELLED_PAGES
from chirpscope.llm.tables import slices

# Comments, elements without readable text, tags, declarations. Repetition is possessive, so
# malformed markup cannot make matching slow.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.I)

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MAIN = frozenset("article main".split())
_AROUND = frozenset("nav header footer aside form button menu dialog head".split())
_MAIN_NAMES = frozenset("article content entry main post story text body".split())
_AROUND_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "recommended related reply replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription tags toolbar widget".split())
FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "nearest_role", "enclosing_boilerplate", "in_article", "is_heading")


class _Around(NamedTuple):
    """The innermost open element and what all open ones say together."""

    tag: str = ""
    nearest_role: int = 0  # 1 article, -1 boilerplate, 0 neither
    boilerplate: int = 0
    in_article: bool = False
    in_heading: bool = False
    marked: bool = False

    def within(self, tag: str, role: int, marked: bool) -> _Around:
        return _Around(tag, role or self.nearest_role, self.boilerplate + (role < 0), self.in_article or role > 0,
                       self.in_heading or tag in _HEADINGS, self.marked or marked)


def text_blocks(page: str) -> list[tuple[str, list[float], bool]]:
    """The text blocks of a page in order: text, features, and whether ``data-main`` marks it."""
    blocks: list[list] = []
    parts: list[str] = []
    links: list[str] = []
    stack = [_Around()]
    open_tags: Counter[str] = Counter()
    in_link = 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = len(text.split())
            linked = len(html.unescape(" ".join(links)).split())
            around = stack[-1]
            blocks.append([text, [words, min(1.0, linked / words), 0, 0, 0, 0, around.nearest_role, around.boilerplate,
                                  float(around.in_article), float(around.in_heading)], around.marked])
        parts.clear()
        links.clear()

    def read(text: str) -> None:
        parts.append(text)
        if in_link:
            links.append(text)

    at = 0
    for match in _MARKUP.finditer(page):
        read(page[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = 0 if match["close"] else 1
        if tag not in _BLOCKS:
            continue
        finish()
        if match["close"]:
            while open_tags[tag] and (closed := stack.pop().tag):
                open_tags[closed] -= 1
                if closed == tag:
                    break
        elif tag not in _VOID:
            if stack[-1].tag == "p" or tag == stack[-1].tag == "li":
                open_tags[stack.pop().tag] -= 1  # a paragraph ends where the next block begins
            stack.append(stack[-1].within(tag, *_role(tag, match["attributes"])))
            open_tags[tag] += 1
            in_link = 0
    read(page[at:])
    finish()
    for one, other in zip(blocks, blocks[1:]):
        one[1][4:6] = other[1][:2]
        other[1][2:4] = one[1][:2]
    return [tuple(block) for block in blocks]


def _role(tag: str, attributes: str) -> tuple[int, bool]:
    found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = set(re.split(r"[^a-z]+", " ".join(v for k, v in found.items() if k != "data-main").lower()))
    role = (-1 if tag in _AROUND or names & _AROUND_NAMES else 1 if tag in _MAIN or names & _MAIN_NAMES else 0)
    return role, "data-main" in found


def train_block_classifier(spark: SparkSession, pages: tuple[str, ...] = LABELLED_PAGES):
    """Fit the tree on the blocks of labelled pages; returns nested tuples that tasks can walk.

    A node is ``(feature, threshold, at most, above)``, a leaf True for article text.
    """
    rows = [(list(map(float, features)), float(marked)) for page in pages for _, features, marked in text_blocks(page)]
    table = spark.createDataFrame(rows, "values array<double>, label double")
    model = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=1, seed=1).fit(
        table.select(array_to_vector("values").alias("features"), "label"))

    def exported(node):
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return split.featureIndex(), split.threshold(), exported(node.leftChild()), exported(node.rightChild())

    return exported(model._call_java("rootNode"))


def main_text(page: str | None, tree) -> str:
    """The article text of one page: its blocks in page order, two line breaks between them."""
    def is_main(features: list[float]) -> bool:
        node = tree
        while not isinstance(node, bool):
            feature, threshold, low, high = node
            node = low if features[feature] <= threshold else high
        return node

    return "\n\n".join(text for text, features, _ in text_blocks(page or "") if is_main(features))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars`` (code
    points). Character references are decoded once, white space inside a block becomes one
    space, and nothing of a block is cut. A null or empty page, or one without article text,
    gives an empty text. Other columns are ignored.
    """
    tree = train_block_classifier(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page.as_py(), tree) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                         F.col(source).alias("html"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
