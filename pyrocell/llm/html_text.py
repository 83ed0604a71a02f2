"""Main text of web pages from flat text blocks.

A page is cut into text blocks at its block-level tags.  Each block is described by its word
count and link density, those of the blocks before and after it, and whether it stands in an
article or in page furniture.  A decision tree, trained on the small labelled table beside this
module, picks the blocks of the main text.
"""

from __future__ import annotations

import csv
import html
import re
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

LABELLED = "labelled_blocks.csv"

#: Elements whose content is never text of the page.
UNREAD = "script|style|title|noscript|template|textarea|svg|iframe|object|canvas|select"
#: A comment, an unread element, a tag (1: slash, 2: name, 3: attributes) or a declaration.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({UNREAD})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>|<[!?/][^<>]*>""",
    re.I | re.S,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
FURNITURE = frozenset("nav aside footer form button menu dialog fieldset".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright disclaimer disqus footer login menu menus modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion promoted related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "toolbar widget widgets".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none", re.I)
#: Words that turn a name into a remark on the layout, such as ``with-sidebar``.
REMARKS = frozenset(["has", "no", "with", "without"])
#: Names of the element around an article's text join one word of each set.
TEXT_OF = frozenset(["article", "entry", "post", "story"]), frozenset(["body", "content", "text"])


class Block(NamedTuple):
    """One text block; ``place`` is ``article``, ``furniture`` or ``none``."""

    text: str
    words: int
    link_words: int
    place: str


def place_of(name: str, attributes: str, around: str) -> str:
    """Where text in this element stands.  Furniture stays furniture, whatever it holds."""
    if around == "furniture" or name in FURNITURE or name == "header" and around != "article":
        return "furniture"
    if attributes and name not in ("html", "body"):
        if HIDDEN.search(attributes):
            return "furniture"
        for named in " ".join(v.strip("\"'") for v in NAMED.findall(attributes)).split():
            words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower()))
            if not words & REMARKS and (words & FURNITURE_WORDS or "header" in words and around != "article" and not words & TEXT_OF[0]):
                return "furniture"
            if words & TEXT_OF[0] and words & TEXT_OF[1]:
                around = "article"
    return "article" if name in ARTICLE else around


def text_blocks(page: str | None) -> Iterator[Block]:
    """The blocks of a page in order: references decoded, white space turned into single blanks."""
    opened: list[tuple[str, str]] = []
    pieces: list[str] = []
    linked: list[str] = []
    in_link = False

    def block() -> Iterator[Block]:
        words = " ".join(html.unescape("".join(pieces)).split())
        if words:
            link_words = len(html.unescape(" ".join(linked)).split())
            yield Block(words, words.count(" ") + 1, link_words, opened[-1][1] if opened else "none")
        pieces.clear()
        linked.clear()

    def read(piece: str) -> None:
        if piece:
            pieces.append(piece)
            if in_link:
                linked.append(piece)

    end = 0
    for found in MARKUP.finditer(page or ""):
        read(page[end : found.start()])
        end = found.end()
        slash, name, attributes = found[2], (found[3] or "").lower(), found[4]
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not slash
            continue
        if name in VOID:
            pieces.append(" ")
            continue
        yield from block()
        in_link = False
        if not slash:
            if opened and opened[-1][0] in ("p", "li", "dt", "dd", "td", "th", "tr") and (opened[-1][0] == "p" or opened[-1][0] == name):
                opened.pop()
            opened.append((name, place_of(name, attributes, opened[-1][1] if opened else "none")))
        elif any(name == o for o, _ in opened):
            while opened.pop()[0] != name:
                pass
    read((page or "")[end:])
    yield from block()


def describe(words: np.ndarray, link_words: np.ndarray, places: list[str]) -> np.ndarray:
    """Features of a page's blocks: words and link density of each block and its neighbours."""
    density = link_words / np.maximum(words, 1)
    before, after = (lambda x: np.concatenate([[0], x[:-1]])), (lambda x: np.concatenate([x[1:], [0]]))
    place = np.array(places)
    return np.column_stack([
        words, density, before(words), before(density), after(words), after(density), place == "article", place == "furniture",
    ]).astype(float)


Tree = bool | tuple[int, float, "Tree", "Tree"]


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 6) -> Tree:
    """A decision tree by Gini impurity: a verdict, or feature, threshold and the two branches."""
    verdict = bool(2 * main.sum() > len(main))
    if depth == 0 or main.all() or not main.any():
        return verdict
    spread = lambda part: len(part) * part.mean() * (1 - part.mean()) if len(part) else 0.0
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < cut
            if best is None or spread(main[low]) + spread(main[~low]) < best[0] - 1e-9:
                best = (spread(main[low]) + spread(main[~low]), feature, float(cut), low)
    if best is None or best[0] >= spread(main) - 1e-9:
        return verdict
    _, feature, cut, low = best
    return feature, cut, grow_tree(rows[low], main[low], depth - 1), grow_tree(rows[~low], main[~low], depth - 1)


def is_main(tree: Tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, cut, below, above = tree
    low = rows[:, feature] < cut
    out = np.empty(len(rows), bool)
    out[low], out[~low] = is_main(below, rows[low]), is_main(above, rows[~low])
    return out


def trained_tree() -> Tree:
    """The tree learned from the labelled table, whose rows are blocks in page order."""
    with (resources.files(__package__) / LABELLED).open() as lines:
        table = pd.DataFrame(csv.DictReader(lines)).astype({"words": int, "link_words": int, "main": int})
    pages = [rows for _, rows in table.groupby("page", sort=False)]
    features = [describe(p.words.to_numpy(), p.link_words.to_numpy(), p.place.tolist()) for p in pages]
    return grow_tree(np.concatenate(features), np.concatenate([p.main.to_numpy(bool) for p in pages]))


def main_text(page: str | None, tree: Tree) -> str:
    """The main blocks of a page, one a line; empty if there are none."""
    blocks = list(text_blocks(page))
    if not blocks:
        return ""
    rows = describe(np.array([b.words for b in blocks]), np.array([b.link_words for b in blocks]), [b.place for b in blocks])
    return "\n".join(b.text for b, main in zip(blocks, is_main(tree, rows), strict=True) if main)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; other columns are ignored.

    A null page, or one without main text, gives an empty text.
    """
    tree = trained_tree()

    @pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, tree))

    found = pages.select("page_id", "url", texts("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
