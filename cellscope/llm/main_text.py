"""The main text of web pages, without menus, notices, adverts, forms and comments.

A page becomes a flat list of text blocks. Each block is described by its words, the share
of them inside links, the same of the blocks before and after it, and whether it stands in
an article or in page furniture. A decision tree, trained on a small table of labelled
blocks, tells main text from the rest.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Blocks of made-up pages in page order, labelled by hand: main text or not.
LABELLED_BLOCKS = Path(__file__).with_name("labelled_blocks.csv")

#: Where a block stands. In FIXED furniture an article does not count as one: it is a
#: reader's comment or a teaser.
ARTICLE, NONE, FURNITURE, FIXED = 1, 0, -1, -2

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
_TAGS = {"article": ARTICLE, "main": ARTICLE, "nav": FIXED, "aside": FIXED, "footer": FIXED, "menu": FIXED}
_TAGS |= dict.fromkeys("header form dialog button select fieldset head".split(), FURNITURE)
#: Words in the class, id or role of an element that tell what it holds.
_NAMES = dict.fromkeys("article entry post story".split(), ARTICLE)
_NAMES |= dict.fromkeys(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs consent cookie cookies copyright dialog form login masthead modal newsletter "
    "notice notification popup promo promotion search share sharing signup social sponsor sponsored subscribe toolbar widget".split(),
    FURNITURE,
)
_NAMES |= dict.fromkeys(
    "comment comments commentlist complementary contentinfo discussion footer menu nav navbar navigation pagination related replies reply respond sidebar".split(), FIXED
)
#: Start tags that end an open element of the same kind, unless one of these opened since.
_CLOSES = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_VOID = frozenset(("hr",))

# Quotes count only behind "=", as in browsers. What is never closed ends with the page, so
# each character is read once.
_ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
_MARKUP = re.compile(
    r"<!--(?:.*?--!?>|.*\Z)"
    rf"|<(script|style|title|textarea|noscript|template|iframe|svg|math|object)(?=[\s/>]){_ATTRIBUTES}(?:>(?:.*?</\1(?=[\s/>])[^>]*+(?:>|\Z)|.*\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""(?:^|[\s"'/])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"[\x20\x09-\x0D]+")


def _place(tag: str, attributes: str, around: int) -> int:
    """Where the text of a new element stands, given where the element itself does."""
    if around == FIXED:
        return FIXED
    named = [_NAMES.get(name.lower(), NONE) for value in _NAMED.findall(attributes) for name in _NAME.findall(value)] if attributes and tag not in ("html", "body") else []
    own = min([_TAGS.get(tag, NONE), *named])
    if own < 0:
        return around if tag == "header" and around == ARTICLE and not any(named) else own
    return max([own, _TAGS.get(tag, NONE), *named]) or around


class _Open:
    """The open block elements of a page."""

    def __init__(self):
        self.stack, self.counts = [("", NONE)], Counter()

    def start(self, tag: str, attributes: str) -> None:
        if self.stack[-1][0] == "p":
            self.pop()
        if self.stack[-1][0] in _CLOSES.get(tag, ()):
            self.pop()
        if tag not in _VOID:
            self.stack.append((tag, _place(tag, attributes, self.stack[-1][1])))
            self.counts[tag] += 1

    def pop(self) -> str:
        tag, _ = self.stack.pop()
        self.counts[tag] -= 1
        return tag

    def end(self, tag: str) -> None:
        if self.counts[tag]:
            while self.pop() != tag:
                pass


def text_blocks(html: str) -> list[tuple[str, int, int, int, int]]:
    """The blocks of a page: text, place, heading (0 or 1), words, and words inside links."""
    blocks, parts, linked, open_, in_link, at = [], [], 0, _Open(), False, 0

    def finish() -> None:
        nonlocal linked
        if text := _SPACE.sub(" ", "".join(parts)).strip(" "):
            tag, place = open_.stack[-1]
            words = text.count(" ") + 1
            blocks.append((text, max(place, FURNITURE), int(tag in ("h1", "h2", "h3", "h4", "h5", "h6")), words, min(linked, words)))
        parts.clear()
        linked = 0

    def read(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(unescape(piece))
            if in_link:
                linked += len(parts[-1].split())

    for found in _MARKUP.finditer(html):
        read(html[at : found.start()])
        at = found.end()
        _, closing, tag, attributes = found.groups()
        tag = (tag or "").lower()
        if tag in _BLOCKS:
            finish()
            in_link = False
            if closing:
                open_.end(tag)
            else:
                open_.start(tag, attributes)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
    read(html[at:])
    finish()
    return blocks


def features(pages: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Describe blocks by themselves and their neighbours on the same page.

    ``rows`` has place, heading, words and linked words of each block, ``pages`` its page.
    """
    place, heading, words, linked = rows.T.astype(float)
    own = np.stack([words, linked / np.maximum(words, 1)], axis=1)
    edge = np.zeros((1, 2))
    same = (pages[1:] == pages[:-1])[:, None]
    before, after = np.vstack([edge, own[:-1] * same]), np.vstack([own[1:] * same, edge])
    return np.hstack([place[:, None], heading[:, None], own, before, after])[: len(rows)]


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6, least: int = 2) -> tuple | float:
    """A decision tree of (column, limit, tree up to it, tree above it); leaves are shares of true.

    Splits lower the Gini impurity most; ties take the first column and the lowest limit.
    """
    share, best = float(y.mean()), None
    if depth and 0 < share < 1:
        for column in range(x.shape[1]):
            order = np.argsort(x[:, column], kind="stable")
            values, hits = x[order, column], np.cumsum(y[order])
            left = np.arange(1, len(y))
            a, b = hits[:-1] / left, (hits[-1] - hits[:-1]) / (len(y) - left)
            impurity = left * a * (1 - a) + (len(y) - left) * b * (1 - b)
            impurity[(values[1:] == values[:-1]) | (left < least) | (len(y) - left < least)] = np.inf
            i = int(np.argmin(impurity)) if len(impurity) else 0
            if len(impurity) and impurity[i] < (best[0] if best else len(y) * share * (1 - share)) - 1e-9:
                best = impurity[i], column, (values[i] + values[i + 1]) / 2
    if best is None:
        return share
    _, column, limit = best
    low = x[:, column] <= limit
    return column, float(limit), grow_tree(x[low], y[low], depth - 1, least), grow_tree(x[~low], y[~low], depth - 1, least)


def apply_tree(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """The share of true in the leaf that each row reaches."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    column, limit, low, high = tree
    return np.where(x[:, column] <= limit, apply_tree(low, x), apply_tree(high, x))


def train_block_tree(path: Path | str = LABELLED_BLOCKS) -> tuple | float:
    """Train the tree on a table with page, place, heading, words, linked and main."""
    with open(path, newline="") as file:
        rows = list(csv.DictReader(file))
    places = {"article": ARTICLE, "none": NONE, "furniture": FURNITURE}
    table = np.array([[places[r["place"]], int(r["heading"]), int(r["words"]), int(r["linked"])] for r in rows])
    return grow_tree(features(np.array([r["page"] for r in rows]), table), np.array([r["main"] == "1" for r in rows]))


def _extract(tree: tuple | float, rows: int = 256):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                found = [text_blocks(html or "") for html in part["html"].to_pylist()]
                pages = np.repeat(np.arange(len(found)), [len(blocks) for blocks in found])
                table = np.array([b[1:] for blocks in found for b in blocks]).reshape(-1, 4)
                main = iter((apply_tree(tree, features(pages, table)) >= 0.5).tolist())
                texts = ["\n".join([b[0] for b, keep in zip(blocks, [next(main) for _ in blocks]) if keep]) for blocks in found]
                yield pa.record_batch({"page_id": part["page_id"], "url": part["url"], "text": pa.array(texts, pa.string())})

    return run


def extract_main_text(pages: DataFrame, tree: tuple | float | None = None) -> DataFrame:
    """The main text of each page: its blocks in page order, one in a line.

    ``pages`` has page_id, url and html. Character references are decoded and white space
    inside a block is one space; a line break tag counts as white space. Returns page_id, url
    and text, one row for each row of pages. Pages that are null or empty or have no main text
    give an empty text. Other columns are ignored. ``tree`` is one of :func:`train_block_tree`,
    by default that of :data:`LABELLED_BLOCKS`.
    """
    chosen = pages.select("page_id", "url", "html")
    schema = chosen.select("page_id", "url").schema.add("text", "string")
    return chosen.mapInArrow(_extract(train_block_tree() if tree is None else tree), schema)
