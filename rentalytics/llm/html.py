"""Main-text extraction from web pages.

A page is read as a flat row of text blocks. Each block is described by its
number of words and its link density, the same for the blocks before and after
it, and the kind of region it stands in: an article, page furniture such as a
menu or an advert, or neither. A decision tree trained on a small table of
labelled blocks tells main text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[a-z/!?][^>]*+(?:>|\Z)", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form header main menu nav ol "
                       "section table ul".split())
FURNITURE = frozenset("aside dialog fieldset footer form menu nav".split())
#: Words in class, id and role attributes that mark page furniture.
FURNITURE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment commentform commentlist "
                            "comments commentthread consent cookie cookies discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice "
                            "pagination popup promo related reply replies share sharing sidebar signup social sponsor "
                            "sponsored subscribe toolbar widget".split())
#: Of these, names of places that hold articles of their own, such as comments or teasers.
FOREIGN_NAMES = frozenset("ad ads advert advertisement comment commentform commentlist comments commentthread discussion "
                          "disqus promo related reply replies sponsor sponsored".split())
#: Words that go with a furniture name and still leave it one, as in ``site-footer`` or ``comments-area``.
PLAIN_NAMES = frozenset("area article bar block body bottom box button buttons entry form global inner item items link "
                        "links list main page panel post posts primary secondary section site slot thread top unit x".split()) | {""}
#: ``MARKED`` is outside by a name only, which an article or main element overrides.
ARTICLE, NEITHER, OUTSIDE, MARKED = 1, 0, -1, -2

#: Labelled blocks: region, words, link density, words and link density before, words and link density after, main text.
LABELLED = """
 1  12 0.0   0 0.0  80 0.0  1
 1  80 0.0  12 0.0  60 0.0  1
 1  60 0.1  80 0.0   2 0.0  1
 1   2 0.0  60 0.1  90 0.0  1
 1   1 0.0   3 1.0   2 0.0  1
 1   3 1.0  40 0.0  50 0.0  1
 1   5 0.0   8 0.0   0 0.0  1
 1  45 0.3   5 0.0   6 1.0  1
 1   1 0.0   0 0.0   0 0.0  1
 1 200 0.0   1 1.0  12 0.2  1
 1   9 0.0  60 0.0   1 1.0  1
 1  20 0.0  70 0.0   5 1.0  1
 1   3 0.0  45 0.0  12 0.9  1
 1  12 0.9   3 0.0   1 1.0  1
 1   6 0.0   1 1.0   2 1.0  1
 1   4 0.0  12 0.9  50 0.0  1
 1   2 1.0   4 1.0   3 1.0  1
 1  14 0.0   6 1.0   0 0.0  1
 1   2 0.0  80 0.0   7 1.0  1
 1   4 0.0  30 0.0   3 1.0  1
 1   1 0.0   0 0.0   1 1.0  1
 1   5 0.0   2 1.0   1 1.0  1
-1   1 1.0   0 0.0   1 1.0  0
-1   1 1.0   1 1.0   1 1.0  0
-1   8 0.0   1 1.0  12 0.0  0
-1  15 0.0  60 0.0   0 0.0  0
-1  40 0.0  90 0.0  30 0.0  0
-1  90 0.0  80 0.0  70 0.0  0
-1  25 0.2  12 0.0  60 0.0  0
-1   4 0.5   2 1.0   5 0.0  0
-1 120 0.0  45 0.0   0 0.0  0
-1   2 0.0  70 0.0  80 0.0  0
 0  80 0.0   9 0.0  70 0.0  1
 0  35 0.0  60 0.0  40 0.1  1
 0  25 0.1  30 0.0   3 1.0  1
 0  18 0.0   2 1.0  45 0.0  1
 0  60 0.2   0 0.0   0 0.0  1
 0  15 0.0  22 0.0  30 0.0  1
 0   9 0.0   1 1.0  80 0.0  1
 0   6 0.0  45 0.0  60 0.0  1
 0   3 0.0  35 0.0  25 0.0  1
 0   4 0.0  90 0.1  50 0.0  1
 0   1 1.0   0 0.0   2 1.0  0
 0   2 1.0   1 1.0   2 1.0  0
 0   3 1.0  40 0.0   2 1.0  0
 0   2 0.0   1 1.0   1 1.0  0
 0   5 0.0   2 1.0   4 1.0  0
 0   4 0.0   0 0.0   1 1.0  0
 0  30 0.9   2 1.0   3 1.0  0
 0  20 0.8  60 0.0   2 1.0  0
 0   6 0.6   5 0.5   4 0.5  0
 0   5 0.0   3 1.0   0 0.0  0
 0   8 0.0  60 0.0  12 0.0  1
 0  12 0.0  40 0.0   0 0.0  1
 0  10 0.0  50 0.0   3 1.0  1
 0   7 0.0  15 0.0   9 0.0  1
 0  16 0.0  30 0.1   1 1.0  1
 0   3 0.0   1 1.0  40 0.0  1
 0   2 0.0   8 0.0  60 0.0  1
 0   5 0.0   2 1.0  30 0.0  1
 0  30 0.0   1 1.0   1 1.0  1
 0  24 0.1   2 1.0   3 1.0  1
 0   3 1.0   2 1.0  60 0.0  0
 0   2 1.0   1 1.0  25 0.0  0
 0   4 0.9  50 0.0   0 0.0  0
"""


@dataclass(frozen=True)
class Node:
    """A leaf with its label, or a test ``features[feature] <= limit`` and where to go on."""

    label: int
    feature: int = -1
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Node:
    """A decision tree that splits where the Gini impurity falls most."""
    label, best = int(2 * y.sum() >= len(y)), None
    if depth and 0 < y.sum() < len(y):
        for f in range(x.shape[1]):
            for limit in (np.unique(x[:, f])[:-1] + np.unique(x[:, f])[1:]) / 2:
                side = x[:, f] <= limit
                impure = sum(len(p) * p.mean() * (1 - p.mean()) for p in (y[side], y[~side]))
                best = min(best or (np.inf,), (impure, f, float(limit)))
    if best is None:
        return Node(label)
    side = x[:, best[1]] <= best[2]
    return Node(label, best[1], best[2], grow(x[side], y[side], depth - 1), grow(x[~side], y[~side], depth - 1))


@cache
def tree() -> Node:
    rows = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return grow(rows[:, :-1], rows[:, -1])


def _furniture_names(attributes: str) -> set[str]:
    """Furniture words among the class, id and role names; ``has-sidebar`` or ``comments-open`` tell of a page and give none."""
    names = " ".join(m[1] or m[2] or m[3] or "" for m in NAMED.finditer(attributes)).lower()
    words = [set(re.split(r"[^a-z]+", name)) - PLAIN_NAMES for name in names.split()]
    return set().union(*(w for w in words if w <= FURNITURE_NAMES))


def _region(tag: str, attributes: str, outer: int, top: bool) -> int:
    """The kind of region that a container opens inside one of kind ``outer``, or at the ``top`` of the page, before any text."""
    if tag == "form" and outer != OUTSIDE:  # some sites wrap the whole page in a form
        return outer if top else MARKED
    if outer == OUTSIDE or tag in FURNITURE or tag == "header" and outer != ARTICLE:
        return OUTSIDE
    if tag in ("article", "main"):
        return ARTICLE
    found = _furniture_names(attributes) if tag not in ("body", "header") else set()
    return OUTSIDE if found & FOREIGN_NAMES else MARKED if found else outer


def blocks(page: str) -> list[tuple[str, int, int, float]]:
    """Text, region, words and link density of each block of the page, in order."""
    found, stack, open_ = [], [], Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            region = max(OUTSIDE, stack[-1][1]) if stack else NEITHER
            found.append((" ".join(words), region, len(words), min(1.0, linked / len(words))))
        parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(unescape(piece))
            linked += len(parts[-1].split()) if in_link else 0

    for m in TOKEN.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[2]
        if tag in INLINE:
            continue
        close()
        if tag in CONTAINERS:
            in_link = False
            if not m[2]:
                stack.append((tag, _region(tag, m[4], stack[-1][1] if stack else NEITHER, not found and len(stack) == open_["body"])))
                open_[tag] += 1
            elif open_[tag]:
                closed = ""
                while closed != tag:
                    closed = stack.pop()[0]
                    open_[closed] -= 1
    add(page[at:])
    close()
    return found


def main_text(page: str | None) -> str:
    """The page's main text: its blocks joined by one space, character references decoded."""
    row = blocks(page or "")
    kept = []
    for k, (text, region, words, density) in enumerate(row):
        before = row[k - 1][2:] if k else (0, 0.0)
        after = row[k + 1][2:] if k + 1 < len(row) else (0, 0.0)
        features, node = (region, words, density, *before, *after), tree()
        while node.below:
            node = node.below if features[node.feature] <= node.limit else node.above
        if node.label:
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the ``keep`` columns, text and n_chars (its code points).

    A null or empty page has an empty text; repeated rows each get a row.
    """
    def run(batches):
        for b in batches:
            texts = [main_text(p) for p in b.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*keep, "text", "n_chars"])

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, html).mapInArrow(run, f"{kinds}, text string, n_chars long")
