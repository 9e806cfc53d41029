"""Main text of web pages by shallow text features.

A page becomes a flat list of text blocks.  Each block has its word count and
link density and those of its neighbours, and two marks from the markup: being
in an article, and being in page furniture such as menus or adverts.  A
decision tree trained on a small labelled table tells main text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ship_package

#: Elements whose content is never shown as text of the page.
HIDDEN = "script|style|title|template|noscript|textarea|select|iframe|svg|object|button"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>]*/>|.*?(?:</\1\s*>|\Z))|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+|[^>]*)>""",
    re.I | re.S,
)
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = set("article aside body div dialog fieldset figure footer form header main nav ol section table ul".split())
FURNITURE = set("nav footer aside form dialog menu".split())
#: Words in a class, id or role that name page furniture.
FURNITURE_NAMES = set(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices notification overlay "
    "pager pagination popup promo promotion related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Words that name sections of reader comments; articles in these are comments, too.
COMMENT_NAMES = set("comment comments disqus replies reply".split())
#: Names such as "no-sidebar" tell about a page's layout, not what an element is.
LAYOUT = re.compile(r"(?:^|\s)(?:no|has|with|without|is)[-_][^\s]*", re.I)
ARTICLE_NAMES = set("article articlebody content entry main post story".split())
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
UNSEEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "article", "furniture"]
#: Made-up labelled blocks: the features above (link densities in per cent), then 1 for main text.
LABELLED_BLOCKS = """
  6 100   0   0   8 100 0 1 0
  8 100   6 100  12   0 0 1 0
 12   0   8 100   9   0 0 1 0
  9   0  12   0  64   0 1 0 1
 64   0   9   0  81   2 1 0 1
 81   2  64   0   3   0 1 0 1
  3   0  81   2  40   0 1 0 1
 40   0   3   0   1   0 1 0 1
  1   0  40   0  15  20 1 0 1
 15  20   1   0   0   0 0 1 0
  4  50   0   0   2 100 0 0 0
  2 100   4  50   3 100 0 0 0
  3 100   2 100  70   0 0 0 0
 70   0   3 100  55   5 0 0 1
 55   5  70   0   8   0 0 0 1
  8   0  55   5  90   0 0 0 1
 90   0   8   0  30  10 0 0 1
 30  10  90   0   5  80 0 0 1
  5  80  30  10   6  90 0 0 0
  6  90   5  80   7   0 0 0 0
  7   0   6  90   0   0 0 0 0
  5   0   4 100   3 100 0 0 0
 45   0  60   0  38   0 0 1 0
 38   0  45   0   2 100 0 1 0
  2 100  38   0  60   0 0 1 0
 60   0   2 100  45   0 1 1 0
 25   0  50   0  50   0 1 1 0
 10  90  50   0  33   0 1 0 1
 33   0  10  90   2   0 1 0 1
  2   0  33   0  10 100 1 0 1
 10 100   2   0   9 100 0 0 0
  9 100  10 100  11 100 0 0 0
 20  70   9 100  14  80 0 0 0
  2   0   0   0   0   0 1 0 1
  5   0   6 100   4   0 1 0 1
 14   0  90   0   0   0 0 1 0
 18   5  40   0   0   0 0 1 0
 11   0   3   0   0   0 0 1 0
  9   0   1   0   0   0 0 1 0
 70   0  85   0   0   0 0 1 0
 12   0   6 100  20   0 0 1 0
 95   0  12   0  66   0 0 1 0
 22   0   9   0  75   0 1 1 0
 16   0  35   0   2   0 1 1 0
  7   0  28   0  52   0 1 1 0
  4   0  44   0  31   0 0 1 0
 50   0   2   0   4   0 0 1 0
  6   0   2 100   1   0 1 0 1
  9   0   1 100   2   0 1 0 1
  3   0   5 100   3   0 1 0 1
 11   0   4 100  14   0 1 0 1
  4 100  60   0  50   0 1 0 1
  2 100   1 100   3 100 1 0 1
  7  60  45   0   2   0 1 0 1
 25  90  70   5  30 100 1 0 1
  1   0  12 100   1 100 1 0 1
  5  40  41   0   8  90 1 0 1
  8 100  55   0   0   0 1 0 1
  3   0   7 100  14   0 1 0 1
  2   0   6 100   2 100 0 0 0
  4   0   5 100   3 100 0 0 0
  5   0   0   0   0   0 0 0 1
  2   0   0   0   0   0 0 0 1
 12   0   0   0  30   0 0 0 1
 30   0  12   0   4   0 0 0 1
  4   0  30   0   0   0 0 0 1
"""


def blocks(html: str) -> list[tuple[str, list[float]]]:
    """Text blocks of a page in order, each with its features."""
    found: list[tuple[str, list[float]]] = []
    open_: list[tuple[str, bool, bool, bool]] = []  # containers: name, in an article, in furniture, in comments
    text: list[str] = []
    words = linked = 0
    link = False
    own = False  # the block's own element is furniture

    def close() -> None:
        nonlocal words, linked, own
        line = " ".join("".join(text).split())
        if line:
            words = line.count(" ") + 1
            _, article, furniture, _ = open_[-1] if open_ else ("", False, False, False)
            found.append((line, [words, 100 * min(1, linked / words), 0, 0, 0, 0, article, furniture or own]))
        text.clear()
        linked, own = 0, False

    def add(piece: str) -> None:
        nonlocal linked
        piece = unescape(piece)
        text.append(piece)
        if link:
            linked += len(piece.split())

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        closing, name, attributes = token.group(2, 3, 4)
        if not name:
            continue
        name = name.lower()
        if name == "a":
            link = not closing
        if name == "br":
            text.append(" ")
        if name in INLINE or name == "br":
            continue
        close()
        if closing:
            if any(n == name for n, *_ in open_):
                while open_.pop()[0] != name:
                    pass
                link = False
            continue
        listed = " ".join(LAYOUT.sub(" ", "".join(g)) for g in NAMES.findall(attributes)) if attributes else ""
        named = set(re.split(r"[^a-z0-9]+", listed.lower()))
        _, article, furniture, comments = open_[-1] if open_ else ("", False, False, False)
        names_furniture = bool(named & FURNITURE_NAMES) or bool(attributes and UNSEEN.search(attributes))
        names_furniture |= name in FURNITURE or (not article and (name == "header" or "header" in named))
        if name == "body":
            open_.append((name, False, False, False))
        elif name in CONTAINERS:
            comments |= bool(named & COMMENT_NAMES)
            if name in ("article", "main") and not comments:
                furniture = False  # whatever is wrapped around the article
            article |= name in ("article", "main") or bool(named & ARTICLE_NAMES)
            open_.append((name, article, furniture or names_furniture, comments))
        else:
            own = names_furniture
    add(html[at:])
    close()
    for (_, before), (_, after) in zip(found, found[1:]):
        after[2:4] = before[:2]
        before[4:6] = after[:2]
    return found


class DecisionTree:
    """A classification tree that splits by the lowest Gini impurity."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.label, self.split = bool(labels.mean() >= 0.5), None
        best = self._impurity(labels)
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for cut in (values[1:] + values[:-1]) / 2:
                below = rows[:, feature] < cut
                mixed = self._impurity(labels[below]) + self._impurity(labels[~below])
                if mixed < best - 1e-9:
                    best, self.split = mixed, (feature, cut)
        if self.split:
            below = rows[:, self.split[0]] < self.split[1]
            self.below, self.above = DecisionTree(rows[below], labels[below]), DecisionTree(rows[~below], labels[~below])

    @staticmethod
    def _impurity(labels: np.ndarray) -> float:
        return float(len(labels) * labels.mean() * (1 - labels.mean()))

    def predict(self, row: list[float]) -> bool:
        node = self
        while node.split:
            node = node.below if row[node.split[0]] < node.split[1] else node.above
        return node.label


@lru_cache(maxsize=1)
def main_text_tree() -> DecisionTree:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return DecisionTree(table[:, :-1], table[:, -1])


def main_text(html: str) -> str:
    """The blocks of the main text, one a line."""
    tree = main_text_tree()
    return "\n".join(text for text, features in blocks(html) if tree.predict(features))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page.

    Null or empty pages and pages without main text have an empty text.
    """
    ship_package(pages.sparkSession)

    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([main_text(h.as_py() or "") for h in column], pa.string())

    text = F.arrow_udf(extract, "string", F.ArrowUDFType.SCALAR_ITER)(F.col(html_col))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text.alias("text"))
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))
