"""Main text of web pages, found block by block.

A page is a flat list of text blocks.  A block is described by its number of
words and its link density (share of words inside links), the same for its two
neighbours, and by the kind of element that holds it.  A decision tree trained
on a small labelled table tells article text from everything else.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of surroundings: page furniture, no hint, article.
FURNITURE, PLAIN, ARTICLE = -1, 0, 1
#: Furniture by the name of a wrapper alone; an article inside is one all the same.
NAMED = -2

#: Labelled blocks whose surroundings decide: words, link density, both of the block
#: before and after, surroundings, and whether the block is main text.
LABELLED_BLOCKS = [
    (1, 1.0, 0, 0.0, 1, 1.0, FURNITURE, 0), (2, 1.0, 1, 1.0, 2, 1.0, FURNITURE, 0),
    (12, 0.0, 1, 1.0, 9, 0.0, FURNITURE, 0), (35, 0.0, 2, 1.0, 60, 0.0, FURNITURE, 0),
    (80, 0.0, 40, 0.0, 0, 0.0, FURNITURE, 0), (22, 0.1, 70, 0.0, 0, 0.0, FURNITURE, 0),
    (6, 0.5, 55, 0.0, 3, 1.0, FURNITURE, 0), (140, 0.0, 90, 0.0, 15, 0.0, FURNITURE, 0),
    (9, 0.0, 12, 0.0, 45, 0.0, ARTICLE, 1), (1, 0.0, 8, 0.0, 60, 0.0, ARTICLE, 1),
    (60, 0.0, 9, 0.0, 75, 0.0, ARTICLE, 1), (3, 0.0, 60, 0.0, 20, 0.1, ARTICLE, 1),
    (45, 0.2, 30, 0.0, 2, 0.0, ARTICLE, 1), (5, 0.0, 120, 0.0, 18, 0.0, ARTICLE, 1),
    (12, 1.0, 50, 0.0, 44, 0.0, ARTICLE, 1), (200, 0.0, 1, 1.0, 0, 0.0, ARTICLE, 1),
    (75, 0.0, 62, 0.0, 81, 0.0, FURNITURE, 0), (48, 0.0, 33, 0.0, 29, 0.0, FURNITURE, 0),
    (17, 0.0, 5, 0.0, 24, 0.0, FURNITURE, 0), (260, 0.0, 18, 0.0, 37, 0.0, FURNITURE, 0),
    (31, 0.3, 44, 0.1, 70, 0.0, FURNITURE, 0), (8, 0.0, 90, 0.0, 110, 0.0, FURNITURE, 0),
    (19, 0.0, 26, 0.0, 19, 0.0, FURNITURE, 0), (64, 0.0, 12, 0.0, 8, 0.0, FURNITURE, 0),
    (2, 0.0, 1, 1.0, 3, 0.0, ARTICLE, 1), (4, 0.0, 2, 0.0, 1, 0.0, ARTICLE, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, ARTICLE, 1), (11, 0.0, 3, 0.0, 0, 0.0, ARTICLE, 1),
    (6, 0.9, 4, 1.0, 5, 1.0, ARTICLE, 1), (15, 0.0, 1, 0.0, 7, 0.0, ARTICLE, 1),
    (28, 0.0, 0, 0.0, 2, 1.0, ARTICLE, 1), (3, 0.6, 2, 1.0, 4, 0.8, ARTICLE, 1),
]


#: Labelled pages, as blocks in order: words, link density, and whether the block is main
#: text when the markup gives no hint.  In furniture no block is, in an article every one.
LABELLED_PAGES = [
    # Menu items, headline, paragraphs of all lengths, related links, copyright.
    [(1, 1.0, 0), (1, 1.0, 0), (2, 1.0, 0), (1, 1.0, 0), (7, 0.0, 1), (60, 0.0, 1), (12, 0.0, 1),
     (45, 0.05, 1), (8, 0.0, 1), (3, 0.0, 1), (70, 0.0, 1), (6, 1.0, 0), (8, 1.0, 0), (5, 0.0, 0)],
    # A menu in one block, right before a long paragraph; short news paragraphs.
    [(14, 1.0, 0), (52, 0.0, 1), (14, 0.0, 1), (9, 0.0, 1), (16, 0.1, 1), (11, 0.0, 1), (5, 0.0, 1),
     (13, 0.0, 1), (22, 0.9, 0), (6, 0.2, 0)],
    # A manual: headings, references in the text, steps of a few words.
    [(25, 0.95, 0), (2, 0.0, 1), (40, 0.2, 1), (4, 0.0, 1), (6, 0.0, 1), (5, 0.0, 1), (10, 0.3, 1),
     (3, 0.0, 1), (31, 0.1, 1), (15, 0.0, 1), (4, 1.0, 0), (3, 1.0, 0), (12, 0.7, 0)],
    # A front page: links with labels between them and no text.
    [(3, 1.0, 0), (2, 0.0, 0), (9, 1.0, 0), (11, 1.0, 0), (1, 0.0, 0), (8, 1.0, 0), (4, 0.0, 0),
     (10, 0.9, 0), (7, 0.8, 0), (3, 0.0, 0), (2, 1.0, 0), (8, 0.0, 0)],
    # One paragraph between two menus; a text alone.
    [(2, 1.0, 0), (3, 1.0, 0), (34, 0.0, 1), (2, 1.0, 0), (1, 1.0, 0)],
    [(2, 1.0, 0), (19, 0.1, 1), (5, 1.0, 0), (4, 0.0, 0)],
    [(5, 0.0, 1), (90, 0.0, 1), (12, 0.0, 1), (7, 0.0, 1), (130, 0.0, 1)],
    [(6, 0.0, 1), (14, 0.0, 1), (10, 0.0, 1), (16, 0.0, 1)],
]


def page_rows(words_and_links: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The features of a page's blocks: their own, those of both neighbours, surroundings."""
    around = np.pad(words_and_links, ((1, 1), (0, 0)))
    return np.column_stack([words_and_links, around[:-2], around[2:], places])


@dataclass
class Node:
    """A leaf, or a split at ``value`` of one feature."""
    answer: bool
    feature: int = -1
    value: float = 0.0
    below: Node | None = None
    above: Node | None = None


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Node:
    """Grow a tree that splits where the Gini impurity falls most."""
    share = labels.mean()
    leaf = Node(bool(share >= 0.5))
    if depth == 0 or share in (0, 1):
        return leaf
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for value in (values[1:] + values[:-1]) / 2:
            side = rows[:, feature] <= value
            impurity = sum(part.mean() * (1 - part.mean()) * len(part)
                           for part in (labels[side], labels[~side]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, value, side
    if best is None:
        return leaf
    _, feature, value, side = best
    return Node(leaf.answer, feature, float(value), train_tree(rows[side], labels[side], depth - 1),
                train_tree(rows[~side], labels[~side], depth - 1))


def train_block_classifier(blocks=LABELLED_BLOCKS, pages=LABELLED_PAGES) -> Node:
    table = np.array(blocks, float)
    rows, labels = [table[:, :-1]], [table[:, -1]]
    for page in pages:
        page = np.array(page, float)
        for place, label in ((FURNITURE, 0 * page[:, 2]), (PLAIN, page[:, 2]),
                             (ARTICLE, 0 * page[:, 2] + 1)):
            rows.append(page_rows(page[:, :2], np.full(len(page), place)))
            labels.append(label)
    return train_tree(np.concatenate(rows), np.concatenate(labels), depth=7)


_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label "
                    "mark q rp rt ruby s samp small span strike strong sub sup time tt u var "
                    "wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NO_TEXT = frozenset("head script style template noscript iframe object svg math canvas audio "
                     "video select textarea button title".split())
_FURNITURE_TAGS = frozenset("nav aside footer form dialog menu".split())
_ARTICLE_TAGS = frozenset(["article", "main"])


def _names(words: str) -> re.Pattern:
    """Class names and ids with one of ``words`` as a part.

    Names such as has-sidebar or comments-open tell what a page has, not what
    the element is."""
    return re.compile(rf"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
                      rf"(?:{words})(?![_-](?:open|closed|enabled|disabled|on|off)\b)(?:$|[\s_-])",
                      re.IGNORECASE)


_ADVERTS = r"ads?|advert\w*|promo\w*|sponsor\w*"
_COMMENTS = "comments?|replies"
_FURNITURE_NAMES = _names(
    f"{_ADVERTS}|{_COMMENTS}|banner|breadcrumbs?|consent|cookies?|disclaimer|footer|gdpr|login|menu|"
    r"modal|nav\w*|newsletter|notices?|pagination|popup|related|share|sharing|sidebar|social|"
    "subscribe|toolbar|widget")
#: Furniture around an article, but the title inside one.
_HEADER_NAMES = _names("header|masthead")
_COMMENT_NAMES = _names(_COMMENTS)
#: Furniture that consists of articles of its own: comments and teasers.
_LIST_NAMES = _names(f"{_COMMENTS}|related|{_ADVERTS}")
#: Inline elements with other such names are often part of the text, as in program code.
_INLINE_NAMES = _names(_ADVERTS)
_HIDDEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
#: Blocks that end an open block of the same group, since their end tags may be left out.
_ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
                "tr": {"td", "th", "tr"}}
#: Controls that a forgotten end tag must not let swallow the page.
_CONTROLS = frozenset(["button", "select"])
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert "
                             "menu form".split())
_IGNORED_PARENTS = frozenset(["html", "body"])


@dataclass
class Block:
    text: list[str] = field(default_factory=list)
    link_text: list[str] = field(default_factory=list)
    place: int = PLAIN


def is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN.search(attrs.get("style") or ""))


class BlockParser(HTMLParser):
    """Collects the text blocks of a page in order; never fails on broken markup."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.block = Block()
        self.open: list[tuple[str, int]] = []      # block elements and their surroundings
        self.silent: str | None = None
        self.link: int | None = None               # number of blocks around the open link
        self.dropped: list[str] = []               # inline elements whose text is left out

    def _end_block(self) -> None:
        if self.block.text:
            self.blocks.append(self.block)
        self.block = Block(place=self.open[-1][1] if self.open else PLAIN)
        self.dropped.clear()
        if self.link is not None and len(self.open) < self.link:
            self.link = None

    def _place(self, tag: str, attrs: list) -> int:
        around = self.open[-1][1] if self.open else PLAIN
        if around == FURNITURE or tag in _IGNORED_PARENTS:
            return around
        attrs = dict(attrs)
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        if (tag in _FURNITURE_TAGS or (tag == "header" and around != ARTICLE)
                or attrs.get("role") in _FURNITURE_ROLES or is_hidden(attrs)):
            return FURNITURE
        if tag in _ARTICLE_TAGS:
            return FURNITURE if _COMMENT_NAMES.search(names) else ARTICLE
        if tag == "header" or not (_FURNITURE_NAMES.search(names)
                                   or (around != ARTICLE and _HEADER_NAMES.search(names))):
            return around
        return FURNITURE if around == ARTICLE or _LIST_NAMES.search(names) else NAMED

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent:
            inside = tag in _INLINE or tag in _VOID or tag in _NO_TEXT or tag in ("option", "optgroup")
            if not (self.silent == "head" and tag == "body" or self.silent in _CONTROLS and not inside):
                return
            self.silent = None                     # an element that was never closed
        if tag == "br":
            self.block.text.append(" ")
        elif tag in _NO_TEXT:
            self.silent = tag
        elif tag in _INLINE and tag not in _VOID:
            attrs = dict(attrs)
            if tag == "a":
                self.link = len(self.open) if attrs.get("href") is not None else None
            if (tag in self.dropped or is_hidden(attrs)
                    or _INLINE_NAMES.search(f"{attrs.get('class') or ''} {attrs.get('id') or ''}")):
                self.dropped.append(tag)
        elif tag not in _INLINE:
            if tag not in _VOID:
                ended = _ENDS_BEFORE.get(tag, ()) if self.open and self.open[-1][0] != "p" else {"p"}
                while self.open and self.open[-1][0] in ended:
                    self.open.pop()
                self._end_block()
                self.open.append((tag, self._place(tag, attrs)))
            self._end_block()

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in _VOID or tag in _NO_TEXT:
            if tag in _VOID:
                self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent:
                self.silent = None
            return
        if tag in _INLINE:
            if tag == "a":
                self.link = None
            if tag in self.dropped:
                del self.dropped[len(self.dropped) - 1 - self.dropped[::-1].index(tag):]
        elif tag not in _VOID:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.silent and not self.dropped:
            self.block.text.append(data)
            if self.link is not None:
                self.block.link_text.append(data)

    def finish(self) -> list[Block]:
        self.close()
        self._end_block()
        return self.blocks


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The texts of all blocks with a word, and their features."""
    parser = BlockParser()
    parser.feed(html)
    texts, rows = [], []
    for block in parser.finish():
        words = "".join(block.text).split()
        if words:
            texts.append(" ".join(words))
            linked = len(" ".join(block.link_text).split())
            rows.append((len(words), min(1.0, linked / len(words)), block.place))
    table = np.array(rows, float).reshape(-1, 3)
    return texts, page_rows(table[:, :2], table[:, 2])


def is_main(tree: Node, features: np.ndarray) -> bool:
    while tree.below is not None:
        tree = tree.below if features[tree.feature] <= tree.value else tree.above
    return tree.answer


def main_text(html: str, tree: Node) -> str:
    """The main blocks of a page in order, joined by one space."""
    texts, features = text_blocks(html)
    return " ".join(t for t, row in zip(texts, features) if is_main(tree, row))


def extract_main_text(pages: DataFrame, tree: Node | None = None) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Character references are decoded and white space inside a block becomes
    one space.  Null, empty and wordless pages have an empty text; repeated
    rows are extracted one by one; columns besides ``page_id``, ``url`` and
    ``html`` are ignored.
    """
    tree = tree or train_block_classifier()

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [main_text(h, tree) if h else "" for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "page_id": part.column("page_id"), "url": part.column("url"),
                    "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array(map(len, texts), pa.int64())})

    return (pages.selectExpr("cast(page_id AS long) page_id", "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
