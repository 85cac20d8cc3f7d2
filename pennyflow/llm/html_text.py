"""Main text of web pages.

A page is cut into flat blocks of text.  Whether a block belongs to the article is told
from its number of words, the share of them inside links, the same for the blocks before and after it, and
the kind of page section that holds it.  A decision tree learns the rule from a small table of
labelled blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Blocks labelled by hand: words and link share of the block, of the one before and of the
#: one after (0 words: none), the section (1 article, 0 unknown, -1 boilerplate), and whether it is main text.
LABELLED = np.array([
    # words, links, before, links, after, links, section, main
    (9, 0.0, 1, 1.0, 85, 0.0, 1, 1),
    (85, 0.0, 9, 0.0, 60, 0.0, 1, 1),
    (2, 0.0, 60, 0.0, 45, 0.0, 1, 1),
    (1, 0.0, 120, 0.0, 8, 0.0, 1, 1),
    (45, 0.1, 2, 0.0, 1, 0.0, 1, 1),
    (12, 0.4, 70, 0.0, 50, 0.0, 1, 1),
    (4, 1.0, 66, 0.0, 38, 0.0, 1, 1),
    (6, 0.0, 40, 0.0, 7, 0.0, 1, 1),
    (3, 0.0, 6, 0.0, 12, 0.0, 1, 1),
    (150, 0.0, 0, 0.0, 0, 0.0, 1, 1),
    (7, 0.0, 0, 0.0, 0, 0.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 0),
    (2, 1.0, 1, 1.0, 9, 0.0, -1, 0),
    (8, 0.0, 2, 1.0, 10, 0.0, -1, 0),
    (14, 0.0, 1, 1.0, 90, 0.0, -1, 0),
    (11, 0.0, 55, 0.0, 0, 0.0, -1, 0),
    (60, 0.0, 12, 0.0, 40, 0.0, -1, 0),
    (35, 0.0, 8, 0.5, 3, 0.0, -1, 0),
    (110, 0.1, 30, 0.0, 4, 1.0, -1, 0),
    (5, 0.2, 48, 0.0, 2, 1.0, -1, 0),
    (70, 0.0, 9, 0.0, 0, 0.0, -1, 0),
    (28, 0.0, 50, 0.0, 1, 0.0, -1, 0),
    (45, 0.0, 0, 0.0, 70, 0.0, -1, 0),
    (90, 0.0, 80, 0.0, 85, 0.0, -1, 0),
    (33, 0.0, 40, 0.0, 35, 0.0, -1, 0),
    (20, 0.0, 30, 0.0, 60, 0.0, -1, 0),
    (80, 0.0, 9, 0.0, 64, 0.0, 0, 1),
    (40, 0.0, 70, 0.0, 30, 0.1, 0, 1),
    (25, 0.1, 55, 0.0, 1, 1.0, 0, 1),
    (10, 0.0, 65, 0.0, 72, 0.0, 0, 1),
    (8, 0.0, 45, 0.0, 50, 0.0, 0, 1),
    (7, 0.0, 2, 1.0, 95, 0.0, 0, 1),
    (30, 0.0, 0, 0.0, 0, 0.0, 0, 1),
    (3, 0.0, 2, 1.0, 80, 0.0, 0, 1),
    (5, 0.0, 1, 1.0, 3, 0.0, 0, 1),
    (3, 0.0, 5, 0.0, 60, 0.0, 0, 1),
    (2, 0.0, 60, 0.0, 45, 0.0, 0, 1),
    (1, 0.0, 35, 0.0, 2, 0.0, 0, 1),
    (2, 0.0, 1, 0.0, 3, 0.0, 0, 1),
    (3, 0.0, 2, 0.0, 40, 0.0, 0, 1),
    (5, 0.0, 50, 0.0, 0, 0.0, 0, 1),
    (4, 0.0, 70, 0.0, 2, 1.0, 0, 1),
    (6, 0.0, 0, 0.0, 30, 0.0, 0, 1),
    (2, 0.0, 0, 0.0, 4, 0.0, 0, 1),
    (3, 1.0, 66, 0.0, 38, 0.0, 0, 1),
    (4, 1.0, 25, 0.0, 50, 0.1, 0, 1),
    (80, 0.0, 5, 1.0, 40, 0.0, 0, 1),
    (40, 0.0, 9, 0.0, 3, 1.0, 0, 1),
    (30, 0.0, 2, 1.0, 3, 1.0, 0, 1),
    (10, 0.0, 2, 1.0, 3, 1.0, 0, 1),
    (12, 0.0, 1, 1.0, 1, 1.0, 0, 1),
    (25, 0.0, 1, 1.0, 2, 1.0, 0, 1),
    (60, 0.0, 2, 1.0, 1, 1.0, 0, 1),
    (90, 0.0, 4, 1.0, 6, 1.0, 0, 1),
    (12, 0.0, 30, 0.0, 2, 1.0, 0, 1),
    (12, 0.0, 6, 1.0, 50, 0.0, 0, 1),
    (5, 0.0, 8, 1.0, 60, 0.0, 0, 1),
    (4, 0.0, 20, 0.0, 3, 1.0, 0, 1),
    (2, 0.0, 12, 0.0, 1, 1.0, 0, 1),
    (3, 0.0, 2, 0.0, 4, 1.0, 0, 1),
    (40, 0.0, 12, 0.4, 30, 0.0, 0, 1),
    (5, 0.0, 20, 0.3, 40, 0.0, 0, 1),
    (15, 0.0, 10, 0.5, 0, 0.0, 0, 1),
    (2, 0.0, 30, 0.6, 25, 0.0, 0, 1),
    (3, 0.0, 2, 1.0, 2, 0.0, 0, 1),
    (2, 0.0, 1, 1.0, 4, 0.0, 0, 1),
    (6, 0.0, 1, 1.0, 1, 0.0, 0, 1),
    (2, 0.0, 2, 1.0, 1, 1.0, 0, 0),
    (3, 0.0, 1, 1.0, 2, 1.0, 0, 0),
    (1, 1.0, 2, 1.0, 2, 0.0, 0, 0),
    (2, 1.0, 1, 1.0, 60, 0.0, 0, 0),
    (1, 1.0, 3, 1.0, 90, 0.0, 0, 0),
    (2, 1.0, 1, 1.0, 15, 0.0, 0, 0),
    (1, 1.0, 12, 0.0, 2, 1.0, 0, 0),
    (1, 1.0, 60, 0.0, 0, 0.0, 0, 0),
    (2, 1.0, 40, 0.0, 1, 1.0, 0, 0),
    (3, 1.0, 80, 0.0, 2, 1.0, 0, 0),
    (1, 1.0, 120, 0.0, 4, 0.0, 0, 0),
    (2, 1.0, 2, 0.0, 1, 1.0, 0, 0),
    (3, 1.0, 2, 1.0, 4, 1.0, 0, 0),
    (2, 1.0, 0, 0.0, 3, 1.0, 0, 0),
    (6, 0.8, 50, 0.0, 5, 0.9, 0, 0),
    (12, 0.7, 4, 1.0, 8, 0.6, 0, 0),
    (25, 0.8, 3, 1.0, 20, 0.9, 0, 0),
    (5, 0.0, 3, 1.0, 4, 1.0, 0, 0),
    (6, 0.0, 4, 0.5, 0, 0.0, 0, 0),
])

#: Elements whose content is never text, those that end a block, and those that make up a section.
SILENT = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "title",
          "button", "select", "textarea", "datalist"}
SECTIONS = {"article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "dialog", "menu",
            "ul", "ol", "dl", "table", "figure", "details", "fieldset"}
BLOCKS = SECTIONS | {"html", "head", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th",
                     "caption", "figcaption", "blockquote", "pre", "hr", "address", "summary", "legend", "option"}
#: Section elements, and words in a class or id, that mark what is not the article.
ASIDE = {"nav", "footer", "aside", "dialog", "menu"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsored", "promo", "cookie", "cookies",
               "consent", "notice", "popup", "modal", "sidebar", "comment", "comments", "replies", "disqus", "menu", "nav",
               "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "footer", "header", "masthead", "share",
               "sharing", "social", "related", "recommended", "newsletter", "subscribe", "subscription", "widget", "login"}
#: Those of the words that are never the subject of an article.
CERTAIN_NAMES = {"comment", "comments", "replies", "disqus", "cookie", "cookies", "consent", "popup", "modal", "login"}
#: Those that also describe the layout of a wrapper around the whole page.
LAYOUT_NAMES = {"banner", "sidebar", "menu", "nav", "navbar", "navigation", "footer", "header", "masthead", "widget"}
#: Words beside them that tell the state of a page (has-sidebar, comments-open), and those that make a header the article's.
STATES = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled"}
ARTICLE_NAMES = {"entry", "post", "article", "story"}
#: Elements that prose stands in.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "article", "main"}


#: A doubtful section: its tag, its number, and the share of the prose above which it isn't boilerplate.
Doubt = tuple[str, int, float]


class Blocks(HTMLParser):
    """Collects the blocks of a page: text, words, linked words and section.

    A form, or a word in a class, may mark a part beside the article, a wrapper around the
    whole page, or the subject of the article.  Such sections are kept as doubts until the
    page is read.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.linked, self.in_link, self.silent, self.inside = 0, False, "", 0
        self.sections: list[tuple[str, int, tuple[Doubt, ...]]] = []
        self.doubts: list[tuple[Doubt, ...]] = []
        self.opened, self.prose = 0, set()

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            _, section, doubts = self.sections[-1] if self.sections else ("", 0, ())
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), section))
            self.doubts.append(doubts)
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            self.inside += tag in SECTIONS
        elif tag in SILENT:
            self.silent, self.inside = tag, 0
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if tag in SECTIONS:
                self.sections.append((tag, *self.section(tag, attrs)))
            if tag in PROSE and self.sections:
                self.prose.update(self.sections[-1][2])

    def section(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, tuple[Doubt, ...]]:
        """Mark of a section that begins, and the doubtful sections that hold it, itself included."""
        _, around, doubts = self.sections[-1] if self.sections else ("", 0, ())
        names = set()
        for name in (n for key, value in attrs if key in ("class", "id", "role") for n in (value or "").lower().split()):
            words = set(re.split(r"[^a-z]+", name))
            if not words & STATES:
                names |= words - {"header"} if around > 0 or tag == "article" or words & ARTICLE_NAMES else words
        names &= ASIDE_NAMES
        if tag == "main":
            return 1, ()
        if tag == "article":
            # Its class tells what it is about, unless it is a reader's comment.
            names &= {"comment", "comments"}
        if around < 0 or tag in ASIDE or names & CERTAIN_NAMES or tag == "header" and not around:
            return -1, doubts
        if tag == "article":
            around, doubts = 1, tuple(d for d in doubts if d[0] != "form")
        if names or tag == "form":
            self.opened += 1
            doubts += ((tag, self.opened, 0.8 if names - LAYOUT_NAMES else 0.5),)
        return around, doubts

    def settled(self) -> list[tuple[str, int, int, int]]:
        """The blocks, with doubtful sections marked as boilerplate unless they wrap the page.

        A wrapper holds most words of the article, or of all unmarked text if there is no article.
        One whose name may be a subject holds nearly all.
        """
        best = max((b[3] for b in self.blocks), default=-1)
        held, total = Counter(), 0
        for (_, words, linked, section), doubts in zip(self.blocks, self.doubts):
            if section == best:
                total += words - linked
                held.update(dict.fromkeys(doubts, words - linked))
        wrappers = {d for d in self.prose if held[d] > total * d[2]}
        return [block if wrappers.issuperset(doubts) else (*block[:3], -1) for block, doubts in zip(self.blocks, self.doubts)]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.silent and tag != self.silent and tag in SECTIONS:
            # An element that was never closed ends with the section around it.
            self.inside -= 1
            self.silent = self.silent if self.inside >= 0 else ""
        if self.silent:
            self.silent = "" if tag == self.silent else self.silent
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            if any(tag == section[0] for section in self.sections):
                while self.sections.pop()[0] != tag:
                    pass

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips ``<![...>``, which the parser would refuse if it isn't well formed."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.split())


def blocks_of(html: str | None) -> list[tuple[str, int, int, int]]:
    """Text, number of words, number of linked words and section of each block of a page."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.settled()


def features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """One row for each block, with the columns of :data:`LABELLED` but the last."""
    own = np.array([(n, linked / n) for _, n, linked, _ in blocks], dtype=float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.hstack([own, around[:-2], around[2:], np.array([b[3] for b in blocks], dtype=float).reshape(-1, 1)])


def grow(rows: np.ndarray, depth: int = 5):
    """A decision tree for labelled rows: a label, or (column, limit, tree up to it, tree above it).

    Each split is the one that leaves the least mixed labels; a leaf has the most frequent one.
    """
    labels = rows[:, -1]
    best = None
    if depth and 0 < labels.mean() < 1:
        for column in range(rows.shape[1] - 1):
            values = np.unique(rows[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                left = rows[:, column] <= limit
                mixed = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[left], labels[~left]))
                if best is None or mixed < best[0] - 1e-9:
                    best = mixed, column, limit, left
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, limit, left = best
    return column, limit, grow(rows[left], depth - 1), grow(rows[~left], depth - 1)


def decide(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's label for each row of features."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, limit, low, high = tree
    return np.where(rows[:, column] <= limit, decide(low, rows), decide(high, rows))


def main_text(html: str | None, tree) -> str:
    """Main blocks of a page in order, with an empty line between them."""
    blocks = blocks_of(html)
    return "\n\n".join(block[0] for block, main in zip(blocks, decide(tree, features(blocks))) if main)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of the main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  Null and
    empty pages, and pages without an article, have an empty text.  Every row gives one row.
    """
    tree = grow(LABELLED)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, tree) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")
