"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's events. Each block of text becomes a line with
the ratio of its characters to its tags. The ratios are smoothed with a Gaussian, and a
threshold between their two clusters marks lines of running text. They choose the content region:
what markup names as the article, if that holds most of the running text, else the smallest element
with all of it. All its blocks are kept, short ones too, but for parts that markup names as menus,
forms, notices, comments and the like. An element of such a name that holds most of the article is a
wrapper, not a part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.llm.frames import text_slices

# Elements whose text never belongs to an article.
SKIPPED = frozenset("aside button dialog footer iframe nav noscript object script select style "
                    "svg template textarea title".split())
# Elements that hold blocks; a content region is one of them.
HOLDERS = frozenset("article blockquote body center details div dl fieldset figure form header html main ol "
                    "section table tbody td th tr ul".split())
# Elements that end the block before them.
BLOCKS = HOLDERS | frozenset("address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary".split())
ARTICLES = frozenset(["article", "main"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words that name a part outside the article, if a class, id or role has no others than these and FILLERS:
# "share-buttons" does, "share-price" doesn't.
OUTSIDE = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
                    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
                    "navigation newsletter notice notices popup promo related search share sharing sidebar "
                    "signup social sponsor sponsored subscribe toolbar widget".split())
FILLERS = frozenset("area article articles bar block box button buttons container content form group inner item items link "
                    "links list main outer panel post posts region section site top bottom left right wrap wrapper".split())
# Those of them that the wrapper of a whole page is often named for too, as in "has-sidebar".
LAYOUT = frozenset("banner footer masthead menu nav navbar navigation search sidebar toolbar widget".split())
# Elements whose end tag may be left out, and the elements whose start ends them.
ENDED_BY = {"p": BLOCKS | {"aside", "dialog", "footer", "nav"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


def _outside_names(names: str) -> set[str]:
    """Words of ``OUTSIDE`` in those names that have no others but ``FILLERS``."""
    found: set[str] = set()
    for name in names.split():
        words = set(_WORDS.findall(name))
        if words <= OUTSIDE | FILLERS:
            found |= words & OUTSIDE
    return found


SMOOTHING = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)

Line = tuple[str, int, tuple[int, ...]]


class _Lines(HTMLParser):
    """Collects blocks as (text, tags, holders around it)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool]] = []   # tag, and whether its text is skipped
        self.holders: list[int] = []
        self.names: dict[int, str] = {0: "page"}
        self.titles: list[tuple[int, ...]] = []   # holders around each h1
        self.parts_outside: set[int] = set()      # holders that are forms or named in OUTSIDE
        self.own_texts: set[int] = set()          # those with texts beside the article, like comments
        self.skipping = 0
        self.parts: list[str] = []
        self.tags = 0

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append((text, self.tags, (0, *self.holders)))
            self.tags = 0
        self.parts = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """"<![" starts a comment in HTML, whatever follows."""
        return self.parse_bogus_comment(i, report)

    def _skipped(self, tag: str, given: dict[str, str | None]) -> bool:
        if tag in SKIPPED or (tag == "header" and ARTICLES.isdisjoint(self.names[h] for h in self.holders)):
            return True
        return "hidden" in given or (given.get("aria-hidden") or "").lower() == "true"

    def _close(self) -> str:
        tag, skipped = self.open.pop()
        self.skipping -= skipped
        if not skipped:
            self.holders.pop()
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in SKIPPED:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        while self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
            self._close()
        given = dict(attrs)
        named = " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()
        outside = _outside_names(named) if tag in BLOCKS and tag not in ("body", "main") else set()
        skipped = self._skipped(tag, given) or (bool(outside) and tag not in HOLDERS)
        if not (skipped or self.skipping) and (
                tag in ("h1", "main") or (tag == "article" and not outside and not self.titles and ARTICLES.isdisjoint(self.names.values()))):
            self.own_texts.difference_update(self.holders)
        if tag == "h1" and not (skipped or self.skipping):
            self.titles.append((0, *self.holders))
        if skipped or tag in HOLDERS or (self.skipping and self.open[-1][0] == tag):
            self.open.append((tag, skipped))
            self.skipping += skipped
            if not skipped:
                holder = len(self.names)
                self.holders.append(holder)
                self.names[holder] = tag
                if outside or tag == "form":
                    self.parts_outside.add(holder)
                if not LAYOUT.issuperset(outside):
                    self.own_texts.add(holder)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        else:
            self.tags += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in SKIPPED:
            self.end_block()
        if tag in (t for t, _ in self.open):
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)


def _dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Which smoothed ratios belong to the higher of two clusters."""
    weight = np.convolve(np.ones(len(ratios)), SMOOTHING, "same")
    smooth = np.convolve(ratios, SMOOTHING, "same")[:max(len(ratios), 1)][-len(ratios):] / weight[-len(ratios):]
    threshold = smooth.mean()
    for _ in range(20):
        high, low = smooth[smooth >= threshold], smooth[smooth < threshold]
        if not len(low) or not len(high) or threshold == (high.mean() + low.mean()) / 2:
            break
        threshold = (high.mean() + low.mean()) / 2
    return smooth >= threshold


def _running(lines: list[Line]) -> list[Line]:
    """The lines of running text."""
    dense = _dense_lines(np.array([len(text) / max(1, tags) for text, tags, _ in lines]))
    return [line for line, is_dense in zip(lines, dense) if is_dense] or lines


def _length(lines: list[Line]) -> int:
    return sum(len(text) for text, _, _ in lines)


def _wrappers(page: _Lines, articles: set[int]) -> set[int]:
    """Elements that look like a part outside the article, but hold most of it."""
    lines = [line for line in page.lines if page.own_texts.isdisjoint(line[2])] or page.lines
    running = _running(lines)
    article = [line for line in lines if not articles.isdisjoint(line[2])]
    # a few teasers in a side column can be marked as articles where the text itself is not
    if not article or 5 * _length(article) < _length([line for line in running if articles.isdisjoint(line[2])]):
        article = running
    held: Counter[int] = Counter()
    for text, _, holders in article:
        for holder in page.parts_outside.intersection(holders):
            held[holder] += len(text)
    most = _length(article) / 2
    return {h for h, n in held.items() if n > most}


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by line breaks; empty if it has none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    articles = {h for h, tag in parser.names.items() if tag in ARTICLES}
    lines = parser.lines
    outside = parser.parts_outside
    if lines and outside:
        outside = outside - _wrappers(parser, articles)
        lines = [line for line in lines if outside.isdisjoint(line[2])]
    if not lines:
        return ""
    running = _running(lines)
    if 2 * _length([line for line in running if not articles.isdisjoint(line[2])]) >= _length(running):
        return "\n".join(text for text, _, holders in lines if not articles.isdisjoint(holders))
    # the title counts as running text, however short it is
    titles = [h for h in parser.titles if outside.isdisjoint(h)]
    region = max(set.intersection(*(set(h) for _, _, h in running), *map(set, titles)))
    return "\n".join(text for text, _, holders in lines if region in holders)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All columns of ``pages`` but ``html_col``, with the page's main text as ``text_col``. A
    null or empty page has an empty text. A column of that name is replaced."""
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*kept, F.col(html_col))
    out = pages.select(*kept).withColumn(text_col, F.lit("")).schema

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, len(kept)):
            texts = [main_text(h) for h in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(texts, pa.string())],
                                             names=out.names)

    return rows.mapInArrow(extract, out)
