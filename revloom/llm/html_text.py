"""Main text of web pages, from parser events and text-to-tag ratios.

The standard-library parser streams a page's tags and texts.  Elements that are never content (menus,
footers, forms, adverts and so on) are skipped.  The other text forms lines, one per block element,
each with its ratio of text to tags.  Blocks whose class names only hint at such an element are left out too, unless they
hold the article itself.  The ratios are smoothed along the page with a Gaussian, and
lines over a threshold mark the content regions: the containers these lines stand in, taken whole, so
that short paragraphs between long ones stay.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose whole subtree is left out.
SKIPPED = frozenset(
    "head script style noscript template title nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: Names in class, id or role that mark the same.  As a part of a name, like ``site-footer``, they do so too, but for a block only
#: if it does not hold most of the text with its main heading.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice notification alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo comment comments disqus replies "
    "share sharing social related newsletter subscribe subscription login search hidden".split()
)
#: First and last parts of names that tell how an element looks or what it goes with, not what it is.
STATE_FIRST = frozenset("has with without no not can js overflow wp".split())
STATE_LAST = frozenset("open closed enabled disabled active visible on off".split())
BLOCKS = frozenset(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
REGIONS = frozenset("article main".split())
CONTAINERS = REGIONS | frozenset("div section td body".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What a start tag ends without an end tag: pairs of the elements ended and those that they are not looked for beyond.
_CELLS, _TABLES = frozenset("table td th caption template object button".split()), frozenset("table template".split())
_LISTS = _CELLS | frozenset("ul ol dl menu section article blockquote aside nav main form fieldset details figure header footer".split())
ENDED_BY: dict[str, list[tuple[frozenset[str], frozenset[str]]]] = {
    tag: [(frozenset(["p"]), _CELLS)]
    for tag in "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre search section summary table ul".split()
}
ENDED_BY["li"] = [(frozenset(["li"]), _LISTS), *ENDED_BY["p"]]
ENDED_BY["dd"] = ENDED_BY["dt"] = [(frozenset(["dd", "dt"]), _LISTS), *ENDED_BY["p"]]
ENDED_BY["td"] = ENDED_BY["th"] = [(frozenset("td th caption".split()), _TABLES)]
ENDED_BY["tr"] = [(frozenset("tr td th caption colgroup".split()), _TABLES)]
ENDED_BY["tbody"] = ENDED_BY["thead"] = ENDED_BY["tfoot"] = [(frozenset("tbody thead tfoot tr td th caption colgroup".split()), _TABLES)]
#: Elements that a head can hold; any other ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
#: Width of the smoothing, in lines.
SIGMA = 1.5
_NAME = re.compile(r"[^a-z0-9]+")
_TAG_BEGINS = re.compile(r"<[a-zA-Z/!?]")


class PageLines(HTMLParser):
    """Collects lines as ``(text, tags, container, whether inside an article or main element, doubtful blocks around it)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool, tuple[int, ...]]] = []
        self._text: list[str] = []
        self._tags = 0
        self._containers: list[tuple[str, int]] = [("", 0)]
        self._made = 0
        self._regions = 0
        #: Open elements, and where each name stands among them.
        self._open: list[str] = []
        self._places: dict[str, list[int]] = {}
        #: Place of the skipped element.
        self._skipped: int | None = None
        #: Places and numbers of open blocks whose names hint at furniture, and numbers of those with a main heading.
        self._doubtful: list[tuple[int, int]] = []
        self._doubts = 0
        self.headed: set[int] = set()

    def _last(self, tags: frozenset[str]) -> int:
        """Place of the innermost open element with one of these names; -1 if there is none."""
        return max((self._places[tag][-1] for tag in tags if self._places.get(tag)), default=-1)

    def _close_from(self, place: int) -> None:
        if self._doubtful and self._doubtful[-1][0] >= place:
            self._end_line()
            while self._doubtful and self._doubtful[-1][0] >= place:
                self._doubtful.pop()
        while len(self._open) > place:
            self._places[self._open.pop()].pop()
        if self._skipped is not None and place <= self._skipped:
            self._skipped = None

    def _end_implied(self, tag: str) -> None:
        """Close what HTML lets end at this start tag."""
        if self._open and self._open[-1] == "head" and tag not in IN_HEAD:
            self._close_from(len(self._open) - 1)
        for ended, limits in ENDED_BY.get(tag, ()):
            while (place := self._last(ended)) >= 0 and place > self._last(limits - ended):
                self._close_from(place)

    def _end_open(self, tag: str) -> None:
        """Close the innermost element of this name with all inside, unless the end tag is a stray one in a skipped element."""
        place = self._last(frozenset([tag]))
        if place < 0:
            return
        if self._skipped is None or place >= self._skipped or tag in ("html", "body"):
            limits = frozenset()
        elif tag not in BLOCKS | SKIPPED:
            limits = BLOCKS | SKIPPED
        elif tag in ("table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"):
            limits = _TABLES
        else:
            limits = _CELLS | {"ul", "ol"} if tag == "li" else _CELLS
        if place > self._last(limits - {tag}):
            self._close_from(place)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._containers[-1][1], self._regions > 0, tuple(i for _, i in self._doubtful)))
            self._tags = 0
        self._text.clear()

    def _is_skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        """Whether to leave the element out; None if its names only hint at it."""
        if tag in SKIPPED or tag == "header" and not self._regions:
            return True
        if tag in ("html", "body", "main"):
            return False
        hinted = False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name in ("class", "id", "role") and value:
                names = value.lower().split()
                if not SKIPPED_NAMES.isdisjoint(names):
                    return True
                parts = [_NAME.split(n) for n in names]
                hinted |= any(not SKIPPED_NAMES.isdisjoint(p) for p in parts if p[0] not in STATE_FIRST and p[-1] not in STATE_LAST)
        return hinted and (None if tag in BLOCKS else True)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        if tag not in VOID:
            self._places.setdefault(tag, []).append(len(self._open))
            self._open.append(tag)
        if self._skipped is not None:
            return
        if tag in BLOCKS:
            self._end_line()
        if tag in ("h1", "main"):
            self.headed.update(i for _, i in self._doubtful)
        skipped = tag not in VOID and self._is_skipped(tag, attrs)
        if skipped:
            self._skipped = len(self._open) - 1
            return
        if skipped is None:
            self._doubts += 1
            self._doubtful.append((len(self._open) - 1, self._doubts))
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        elif tag in CONTAINERS:
            inside = self._regions > 0
            self._regions += tag in REGIONS
            self._made += not inside
            self._containers.append((tag, self._containers[-1][1] if inside else self._made))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif tag in BLOCKS and self._skipped is None:
            self._end_line()

    def handle_endtag(self, tag: str) -> None:
        skipped = self._skipped
        own = skipped is not None and self._places.get(tag, [-1])[-1:] == [skipped]
        self._end_open(tag)
        if own or self._skipped is not None:
            return
        if tag in BLOCKS:
            self._end_line()
        if tag in CONTAINERS and any(name == tag for name, _ in self._containers):
            while True:  # closes what was left open inside
                name, _ = self._containers.pop()
                self._regions -= name in REGIONS
                if name == tag:
                    break

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end takes the rest of the page, as in browsers."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Sections like ``<![if IE]>`` and ``<![CDATA[`` are comments up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1] == "head" and data.strip():
            self._close_from(len(self._open) - 1)
        if self._skipped is None:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def without_furniture(lines: list[tuple], headed: set[int]) -> list[tuple]:
    """Lines outside doubtful blocks.  A block that holds most of the text and its main heading is no furniture."""
    sizes: Counter[int] = Counter()
    for text, *_, blocks in lines:
        sizes.update(dict.fromkeys(blocks, len(text)))
    whole = sum(len(text) for text, *_ in lines)
    sound = {i for i in headed if 2 * sizes[i] > whole}
    return [line for line in lines if sound.issuperset(line[4])] or lines


def content_lines(lines: list[tuple[str, int, int, bool]], sigma: float = SIGMA) -> list[str]:
    """Texts of the lines in content regions, in page order."""
    if any(line[3] for line in lines):
        lines = [line for line in lines if line[3]]
    if not lines:
        return []
    ratios = np.array([len(text) / max(1, tags) for text, tags, *_ in lines])
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[reach : reach + len(ratios)]
    threshold = smooth.std()
    content = {line[2] for line, ratio in zip(lines, smooth, strict=True) if ratio >= threshold}
    return [line[0] for line in lines if line[2] in content]


def main_text(html: str | None) -> str:
    """The page's content blocks, each with single spaces, joined by newlines; '' for null or nothing found."""
    if not html:
        return ""
    page = PageLines()
    # After the last > no tag is whole.  What begins there like one is dropped, as in browsers, since the parser would try each.
    last = html.rfind(">") + 1
    page.feed(html[:last])
    page.feed(_TAG_BEGINS.split(html[last:], maxsplit=1)[0])
    page.close()
    return "\n".join(content_lines(without_furniture(page.lines, page.headed)))


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page as column ``into``, replacing a column of that name.

    No rows are dropped: pages that are null, empty or without content get an empty text.
    """

    def extract(part: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in part], dtype=object)

    return pages.withColumn(into, F.pandas_udf(extract, "string")(F.col(html)))
