"""Main text of web pages.

The standard library's parser streams through a page and yields its blocks of text, each with the number of
tags met since the last one.  The ratio of text to tags by block, smoothed with a Gaussian over the
neighbours, separates regions of running text from regions of links and labels.  A region is one container
of the page; a content region is returned whole, including its short paragraphs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never part of an article.
NOISE_TAGS = frozenset(
    "aside button canvas datalist dialog footer form head iframe input menu nav noscript object option script search select style svg template textarea title".split()
)
#: Elements that have no end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Containers that can be a region.
REGION_TAGS = frozenset("article body div main section td".split())
#: Words in class, id or role that mark a container as no part of an article, unless it holds one.
NOISE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|discussion|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|"
    r"pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: The same words where they can also name a part of the article, such as a discussion or share prices.  Inside an
#: article they mark only containers without running text.
AMBIGUOUS_WORDS = re.compile(r"^(?:banner|discussion|menu|nav\w*|notices?|promo\w*|related|respond|share|sharing|social|sponsor\w*|subscribe|widgets?)$", re.IGNORECASE)
#: Characters from which a block counts as running text.
RUNNING_TEXT = 80
#: Width of the smoothing in blocks, and the share of the best region's ratio that makes a region content.
SMOOTHING, CONTENT_SHARE = 1.0, 0.5


def _noise_words(names: str) -> list[str]:
    return [word.group().strip(" \t\n\f\r_-") for word in NOISE_WORDS.finditer(names)]


class _Blocks(HTMLParser):
    """Collects (region, text, tags, mark) for every block of text outside of noise.

    The mark is the innermost container around the block whose name speaks against it, 0 if there is none.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[int, str, int, int]] = []
        self.around = [0]  # the mark around each mark
        self.cleared = {0}  # marks of containers that hold an article
        self.ambiguous: set[int] = set()  # marks inside an article that may name a part of it
        self._open: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]  # tag, region, whether its text is noise, mark
        self.has_article = False
        self._text: list[str] = []
        self._tags = self._regions = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.found.append((self._open[-1][1], text, self._tags, self._open[-1][3]))
            self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS and self._in_paragraph():
            self._close("p")
        _, region, noise, mark = self._open[-1]
        if not noise:
            in_article = any(t in ("article", "main") for t, *_ in self._open)
            noise = tag in NOISE_TAGS or tag == "header" and not in_article
            noise = noise or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
            if tag in ("article", "main"):
                self.has_article = self.has_article or not noise
                self.cleared.update(m for *_, m in self._open)
            elif not noise and tag not in ("html", "body") and (words := [w for k, v in attrs if k in ("class", "id", "role") and v for w in _noise_words(v)]):
                if tag in BLOCK_TAGS:
                    self.around.append(mark)
                    mark = len(self.around) - 1
                    if in_article and all(AMBIGUOUS_WORDS.match(w) for w in words):
                        self.ambiguous.add(mark)
                else:
                    noise = True
            if tag in REGION_TAGS and not in_article:
                self._regions += 1
                region = self._regions
        self._open.append((tag, region, noise, mark))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._inside(tag):
            self._close(tag)

    def _in_paragraph(self) -> bool:
        """Whether a paragraph is open that the next block ends; no block stands inside one."""
        for name, *_ in reversed(self._open):
            if name in BLOCK_TAGS or name in NOISE_TAGS:
                return name == "p"
        return False

    def _inside(self, tag: str) -> bool:
        """Whether an end tag closes an open element: of a container around it only that of another container can."""
        for name, *_ in reversed(self._open):
            if name == tag:
                return True
            if tag not in REGION_TAGS and (name in REGION_TAGS or name in NOISE_TAGS) or tag not in BLOCK_TAGS and name in BLOCK_TAGS:
                return False
        return False

    def _close(self, tag: str) -> None:
        while self._open.pop()[0] != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)


def _content_blocks(parser: _Blocks) -> list[tuple[int, str, int]]:
    """The blocks (region, text, tags) that no container's name speaks against.

    On a page without an article of its own, a container with more running text than all the rest counts
    whatever its name is.
    """

    def outermost(mark: int) -> int:
        """The outermost mark around a block that still counts, 0 if there is none."""
        found = 0
        while mark:
            found = found if mark in parser.cleared else mark
            mark = parser.around[mark]
        return found

    for _, text, _, mark in parser.found:
        if mark in parser.ambiguous and len(text) >= RUNNING_TEXT:
            parser.cleared.add(mark)
    while True:
        running = {0: 0}
        for _, text, _, mark in parser.found:
            if len(text) >= RUNNING_TEXT:
                running[outermost(mark)] = running.get(outermost(mark), 0) + len(text)
        most = max(running, key=running.__getitem__)
        if not most or parser.has_article or 2 * running[most] <= sum(running.values()):
            break
        parser.cleared.add(most)
    out, skipped = [], 0
    for region, text, tags, mark in parser.found:
        if outermost(mark):
            skipped += tags
        else:
            out.append((region, text, tags + skipped))
            skipped = 0
    return out


def main_text(html: str) -> str:
    """The text of the page's content regions, one line per block; empty if there is none."""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and re.match(r"[a-zA-Z/!]", html[last + 1 : last + 2]):
        html = html[:last]  # a page cut off inside a tag
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    found = _content_blocks(parser)
    if not found:
        return ""
    regions, texts, tags = zip(*found)
    regions = np.array(regions)
    if (regions != regions[0]).any():
        reach = np.arange(-3, 4)
        kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
        ratio = np.array([len(t) for t in texts]) / np.maximum(1, tags)
        best = np.zeros(regions.max() + 1)
        for region in np.unique(regions):  # a region's neighbours say nothing about it
            own = ratio[regions == region]
            best[region] = (np.convolve(own, kernel)[3:-3] / np.convolve(np.ones(len(own)), kernel)[3:-3]).max()
        texts = [t for t, b in zip(texts, best[regions]) if b >= CONTENT_SHARE * best.max()]
    return "\n".join(texts)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points).

    Character references are decoded, white space inside a block becomes one space, and blocks follow each
    other in page order with one line feed between them.  A null or empty page, and one without an article,
    has an empty text.  Broken markup is read as far as it goes.  Every input row gives one row, repeated ones
    too; other columns are ignored.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
