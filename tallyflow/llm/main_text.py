"""Main text of web pages, by differencing each page with its nearest neighbour.

Pages of a site share their frame: menus, notices, footers. Pages are sorted by
host and path, each is aligned with the neighbour whose path is closest, and
the text lines both have in the same order are deleted. Pages of a host with
equal lines count as one page there, since a copy shares everything. Markup
corrects this where it is explicit: lines inside an article stay even if a neighbour
repeats them, and elements made for navigation, adverts, forms or comments go
even if they differ from page to page. An element around the article is never
taken for one of these. Lines outside the article that only this page has, such
as a headline above it, belong to the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.storage import materialize

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    # A quote encloses a value only right after the equals sign. A tag without an end runs to the end of the page.
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, and the tags that end them when they begin.
ENDED_BY = {
    "p": frozenset(
        "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 "
        "h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
    ),
    "li": frozenset(("li",)),
    "dd": frozenset(("dd", "dt")),
    "dt": frozenset(("dd", "dt")),
    "td": frozenset("td th tr tbody thead tfoot".split()),
    "th": frozenset("td th tr tbody thead tfoot".split()),
    "tr": frozenset("tr tbody thead tfoot".split()),
    "tbody": frozenset("tbody thead tfoot".split()),
    "thead": frozenset("tbody thead tfoot".split()),
    "tfoot": frozenset("tbody thead tfoot".split()),
    "option": frozenset("option optgroup hr".split()),
    "optgroup": frozenset(("optgroup", "hr")),
}
ARTICLE = frozenset(("article", "main"))
FRAME = frozenset("head nav footer aside form button select dialog menu".split())
# Words that begin or end the class, id or role of an element that is no part of the article.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice "
    "popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs share sharing social related "
    "comment comments footer contentinfo complementary search".split()
)
# Words in a name that only says what a page has, like "no-sidebar" or "content-with-sidebar".
LAYOUT_WORDS = frozenset("no not has have with without is hide show".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Line(NamedTuple):
    text: str
    frame: bool
    article: bool


def _names_a_frame(names: str) -> bool:
    """Whether one of several class names, ids or roles is that of a frame."""
    for name in names.lower().split():
        words = re.split("[-_]+", name.strip("-_"))
        if (words[0] in FRAME_WORDS or words[-1] in FRAME_WORDS) and LAYOUT_WORDS.isdisjoint(words):
            return True
    return False


def _around_articles(tags: list[re.Match]) -> set[int]:
    """Where articles and the elements around them begin."""
    opened: list[tuple[str, int]] = []
    around: set[int] = set()
    for tag in tags:
        name = (tag[3] or "").lower()
        if not name or name in INLINE or name in VOID:
            continue
        if tag[2]:
            keep = _before_end([n for n, _ in opened[-50:]], name)
            del opened[max(0, len(opened) - 50) + keep:]
            continue
        if name in ARTICLE:
            for _, begin in reversed(opened):
                if begin in around:
                    break
                around.add(begin)
            around.add(tag.start())
        opened.append((name, tag.start()))
    return around


def _before_begin(opened: list[str], name: str) -> int:
    """How many of the open elements stay open when ``name`` begins."""
    keep = at = len(opened)
    while at and opened[at - 1] in ENDED_BY:
        at -= 1
        if name in ENDED_BY[opened[at]]:
            keep = at
    return keep


def _before_end(opened: list[str], name: str) -> int:
    """How many of the open elements stay open when ``name`` ends; all if it is not open."""
    if name not in opened:
        return len(opened)
    return len(opened) - 1 - opened[::-1].index(name)


def text_lines(html: str) -> list[Line]:
    """The non-empty text blocks of a page, each as one line."""
    tags = list(TAG.finditer(html))
    lines = _lines(html, tags, set())
    if any(line.article for line in lines) or not any(line.frame for line in lines):
        return lines
    # What seems to be a frame may hold the article, or the whole page.
    around = _around_articles(tags)
    if around:
        return _lines(html, tags, around)
    if all(line.frame for line in lines):
        return _lines(html, tags, {tag.start() for tag in tags if (tag[3] or "").lower() in ("html", "body", "form", "div")})
    return lines


def _lines(html: str, tags: list[re.Match], no_frames: set[int]) -> list[Line]:
    """The lines of a page, where elements that begin at one of ``no_frames`` are no frames."""
    lines: list[Line] = []
    parts: list[str] = []
    opened: list[str] = []  # open elements, outermost first
    frame = None  # place among them of the one that began a frame
    articles = 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, frame is not None, articles > 0))

    at = 0
    for tag in tags:
        parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        names = "" if tag[2] or not tag[4] else " ".join(a or b or c for a, b, c in NAMES.findall(tag[4]))
        framed = tag.start() not in no_frames and (
            name in FRAME or (name == "header" and not articles) or bool(names and _names_a_frame(names))
        )
        if name in INLINE and not framed and (frame is None or name != opened[frame]):
            if name == "br":
                parts.append(" ")
            continue
        end_line()
        if tag[2]:
            keep = _before_end(opened, name)
            if frame is not None and keep < frame and opened[frame] not in ENDED_BY:
                continue  # Only its own end tag ends such a frame.
        else:
            keep = _before_begin(opened, name)
        own_end = bool(tag[2]) and keep == frame
        del opened[keep:]
        if frame is not None and keep <= frame:
            frame = None
        if not tag[2] and name not in VOID:
            if framed and frame is None:
                frame = len(opened)
            opened.append(name)
        if frame is None and not own_end and name in ARTICLE:
            articles = max(0, articles + (-1 if tag[2] else 1))
    parts.append(html[at:])
    end_line()
    return lines


# Pairs of lines that an alignment keeps in memory, one bit each.
PAIRS_AT_ONCE = 1 << 28


def _rows(ours: list[int], theirs: list[int]) -> Iterator[int]:
    """Common subsequences, a row of bits per line of ``ours``.

    Bit j of row i is 0 where line j of ``theirs`` makes the longest common
    subsequence with the first i + 1 lines of ``ours`` longer by one.
    """
    places: dict[int, int] = defaultdict(int)
    for j, line in enumerate(theirs):
        places[line] |= 1 << j
    whole = row = (1 << len(theirs)) - 1
    for line in ours:
        common = row & places.get(line, 0)
        row = ((row + common) | (row - common)) & whole
        yield row


def _lengths(row: int, size: int) -> np.ndarray:
    """Length of the longest common subsequence with the first 0, 1, ... ``size`` lines."""
    bits = np.unpackbits(np.frombuffer(row.to_bytes(size // 8 + 1, "little"), np.uint8), bitorder="little")[:size]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _aligned(ours: list[int], theirs: list[int], start: int) -> Iterator[int]:
    """Positions of ``ours``, counted from ``start``, in a longest common subsequence with ``theirs``."""
    if not ours or not theirs:
        return
    if len(ours) > 1 and len(ours) * len(theirs) > PAIRS_AT_ONCE:
        # Halve our lines, and cut theirs where both halves together have most in common.
        half = len(ours) // 2
        *_, before = _rows(ours[:half], theirs)
        *_, after = _rows(ours[:half - 1:-1], theirs[::-1])
        cut = int(np.argmax(_lengths(before, len(theirs)) + _lengths(after, len(theirs))[::-1]))
        yield from _aligned(ours[:half], theirs[:cut], start)
        yield from _aligned(ours[half:], theirs[cut:], start + half)
        return
    rows = list(_rows(ours, theirs))
    i, j = len(ours) - 1, len(theirs) - 1
    while i >= 0 and j >= 0:
        if rows[i] >> j & 1:
            j -= 1
        elif i and not rows[i - 1] >> j & 1:
            i -= 1
        else:
            yield start + i
            i, j = i - 1, j - 1


def shared_lines(ours: list[str], theirs: list[str]) -> set[int]:
    """Positions in ``ours`` of a longest common subsequence with ``theirs``."""
    least = min(len(ours), len(theirs))
    begin = next((i for i in range(least) if ours[i] != theirs[i]), least)
    end = next((i for i in range(least - begin) if ours[-1 - i] != theirs[-1 - i]), least - begin)
    numbers: dict[str, int] = defaultdict(lambda: len(numbers))
    middles = [[numbers[line] for line in lines[begin:len(lines) - end]] for lines in (ours, theirs)]
    return {*range(begin), *range(len(ours) - end, len(ours)), *_aligned(*middles, begin)}


class Page(NamedTuple):
    page_id: int | None
    content: bytes | None
    host: str
    path: str
    lines: list[Line]


def marked_places(lines: list[Line]) -> list[int]:
    """Positions of the lines that are text by markup alone: the article, or without one all but frames."""
    has_article = any(line.article and not line.frame for line in lines)
    return [i for i, line in enumerate(lines) if not line.frame and (line.article or not has_article)]


def text_places(page: Page, neighbours: Iterable[Page]) -> list[int]:
    """Positions of the lines that are the text of a page, by what it shares with the neighbour of the closest path."""
    near = [n for n in neighbours if n.host == page.host]
    if not near:
        return marked_places(page.lines)
    nearest = max(near, key=lambda n: len(commonprefix([n.path, page.path])))
    shared = shared_lines([line.text for line in page.lines], [line.text for line in nearest.lines])
    return [i for i, line in enumerate(page.lines) if not line.frame and (line.article or i not in shared)]


def main_text(page: Page, neighbours: Iterable[Page]) -> str:
    """Text of a page without what it shares with the neighbour of the closest path."""
    return "\n".join(page.lines[i].text for i in text_places(page, neighbours))


def _with_neighbours(pages: Iterable[Page]) -> Iterator[tuple[Page, list[Page]]]:
    """Each page with the closest ones before and after it that have other text."""
    before, alike = None, []  # pages whose equal text is marked up in different ways
    for after in pages:
        if alike and [line.text for line in after.lines] != [line.text for line in alike[0].lines]:
            for page in alike:
                yield page, [p for p in (before, after) if p]
            before, alike = alike[-1], []
        alike.append(after)
    for page in alike:
        yield page, [before] if before else []


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[Line]], pa.Array]]:
    """Parts of batches whose last column is ``html``, with the lines of each page and a digest of them."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            pages = [text_lines(html.as_py() or "") for html in part.column(part.num_columns - 1)]
            yield part, pages, pa.array([xxhash.xxh3_128_digest(repr([tuple(line) for line in lines])) for lines in pages], pa.binary())


DIGESTS = "lines array<struct<text: bigint, frame: boolean, article: boolean>>"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with a number for the text of each line: all that an alignment needs."""
    kind = pa.list_(pa.struct([("text", pa.int64()), ("frame", pa.bool_()), ("article", pa.bool_())]))
    for part, pages, contents in _parsed(batches):
        lines = [
            [{"text": xxhash.xxh3_64_intdigest(line.text) - (1 << 63), "frame": line.frame, "article": line.article} for line in page]
            for page in pages
        ]
        yield pa.RecordBatch.from_arrays(
            [*part.columns[:3], contents, pa.array(lines, kind)], ["page_id", "host", "path", "content", "lines"]
        )


def _open_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with the lines that may be text (those of frames are null) and the places of text by markup alone."""
    for part, pages, contents in _parsed(batches):
        lines = pa.array([[None if line.frame else line.text for line in page] for page in pages], pa.list_(pa.string()))
        marked = pa.array([marked_places(page) for page in pages], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [*part.columns[:3], contents, lines, marked], ["page_id", "url", "host", "content", "lines", "marked"]
        )


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of text in the pages where neighbours lead to others than markup alone."""

    def pages() -> Iterator[Page]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page = Page(*(value.as_py() for value in row))
                yield page._replace(lines=[Line(**line) for line in page.lines])

    rows: list[tuple] = []

    def emit() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        rows.clear()
        kinds = (pa.string(), pa.binary(), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "content", "places"]
        )

    for page, neighbours in _with_neighbours(pages()):
        places = text_places(page, neighbours)
        if places != marked_places(page.lines):
            rows.append((page.host, page.content, places))
        if len(rows) == 500:
            yield emit()
    yield emit()


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of ``pages`` (with ``html``).

    Blocks are joined by line breaks; white space within a block becomes one
    blank and character references are decoded.

    A page alone on its host is only judged by its markup. Pages are spread
    over tasks by host and path, so a large host takes many tasks; the first and
    last page of a task have one neighbour instead of two. A null or empty html
    gives an empty text, a null url counts as a host of its own, repeated rows
    each give a row, other columns are ignored, and an empty table gives no rows.
    """
    url = F.coalesce("url", F.lit(""))
    page_id = F.col("page_id").cast("long").alias("page_id")
    host = F.lower(F.regexp_extract(url, r"^(?:[^/?#]*:)?//([^/?#]*)", 1)).alias("host")
    path = F.regexp_extract(url, r"^(?:(?:[^/?#]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path")

    # Every page is aligned, by numbers that stand for its lines. Texts are never sorted or kept: pages are
    # parsed again, and meet only the results that markup alone doesn't give.
    digests = pages.select(page_id, host, path, "html").mapInArrow(
        _digests, f"page_id long, host string, path string, content binary, {DIGESTS}"
    )
    different = digests.groupBy("host", "content").agg(
        F.min(F.struct("path", "page_id")).alias("first"), F.first("lines").alias("lines")
    ).select("first.page_id", "content", "host", "first.path", "lines")
    order = ["host", "path", "page_id", "content"]
    places = materialize(
        different.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _difference, "host string, content binary, places array<int>"
        ),
        "text-places",
    )
    lines = pages.select(page_id, "url", host, "html").mapInArrow(
        _open_lines, "page_id long, url string, host string, content binary, lines array<string>, marked array<int>"
    )
    text = F.array_join(F.transform(F.coalesce("places", "marked"), lambda place: F.get("lines", place)), "\n")
    return lines.join(places, ["host", "content"], "left").select("page_id", "url", text.alias("text"))
