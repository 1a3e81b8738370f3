"""Main text of web pages by differencing neighbouring pages of a host.

Pages of a host share their frame: menus, notices, footers. Each page is paired with the page
whose URL path is nearest to its own, their text lines are aligned by longest common subsequence,
and shared lines are deleted. Where a page marks up its article, markup has the last word: lines
in the article stay even if another page holds them too, and what stands outside goes.
"""

from __future__ import annotations

import bisect
import html
import os
import re
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.session import ship_package

_PARTS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
# Elements that begin and end a line of text.
_BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
                    "h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
                    "thead tr ul".split())
_FRAME = frozenset("nav footer aside form menu dialog button".split())
_FRAME_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|menu|nav\w*|sidebar|"
                          r"comments?|reply|replies|respond|footer|social|share|sharing|related|newsletter|subscribe|popup|modal|"
                          r"breadcrumbs?|disqus)(?:$|[\s_-])", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def text_lines(page: str) -> list[tuple[str, bool | None]]:
    """The page's lines of text outside scripts and comments, each with where it stands: True in the
    article, False in a part that is marked as frame, None elsewhere."""
    lines: list[tuple[str, bool | None]] = []
    words: list[str] = []
    article, frame, inner = 0, "", 0  # open article elements; the outermost frame element and such in it
    nested = 0  # article elements opened within the frame

    def end_line():
        line = " ".join(html.unescape("".join(words)).split())
        if line:
            lines.append((line, False if frame else True if article else None))
        words.clear()

    at = 0
    for part in _PARTS.finditer(page):
        words.append(page[at:part.start()])
        at = part.end()
        tag = (part[3] or "").lower()
        if tag == "br":
            words.append(" ")
        if tag not in _BLOCKS and tag not in _FRAME and not (frame and tag == frame):
            if tag and not part[2] and tag not in _VOID and not frame and _is_frame(part[4]):
                end_line()
                frame, inner, nested = tag, 1, 0
            continue
        end_line()
        if frame:
            inner += (tag == frame) * (-1 if part[2] else 1)
            frame = frame if inner else ""
            if tag in ("article", "main") and frame not in ("article", "main", ""):
                nested += -1 if part[2] else 1
                if nested < 0:  # the article around the frame ends, so the frame's own end is missing
                    frame, article = "", max(0, article - 1)
        elif tag in ("article", "main") and not _is_frame(part[4]):
            article = max(0, article + (-1 if part[2] else 1))
        elif not part[2] and tag not in _VOID and tag not in ("html", "body") and (
                tag in _FRAME or tag == "header" and not article or _is_frame(part[4])):
            frame, inner, nested = tag, 1, 0
    words.append(page[at:])
    end_line()
    return lines


def _is_frame(attributes: str) -> bool:
    return any(_FRAME_NAMES.search(" ".join(filter(None, m.groups()))) for m in _NAMED.finditer(attributes or ""))


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of lines: the longest rising run of matches."""
    places: dict[str, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect.bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            ends[k:k + 1], links[k:k + 1] = [j], [link]
    out, link = set(), links[-1] if links else None
    while link:
        out.add(link[0])
        link = link[1]
    return out


def main_text(lines: list[tuple[str, bool | None]], neighbour: list[tuple[str, bool | None]] | None) -> str:
    """What is left of a page's lines without those it shares with its neighbour and without the frame."""
    shared = shared_lines([x for x, _ in lines], [x for x, _ in neighbour or ()])
    marked = any(place for _, place in lines)
    return "\n".join(line for i, (line, place) in enumerate(lines)
                     if place or not marked and place is None and i not in shared)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every page.

    White space in a line becomes one space, character references are decoded, lines are joined by
    a newline. Pages are sorted by host and path and dealt to tasks in that order; a page's
    neighbour is the one before or after it in its task, whichever path agrees longer with its own.
    Copies of a page under another URL are no neighbours. A null page is empty; a page with a null
    or malformed URL, or alone in its host, loses no shared lines. Repeated rows are all returned.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    place = F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^?#]*)", 1)
    rows = rows.withColumn("_place", place).repartitionByRange("_place", "page_id").sortWithinPartitions("_place", "page_id").drop("_place")

    def place_of(url: str | None) -> tuple[str, str]:
        try:
            parts = urlsplit(url or "")
            return parts.netloc.lower(), parts.path
        except ValueError:
            return "", ""

    def nearness(a, b) -> int:
        if a is None or b is None or not a[2][0] or a[2][0] != b[2][0] or a[3] == b[3]:
            return -1
        return len(os.path.commonprefix([a[2][1], b[2][1]]))

    def finish(before, page, after):
        near = max((nearness(page, before), before), (nearness(page, after), after), key=lambda x: x[0])
        return page[0], page[1], main_text(page[3], near[1][3] if near[0] >= 0 else None)

    def extract(batches):
        before = page = None
        for batch in batches:
            done = []
            for page_id, url, source in zip(*(batch.column(i) for i in range(3))):
                after = (page_id.as_py(), url.as_py(), place_of(url.as_py()), text_lines(source.as_py() or ""))
                if page:
                    done.append(finish(before, page, after))
                before, page = page, after
            yield _batch(done, batch.schema)
        if page:
            yield _batch([finish(before, page, None)], batch.schema)

    def _batch(done, schema):
        ids, urls, texts = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, schema.field(0).type), pa.array(urls, pa.string()), pa.array(texts, pa.string())],
                                          ["page_id", "url", "text"])

    id_type = rows.schema["page_id"].dataType.simpleString()
    return (rows.mapInArrow(extract, f"page_id {id_type}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
