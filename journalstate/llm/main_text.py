"""The main text of web pages by the distribution of text over lines.

Markup is stripped to lines, one per block.  Text lengths are summed over a
sliding window of lines: the main text lies between the line where the sums
surge and the one where they dive to nothing.  Links count for nothing, and
page furniture outside the block that holds the main text leaves a gap as wide
as the window.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

WINDOW = 3
# A further stretch of text belongs to the page when its densest window has
# this share of the main stretch's.
LEAST_SURGE = 0.5
# Without an article, the innermost block with this share of the text outside
# furniture holds the main text.
BLOCK_SHARE = 0.9

_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|title|textarea|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)", re.I | re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
_MARK = re.compile(r"""[>"']""")
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time u var wbr".split())
_PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr".split())
_FURNITURE = frozenset("nav footer aside form menu button select dialog".split())
_FURNITURE_ROLE = re.compile(r"""role\s*=\s*["']?(?:navigation|banner|contentinfo|complementary|search|alert|dialog)\b""", re.I)
_FURNITURE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disclaimer|footer|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|"
    r"promo|related|(?<![a-z0-9]-)(?:share|sharing)|(?<=social-)(?:share|sharing)|sidebar|sponsored|subscribe|toolbar|widget)"
)
_NAMES = r"""\b(?:class|id)\s*=\s*(?:"[^"]*?|'[^']*?|)"""
# A container is furniture if a part of its name says so, a paragraph or a piece of a line only by a whole name.
_FURNITURE_PART = re.compile(_NAMES + r"(?<![a-z0-9])" + _FURNITURE_WORD + r"(?![a-z0-9])", re.I)
_FURNITURE_NAME = re.compile(_NAMES + r"""(?<![^\s"'=])""" + _FURNITURE_WORD + r"""(?![^\s"'>])""", re.I)


def page_tags(page: str) -> list[tuple[int, int, bool, str, str]]:
    """(start, end, closing, name, attributes) of each tag.

    A tag ends at the first ``>`` outside quotes or, where a quote never ends,
    at the next one of all.  Where that is gets worked out once for the whole
    page, from its end, so that open quotes cost no more than others.
    """
    marks = [(m.start(), m.group()) for m in _MARK.finditer(page)]
    end_from: list[int | None] = [None] * (len(marks) + 1)
    next_end: list[int | None] = [None] * (len(marks) + 1)
    next_quote: dict[str, int] = {}
    for i in range(len(marks) - 1, -1, -1):
        at, mark = marks[i]
        next_end[i] = at if mark == ">" else next_end[i + 1]
        if mark == ">":
            end_from[i] = at
        elif mark in next_quote:
            end_from[i] = end_from[next_quote[mark] + 1]
        next_quote[mark] = i
    tags, i, at = [], 0, 0
    while m := _TAG.search(page, at):
        at = m.end()
        while i < len(marks) and marks[i][0] < at:
            i += 1
        end = end_from[i] if end_from[i] is not None else next_end[i]
        if end is None:
            break
        tags.append((m.start(), end + 1, bool(m[1]), m[2].lower(), page[at:end]))
        at = end + 1
    return tags


def _unlinked(page: str, tags: list[tuple]) -> list[int]:
    """Length of the text without links before each tag, and in all."""
    held, at, linked = [0], 0, False
    for start, end, closing, name, _ in tags:
        held.append(held[-1] + (0 if linked else len(page[at:start].strip())))
        at, linked = end, not closing if name == "a" else linked
    return [*held[1:], held[-1] + (0 if linked else len(page[at:].strip()))]


def page_lines(page: str) -> tuple[list[str], list[int], list[bool]]:
    """Text of each block, its length without links, and whether an article or main element holds it.

    Furniture outside the main block is WINDOW empty lines.
    """
    page = _RAW.sub(" ", page)
    tags = page_tags(page)
    closed_by, open_tags = {}, {}
    for k, (_, _, closing, name, _) in enumerate(tags):
        if not closing:
            open_tags.setdefault(name, []).append(k)
        elif open_tags.get(name):
            closed_by[open_tags[name].pop()] = k
    in_code, code_end = [], -1
    for k, (_, _, closing, name, _) in enumerate(tags):
        in_code.append(k < code_end)
        if name in ("pre", "code") and not closing:
            code_end = max(code_end, closed_by.get(k, k))
    held = _unlinked(page, tags)
    size = lambda k: held[closed_by.get(k, k)] - held[k]
    core = max((k for k, tag in enumerate(tags) if not tag[2] and tag[3] in ("article", "main")), key=size, default=None)

    def wraps(k: int) -> bool:
        """Whether an element holds most of the page's text, or of its largest article."""
        if core is None or 2 * size(k) > held[-1]:
            return 2 * size(k) > held[-1]
        first, end = max(k, core), min(closed_by.get(k, k), closed_by.get(core, core))
        return first < end and 2 * (held[end] - held[first]) > size(core)

    def removed(k: int, inside: int) -> bool:
        _, _, closing, name, attributes = tags[k]
        if closing or name in ("html", "body", "main", "a"):
            return False
        if name in _FURNITURE or (name == "header" and not inside):
            return True
        if not attributes or in_code[k]:
            return False
        named = _FURNITURE_NAME if name in _INLINE or name in _PARAGRAPH else _FURNITURE_PART
        return bool(_FURNITURE_ROLE.search(attributes) or named.search(attributes)) and not wraps(k)

    # On a page without an article, ``block`` holds the main text; None is the whole page.
    block, within = None, core is None
    if core is None:
        kept, k, gone = [], 0, 0
        while k < len(tags):
            end = closed_by.get(k, k) if removed(k, 0) else k
            kept.extend([held[k] - gone] * (end - k + 1))
            gone += held[end] - held[k]
            k = end + 1
        kept.append(held[-1] - gone)
        for k, end in sorted(closed_by.items()):
            # A block has other blocks in it; one without is a paragraph.
            if tags[k][3] not in _INLINE | _PARAGRAPH and kept[end] - kept[k] >= BLOCK_SHARE * kept[-1] > 0:
                if any(tags[i][3] not in _INLINE for i in range(k + 1, end)):
                    block, within = k, False
    edges = (block, closed_by.get(block))
    lines, lengths, own_lines, at, k, linked, inside = [], [], [], 0, 0, False, 0
    text, plain = [], 0

    def end_line(gap: int = 0) -> None:
        nonlocal text, plain
        line = " ".join(html.unescape("".join(text)).split())
        lines.extend([line] * bool(line) + [""] * gap)
        lengths.extend([plain] * bool(line) + [0] * gap)
        own_lines.extend([inside > 0] * bool(line) + [False] * gap)
        text, plain = [], 0

    while k <= len(tags):
        start = tags[k][0] if k < len(tags) else len(page)
        text.append(page[at:start])
        plain += 0 if linked else len(page[at:start].strip())
        if k == len(tags):
            break
        _, at, closing, name, _ = tags[k]
        if removed(k, inside):
            end_line(0 if inside or within else WINDOW)
            k = closed_by.get(k, k)
            at = tags[k][1]
        elif name == "a":
            linked = not closing
        elif name not in _INLINE:
            own = name in ("article", "main")
            after = max(0, inside + (-1 if closing else 1)) if own else inside
            edge = k in edges
            within = not closing if edge else within
            end_line(WINDOW if edge or (own and min(inside, after) == 0) else 0)
            inside = after
        k += 1
    end_line()
    return lines, lengths, own_lines


def main_text(page: str) -> str:
    """The lines between surge and dive of the main stretch, joined by spaces.

    Further stretches belong to it if an article or main element holds them and
    they aren't mostly links, or if they are nearly as dense.
    """
    lines, lengths, own_lines = page_lines(page)
    if not any(lines):
        return ""
    length = np.array(lengths, float)
    near = np.convolve(length + np.array([bool(x) for x in lines]) * 1e-3, np.ones(WINDOW))[: len(length)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], near > 0, [0]])))
    stretches = [(near[a:b].max(), length[a:b].sum(), a, b) for a, b in zip(edges[::2], edges[1::2])]
    densest, main, *_ = max(stretches, key=lambda s: (s[1], s[0]))

    def belongs(surge: float, total: float, a: int, b: int) -> bool:
        written = any(own_lines[a:b]) and 2 * total >= sum(map(len, lines[a:b]))
        return total == main or written or surge >= max(LEAST_SURGE * densest, 80)

    kept = [x for stretch in stretches if belongs(*stretch) for x in lines[stretch[2] : stretch[3]]]
    return " ".join(x for x in kept if x)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars (code points).

    A null or empty page, or one without text, has an empty text.  Nothing
    within the main text is dropped or capped.  Repeated rows are treated
    alike; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
