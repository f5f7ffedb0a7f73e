"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of a page is one line. Text lengths are
summed over a sliding window of lines. The main text starts where the sums surge
and ends where they dive. Elements beside the main text become empty lines, so
the sums fall to nothing there. Article and main elements only tell which lines
belong together: the sums decide whether the main text stands in them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
"""Lines in the sliding window."""
SURGE = 80
"""Characters in a window that mark main text; on pages with little text, a fifth of the fullest window."""
SHORT = WINDOW * SURGE
"""Characters under which an element beside the main text by its name is left out without a look at the rest of the page."""

#: Quotes count after an equals sign only, and what is never closed ends with the page, so each character is read once.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?|[^>=])*+"""
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math|title|object|xmp)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.I | re.S | re.X)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav footer aside button select menu dialog figcaption head".split())
MAIN = {"article", "main"}
_ADVERT = "ads?|advert[a-z]*|adsense|sponsor[a-z]*|promo[a-z]*|banners?"
_BESIDE = rf"""{_ADVERT}|cookies?|consent|gdpr|notice|notification|alert|popup|modal|
    overlay|newsletter|subscribe|subscription|sidebar|side|aside|complementary|widget|nav|navbar|navigation|menu|breadcrumbs?|
    pagination|pager|toc|footer|contentinfo|site-header|masthead|topbar|search|share|sharing|social|related|recommended|
    comments?|commentlist|respond|replies|reviews|disqus|disclaimer|login|signup|toolbar|skip-link"""
_PLACE = """site|page|main|primary|secondary|left|right|top|bottom|box|area|list|section|container|wrap|wrapper|block|bar|body|inner|
    slot|unit|form|links?|buttons?|icons?|panel|posts?|articles?|stories|news|items?|[0-9]+"""
#: Whole class, id and role names of blocks beside the main text; words for a place or a box may stand around them.
#: Names of adverts may end in anything after a hyphen.
BESIDE = re.compile(rf"""(?<!\S)(?:(?:{_PLACE})[_-])*
    (?:(?:{_ADVERT})(?:[_-]\S*)?|(?:{_BESIDE})(?:[_-](?:{_BESIDE}|{_PLACE}))*)(?!\S)""", re.I | re.X)


class Line(NamedTuple):
    """A block's text (None: left out), and the innermost article and innermost box around it (0: none).

    Articles are article and main elements; boxes are elements that stand beside the main text by their tag or name.
    """

    text: str | None
    article: int
    box: int


def window_sums(lengths: list[int]) -> list[int]:
    """For each line, the characters in it and the WINDOW - 1 lines before."""
    sums, total = [], 0
    for i, n in enumerate(lengths):
        total += n - (lengths[i - WINDOW] if i >= WINDOW else 0)
        sums.append(total)
    return sums


def page_lines(html: str) -> tuple[list[Line], list[int], list[int]]:
    """The lines of a page in order, and for each article and each box the one around it.

    Left out are boxes that never hold main text by their tag, and those with a
    listed name, or of forms and unclosed elements, whose text is short or mostly links.
    """
    tokens = list(TOKEN.finditer(html))
    ends, opened = {}, defaultdict(list)
    for k, m in enumerate(tokens):
        if m["tag"] and not m["close"]:
            opened[m["tag"].lower()].append(k)
        elif m["tag"] and opened[m["tag"].lower()]:
            ends[opened[m["tag"].lower()].pop()] = k
    articles, boxes, sure = [0], [0], [False]
    around = [("", len(tokens), True, 0, 0)]  # open articles and boxes: tag, end, whether it has an end tag, article, box
    blocks: list[tuple[list[str], list[str], int, int]] = [([], [], 0, 0)]  # all text, text of links, article, box
    at = link = 0
    for k, m in enumerate(tokens):
        blocks[-1][0].append(html[at:m.start()])
        if link:
            blocks[-1][1].append(html[at:m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag, before = m["tag"].lower(), len(around)
        if tag == "a":
            link = not m["close"]
        while len(around) > 1 and (
                around[-1][1] <= k or tag in MAIN and not m["close"] and not around[-1][2] and around[-1][0] not in MAIN
                or around[-1][0] == "p" and tag not in INLINE or around[-1][0] == "li" == tag and not m["close"]):
            around.pop()  # paragraphs and list items may end without an end tag
        _, end, _, article, box = around[-1]
        new = None
        if not m["close"] and tag in MAIN:
            articles.append(article)
            new = len(articles) - 1, box
        elif not m["close"] and tag not in VOID and tag not in ("html", "body"):
            aside = tag in ASIDE or tag == "header" and not article
            if aside or tag == "form" or any(BESIDE.search(next(filter(None, n.groups()), "")) for n in NAMES.finditer(m["attributes"])):
                boxes.append(box)
                sure.append(aside and k in ends)
                new = article, len(boxes) - 1
        if new:
            around.append((tag, min(end, ends.get(k, end)), k in ends, *new))
        if new or before != len(around) or tag not in INLINE:
            blocks.append(([], [], *around[-1][3:]))
    blocks[-1][0].append(html[at:])
    lines = [Line(" ".join(unescape("".join(parts)).split()), article, box) for parts, _, article, box in blocks]
    size, linked = [0] * len(boxes), [0] * len(boxes)
    for line, (_, links, _, box) in zip(lines, blocks):
        size[box] += len(line.text)
        linked[box] += len(" ".join(unescape("".join(links)).split()))
    out = [False] * len(boxes)
    for b in range(len(boxes) - 1, 0, -1):
        out[b] = sure[b] or size[b] < SHORT or 2 * linked[b] > size[b]
        if not out[b]:
            size[boxes[b]] += size[b]
            linked[boxes[b]] += linked[b]
    for b in range(1, len(boxes)):
        out[b] = out[b] or out[boxes[b]]
    return [x._replace(text=None) if out[x.box] else x for x in lines], articles, boxes


def _path(of: int, parents: list[int]) -> list[int]:
    """An element and those around it, the outermost (0) first."""
    path = [of]
    while path[-1]:
        path.append(parents[path[-1]])
    return path[::-1]


def _fullest(lines: list[Line], part: str) -> dict[int, int]:
    """The fullest window of each article or box, without lines of others."""
    lengths = defaultdict(list)
    for line in lines:
        if line.text:
            lengths[getattr(line, part)].append(len(line.text))
    return {k: max(window_sums(v)) for k, v in lengths.items()}


def _surge_to_dive(lines: list[Line], articles: list[int], enough: dict[int, float]) -> list[int]:
    """Numbers of the lines from the first window with enough characters to the last.

    `enough` has the articles whose lines take part, each with the characters that a
    window of its lines needs. WINDOW empty lines stand for all other lines, but for
    adverts, teasers and the like inside one of these articles, which do not part its text.
    """
    places: list[int | None] = []
    for i, line in enumerate(lines):
        if line.text is None or line.article not in enough:
            if any(a in enough for a in _path(line.article, articles)[1:]):
                continue
            places += [None] * WINDOW if places and places[-1] is not None else []
        elif line.text:
            places.append(i)
    sums = window_sums([0 if i is None else len(lines[i].text) for i in places])
    full = [k for k, i in enumerate(places) if i is not None and sums[k] >= enough[lines[i].article]]
    if not full:
        return []
    surge, dive = full[0], full[-1]
    while surge and sums[surge - 1]:  # short lines next to the surge belong to it, as titles do
        surge -= 1
    while dive + 1 < len(sums) and sums[dive + 1]:
        dive += 1
    return [i for i in places[surge:dive + 1] if i is not None]


def main_text(html: str | None) -> str:
    """The main text of a page, blocks joined by one space."""
    lines, articles, boxes = page_lines(html or "")
    full = _fullest(lines, "box")
    if not full:
        return ""
    # A box stays only if it holds the fullest text and no line around it is as long as those lines, as in a wrapper of the page.
    kept, path = set(), _path(max(full, key=full.get), boxes)
    for box in path:
        kept.add(box)
        if WINDOW * full.get(box, 0) >= max(full.values()):
            break
    lines = [x if x.box in kept else x._replace(text=None) for x in lines]
    full = _fullest(lines, "article")
    best = max(full, key=full.get)
    # Lines around the fullest article in an outer one, and of articles beside it, are as good as its own; others must be as full.
    near = set(_path(best, articles)[1:]) | {a for a in full if best and a and articles[a] == articles[best]} | {best}
    enough = {a: min(SURGE, full[best] / 5) if a in near else full[best] / 2 for a in full if a in near or 2 * full[a] >= full[best]}
    return " ".join(lines[i].text for i in _surge_to_dive(lines, articles, enough))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page, text being its main text.

    The main text leaves out menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments. Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by one
    space. Where the fullest text stands decides, not the name of the element
    around it: a teaser marked as article does not replace a story outside it,
    and a wrapper named after a sidebar keeps the story that it holds. Null, empty and text-free pages give an empty text. Unclosed elements
    do no harm: one beside the main text ends where an article starts. Repeated
    rows and null ids are kept. Only the three named columns are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = pa.array((main_text(h.as_py()) for h in b.column(2)), pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), out], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
