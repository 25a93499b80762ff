"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped and the page becomes lines, one per block element.  The
text lengths of a few lines in a row are added up; where this sum surges the
article begins, where it dives to nothing the article ends.  What elements are
called only weighs their lines: menus, adverts, links and the like count as
empty lines, which is what the sum dives into.  An element that holds the bulk
of a page's running text keeps it, whatever it is called.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import byte_slices, texts, with_columns

#: Lines in a window, and the text in it that counts as a surge.
WINDOW = 3
SURGE = 60
#: How many times the text of the rest an element must hold to be the page's frame rather than furniture.
BULK = 8

# Elements whose content is no text of the page.
RAW = frozenset("script style textarea title noscript iframe".split())
UNSEEN = frozenset("template head button select option object svg canvas".split())
# Elements that are page furniture by themselves.
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog".split())
# Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose lines are prose or headings, however short.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre dd figcaption".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where another begins, as their end tags may be left out.
PARAGRAPH = frozenset(("p",))
CELLS = frozenset(("td", "th"))
ENDED_BY = {
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "option": frozenset(("option",)),
    "td": CELLS, "th": CELLS, "tr": CELLS | {"tr"}, "a": frozenset(("a",)),
}
# They end no further out than at one of these.
SCOPES = frozenset("ul ol menu dl table select article section main body html".split())

# Words in a class, id or role that say what an element is,
SURE = (
    "ads?|advert\\w*|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|nav\\w*|pagination|replies"
)
# and words that the frame around an article may have in its name, too.
LIKELY = (
    "banner|header|masthead|modal|newsletter|notice|popup|promo\\w*|related|share|sharing|sidebar|social|sponsor\\w*|subscribe|toolbar|widget"
)
FURNITURE = re.compile(rf"(?:^|[\s_-])(?:(?P<sure>{SURE})|{LIKELY})(?=$|[\s_-])", re.I)
HEADLINE = re.compile(r"title|headline|heading", re.I)
LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
LINK = re.compile(r"(?:^|\s)href\s*=", re.I)
SENTENCE_END = re.compile(r"""[.!?:;,\u2026\u3002]["'\u00bb\u201d\u2019)]*\Z""")
# A comment, a declaration, or a tag whose quoted values may hold ">".
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)


class Element(NamedTuple):
    """An open element; ``inside`` is the innermost furniture that it is in or is, -1 for none."""

    name: str
    inside: int
    prose: bool
    link: bool
    marked: bool


class Line(NamedTuple):
    """A line of text, or the place of a furniture element; ``size`` is its running text."""

    text: str
    size: int
    inside: int
    marked: bool


class Furniture(NamedTuple):
    """An element that looks like page furniture, the one around it, and whether its name leaves no doubt."""

    around: int
    sure: bool


def _furniture(name: str, labels: list[str], marked: bool) -> bool | None:
    """Whether an element is surely (true) or likely (false) furniture, e.g. ``site-header`` but not ``has-header``; else null."""
    if name in ("html", "body", "main"):
        return None
    match = FURNITURE.fullmatch if name == "article" else FURNITURE.search
    found = [hit for label in labels if not label.lower().startswith(("has-", "no-", "with-")) for hit in [match(label)] if hit]
    if found:
        return any(hit["sure"] for hit in found)
    if name in FURNITURE_TAGS and not (name == "header" and marked):
        return name not in ("form", "header")
    return None


def page_lines(page: str) -> tuple[list[Line], list[Furniture], set[int]]:
    """The page's lines, its furniture, and which of that holds a main heading.

    A furniture element leaves an empty line where it begins, unless it stands
    among an article's paragraphs: inside ``article`` or ``main``, or after
    text of the same parent element.
    """
    lines: list[Line] = []
    furniture: list[Furniture] = []
    headed: set[int] = set()
    stack = [Element("", -1, False, False, False)]
    told = [False]  # whether each open element or a child of it had text
    opened: Counter[str] = Counter()
    endless: set[str] = set()
    pieces: list[str] = []
    linked = at = 0

    def close_element(names: frozenset[str], scopes: frozenset[str] = frozenset()) -> None:
        """End the innermost open element with one of these names, if it is inside all open ``scopes``."""
        if any(opened[name] for name in names):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name in names:
                    opened.subtract(element.name for element in stack[depth:])
                    del stack[depth:], told[depth:]
                if depth >= len(stack) or stack[depth].name in scopes:
                    return

    def close_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            top = stack[-1]
            menu_like = 2 * linked > len(text) or not top.prose and 2 * len(text) < SURGE and not SENTENCE_END.search(text)
            lines.append(Line(text, 0 if menu_like else len(text), top.inside, top.marked))
            for depth in (-1, -2):
                if -depth <= len(stack) and stack[depth].inside == top.inside:
                    told[depth] = True
        pieces.clear()
        linked = 0

    while True:
        tag = TAG.search(page, at)
        piece = page[at: tag.start() if tag else len(page)]
        if piece:
            pieces.append(piece)
            linked += len(piece) if stack[-1].link else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            close_line()
        if not name or name in VOID:
            continue
        if tag[1]:
            close_element(frozenset((name,)))
            continue
        if name in RAW or name in UNSEEN:
            end = None if name in endless else _end_of(page, name, at)
            if end is None:
                endless.add(name)
            at = end or at
            continue
        close_element(ENDED_BY.get(name, PARAGRAPH if name in BLOCKS else frozenset()), SCOPES)
        around = stack[-1]
        labels = " ".join(value.strip("\"'") for value in LABELS.findall(tag[3])).split() if tag[3] else []
        inside, sure = around.inside, _furniture(name, labels, around.marked)
        if sure is not None:
            close_line()
            inside = len(furniture)
            furniture.append(Furniture(around.inside, sure))
            if not (around.marked or told[-1]):
                lines.append(Line("", 0, inside, False))
        if name in ("h1", "main"):
            headed.add(inside)
        prose = name in PROSE or name not in BLOCKS and around.prose or any(map(HEADLINE.search, labels))
        marked = sure is None and (around.marked or name in ("article", "main"))
        opened[name] += 1
        stack.append(Element(name, inside, prose, around.link or name == "a" and bool(LINK.search(tag[3])), marked))
        told.append(False)
    close_line()
    return lines, furniture, headed


def _end_of(page: str, name: str, at: int) -> int | None:
    """Where the element ``name`` that began before ``at`` ends; null if never, but raw text then runs to the page's end."""
    depth = 1
    for tag in re.compile(rf"<(/?){name}(?=[\s/>])[^>]*>", re.I).finditer(page, at):
        depth += -1 if tag[1] else name not in RAW
        if not depth:
            return tag.end()
    return len(page) if name in RAW else None


def frames(lines: list[Line], furniture: list[Furniture], headed: set[int]) -> list[bool]:
    """For each piece of furniture, whether it and all around it turn out to be frames of the article.

    One that holds the bulk of the running text is.  If its name leaves no
    doubt, as with readers' comments, it must hold the main heading, too.
    """
    opened: set[int] = set()
    while True:
        hiding: list[tuple[int, ...]] = []  # at most two of the elements that hide a line in this one
        for i, (around, _) in enumerate(furniture):
            above = hiding[around] if around >= 0 else ()
            hiding.append(above if i in opened else (*above, i)[:2])
        sizes: Counter[tuple[int, ...]] = Counter()
        for line in lines:
            sizes[hiding[line.inside] if line.inside >= 0 else ()] += line.size
        seen = sizes[()]
        largest = max(
            (i for i in range(len(furniture)) if hiding[i] == (i,) and (not furniture[i].sure or i in headed)),
            key=lambda i: sizes[(i,)], default=None,
        )
        if largest is None or sizes[(largest,)] < max(SURGE, BULK * seen):
            return [not hidden for hidden in hiding]
        opened.add(largest)


def main_text(page: str) -> str:
    """The article's lines, joined by a line feed; empty if there is none.

    The text from each surge to the dive after it is kept whole, however short
    a line in it is.  ``article`` and ``main`` elements that hold a third of
    the text or more weigh all their lines up and all others down; smaller
    ones are teasers and weigh nothing.  If no window reaches ``SURGE``, the
    fullest stretch is the article.
    """
    lines, furniture, headed = page_lines(page)
    seen = frames(lines, furniture, headed)
    shown = [line for line in lines if line.inside < 0 or seen[line.inside] or not line.text]
    in_marks = sum(len(line.text) for line in shown if line.marked)
    trusted = in_marks > 0 and 2 * in_marks >= sum(line.size for line in shown if not line.marked)
    sizes: list[int] = []
    kept: list[str] = []
    for line in shown:
        if not line.text or line.marked != trusted:
            # Furniture, and what lies on the wrong side of the marks: a window of nothing.
            gap = 0 if not line.text and seen[line.inside] else WINDOW
            sizes += [0] * gap
            kept += [""] * gap
        else:
            sizes.append(max(SURGE, line.size) if trusted else line.size)
            kept.append(line.text)
    blocks = [sum(sizes[i: i + WINDOW]) for i in range(len(sizes))]
    surge = SURGE if max(blocks, default=0) >= SURGE else 1
    stretches: list[list[str]] = []
    inside = False
    for text, size, block in zip(kept, sizes, blocks):
        if not inside and size and block >= surge:
            stretches.append([])
            inside = True
        elif not block:
            inside = False
        if inside and text:
            stretches[-1].append(text)
    if surge == 1:
        stretches = [max(stretches, key=lambda stretch: sum(map(len, stretch)), default=[])]
    return "\n".join(text for stretch in stretches for text in stretch)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the markup.

    Null and empty pages have an empty text, repeated rows the same text each,
    and an empty table stays empty.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*kept, F.col(html_col).alias("_html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "_html", 4 << 20):
            yield with_columns(batch, "_html", text=pa.array([main_text(page) for page in texts(batch, "_html")], pa.string()))

    return rows.mapInArrow(extract, rows.drop("_html").withColumn("text", F.lit("")).schema)


def page_text_report(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page."""
    return with_main_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
