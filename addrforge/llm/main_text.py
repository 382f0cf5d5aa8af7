"""Main text of web pages, by the distribution of text over lines.

Markup is stripped so that each block of text is one line. What stands in menus, sidebars, adverts,
forms and the like leaves blank lines, and so does the step into or out of an article. Summed
over a sliding window, the text lengths then surge where a passage of content begins and dive to
nothing where it ends; the text between these points is kept."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrforge.tables import read_table

#: Lines in the sliding window, and the blank lines that part passages.
WINDOW = 3
#: A passage is a menu if no window in it has so many characters, and it holds at least so many
#: links that make up more than this part of it. A single link is a sentence of its own.
LEAST_PEAK, MENU_LINKS, MENU_PART = 60, 2, 0.7

#: Elements whose content is no text of the page.
HIDDEN = "script style noscript template svg math iframe object video audio canvas title select textarea button"
#: Hidden elements that hold no markup.
RAW = "script style noscript iframe title textarea"
#: Elements that hold something other than the article; so does a header outside an article.
ASIDE = "nav aside footer form dialog menu"
#: Whole names in class, id or role that say the same of any element ("_" reads as "-").
ASIDE_NAMES = """ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent
notice notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer masthead
comment comments reply replies disqus share sharing social related recommended newsletter subscribe signup login search widget
pagination pager toolbar complementary contentinfo form ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle cookie-banner
cookie-bar cookie-consent cookie-notice site-header site-footer page-footer site-nav main-nav main-menu nav-menu nav-bar top-nav
left-sidebar right-sidebar sidebar-left sidebar-right widget-area comment-form comment-list comments-area disqus-thread share-buttons
social-links social-share related-posts related-articles newsletter-signup search-form login-form"""
#: Elements that begin and end a line.
BLOCKS = """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead tr ul"""
#: Elements without an end tag.
VOID = "area base br col embed hr img input link meta param source track wbr"
#: Elements whose end tag may be missing, by what they are ended as: a start tag ends open elements of these kinds.
KINDS = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "td": "td", "th": "td", "tr": "tr", "tbody": "tbody", "thead": "tbody",
         "tfoot": "tbody", "option": "option"}
ENDS = {"li": ("li",), "dt": ("dd",), "dd": ("dd",), "td": ("td",), "th": ("td",), "tr": ("tr", "td"), "option": ("option",),
        **dict.fromkeys(("tbody", "thead", "tfoot"), ("tbody", "tr", "td"))}
#: Elements inside which a start tag does not end those kinds if they were open before.
SHIELDS = {"ul": ("li",), "ol": ("li",), "menu": ("li",), "dl": ("dd",), "td": ("p", "li", "dd"), "th": ("p", "li", "dd"),
           "table": ("p", "li", "dd", "td", "tr", "tbody")}

_hidden, _raw, _aside, _aside_names, _blocks, _void = (frozenset(x.split()) for x in (HIDDEN, RAW, ASIDE, ASIDE_NAMES, BLOCKS, VOID))
_headings = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_table_parts = frozenset(("table", "tbody", "thead", "tfoot", "tr", "td", "th"))
#: A comment, declaration or tag: slash, name, attributes.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
LINK = re.compile(r"(?:^|\s)href\s*=", re.I)


class Element:
    """An element of a page; ``length`` counts the characters in it that are no link."""

    __slots__ = ("name", "hidden", "aside", "in_article", "length")

    def __init__(self, name: str, attributes: str = "", in_article: bool = False):
        self.name, self.in_article, self.length = name, in_article, 0
        self.hidden = name in _hidden
        self.aside = name in _aside or name == "header" and not in_article
        if not self.aside and "=" in attributes and name not in ("html", "body", "main"):
            names = {n for m in NAMES.finditer(attributes) for n in "".join(m.groups("")).lower().replace("_", "-").split()}
            self.aside = not _aside_names.isdisjoint(names) or "header" in names and not in_article and name not in _headings


#: Stands for the end of a line, and for the end of the element opened last.
LINE, END = object(), object()


def read_elements(page: str) -> tuple[list, int, int]:
    """The page as a list of texts, elements (where they begin), ``END`` and ``LINE``. Every element
    ends, at the latest with the one around it. Also the length of all text, and of that in articles
    (or ``main``) outside anything aside."""
    items: list = []
    stack = [Element("")]
    where: dict[str, list[int]] = {name: [] for name in ("article", "main", "table", "td", "th")}
    kinds: dict[str, list[int]] = {kind: [] for kind in KINDS.values()}
    blocks, asides, links, in_articles = [0], 0, 0, 0
    at, size = 0, len(page)

    def end_from(first: int) -> None:
        nonlocal asides, links, in_articles
        while len(stack) > first:
            element = stack.pop()
            name = element.name
            where[name].pop()
            if name in _blocks:
                blocks.pop()
            for kind in SHIELDS.get(name, ()):
                kinds[kind].pop()
            if name in KINDS:
                kinds[KINDS[name]].pop()
            asides -= element.aside
            links -= name == "a"
            if name in ("article", "main") and not asides and not element.aside and not element.in_article:
                in_articles += element.length
            if not element.hidden:
                stack[-1].length += element.length
            items.append(END)

    while at < size:
        tag = MARKUP.search(page, at)
        text = page[at:tag.start() if tag else size]
        if text:
            items.append(text)
            if not links:
                stack[-1].length += len(text.strip())
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag[1] or tag[4], tag[2] or tag[5], tag[3] or tag[6] or ""
        if not name:
            continue
        name = name.lower()
        if closing:
            first = where[name][-1] if where.get(name) else 0
            if name != "table" and where["table"] and first < where["table"][-1]:
                first = 0  # opened outside this table
            if name not in _table_parts and first < max(where["td"][-1:] + where["th"][-1:], default=0):
                first = 0  # opened outside this cell
            if name not in _blocks and name not in _table_parts and first < blocks[-1] and not stack[first].aside:
                first = 0  # the block inside goes on
            if first:
                end_from(first)
            elif name in _blocks:
                items.append(LINE)
            continue
        if name in _raw:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        for kind in ENDS.get(name, ()) + (("p",) if name in _blocks else ()):
            if kinds[kind] and kinds[kind][-1]:
                end_from(kinds[kind][-1])
        if name in _void or attributes.endswith("/"):
            items.append(LINE if name in _blocks else " " if name == "br" else "")
            continue
        if name == "a" and not LINK.search(attributes):
            continue
        element = Element(name, attributes, bool(where["article"] or where["main"]))
        place = len(stack)
        where.setdefault(name, []).append(place)
        if name in _blocks:
            blocks.append(place)
        for kind in SHIELDS.get(name, ()):
            kinds[kind].append(0)
        if name in KINDS:
            kinds[KINDS[name]].append(place)
        asides += element.aside
        links += name == "a"
        stack.append(element)
        items.append(element)
    end_from(1)
    return items, stack[0].length, in_articles


def text_lines(page: str) -> tuple[list[str], list[int], list[int]]:
    """The page without markup: one line for each block of text, and blank lines where something
    other than content was, or where an article begins or ends. Also how many characters of each
    line are links outside articles and headings, and how many links these are.

    An element that looks aside but holds most of the page's text is content, unless it stands
    beside an article. An article inside something aside is content, and so is what follows it, as
    an end tag may be missing."""
    lines: list[str] = []
    linked: list[int] = []
    counts: list[int] = []
    current: list[str] = []
    items, length, in_articles = read_elements(page)
    opened: list[Element] = []
    articles, skipped, links, headings, in_links, anchors = 0, None, 0, 0, 0, 0

    def end_line(blank: bool = False) -> None:
        nonlocal in_links, anchors
        text = " ".join(html.unescape("".join(current)).split())
        current.clear()
        if text:
            lines.append(text)
            linked.append(in_links)
            counts.append(anchors)
        in_links = anchors = 0
        if blank and not articles:
            lines.extend([""] * WINDOW)
            linked.extend([0] * WINDOW)
            counts.extend([0] * WINDOW)

    for item in items:
        if item is END:
            element = opened.pop()
            links -= element.name == "a"
            headings -= element.name in _headings
            if element is skipped:
                skipped = None
                end_line(blank=True)
            elif skipped:
                continue
            elif element.name in ("article", "main"):
                end_line()
                articles = max(0, articles - 1)
                end_line(blank=True)
            elif element.name in _blocks:
                end_line()
        elif isinstance(item, Element):
            opened.append(item)
            links += item.name == "a"
            headings += item.name in _headings
            article = item.name in ("article", "main") and not item.aside
            if skipped and not (article and not articles and not skipped.hidden):
                continue
            skipped = None
            most = 2 * item.length > length and (item.in_article or not in_articles)
            if item.hidden or item.aside and not most:
                end_line(blank=not item.hidden)
                skipped = item
            elif item.name in ("article", "main"):
                end_line(blank=True)
                articles += 1
            elif item.name in _blocks:
                end_line()
            elif item.name in ("td", "th"):
                current.append(" ")
            anchors += item.name == "a"
        elif not skipped:
            if item is LINE:
                end_line()
            else:
                current.append(item)
                if links and not headings and not articles:
                    in_links += len(item.strip())
    end_line()
    return lines, linked, counts


def main_text(page: str | None) -> str:
    """The main text of a whole page, one line for each block; empty if there is none.

    The window at a line sums the text of that line and the next ones. A passage surges at a line
    with text after blank ones and dives where the whole window is blank. Sparse passages of
    several links and little else are left out, unless there is nothing else."""
    lines, linked, links = text_lines(page or "")
    lengths = [len(line) for line in lines] + [0] * WINDOW
    passages, start, peak = [], None, 0
    for i in range(len(lines) + 1):
        window = sum(lengths[i:i + WINDOW])
        if start is None and lengths[i]:
            start, peak = i, 0
        if start is not None:
            peak = max(peak, window)
            if not window:
                passages.append((peak, start, i))
                start = None
    content = [(a, b) for peak, a, b in passages if peak >= LEAST_PEAK or sum(links[a:b]) < MENU_LINKS
               or sum(linked[a:b]) <= MENU_PART * sum(lengths[a:b])]
    return "\n".join(line for a, b in content or [p[1:] for p in passages] for line in lines[a:b] if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each whole ``html`` (null: an empty page), in its
    place. All rows and other columns stay, but for an earlier ``text``."""
    kept = [c for c in pages.columns if c not in ("html", "text")]
    schema = pages.select(*kept, F.col("html").alias("text")).schema

    def batches(parts):
        for part in parts:
            texts = pa.array([main_text(page.as_py()) for page in part.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], texts], names=schema.names)

    return pages.select(*kept, "html").mapInArrow(batches, schema)


def extract_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
