"""Main text of web pages by aligning pages of one host.

Pages of a host are made from one template. Each page's element tree is aligned
with that of the host's shortest page (the shortest with the longest) by simple tree matching, which finds the
largest set of matching elements that keeps parents and order. What matches
with equal text belongs to the template; what differs is a slot that the site
fills. The content is the element that holds all filled slots, apart from
those whose tag or class marks them as menus, adverts, comments and the like.
A class can also name the layout, as in "sidebar-layout": marks on elements that
hold the article or most of the varying text are not heeded.

The shortest page keeps the alignment cheap: its cost is the product of both
pages' sizes.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm.rows import ROW, numbered_rows

# Reference pages up to this many bytes in all are sent to the pages, which then stay where they are.
_SMALL_BYTES = 32 * 2**20

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Elements that end an open element of the same kind, as their end tags may be left out.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}
_LISTS = frozenset("ul ol dl table select menu".split())
_ASIDE_TAGS = frozenset(
    "head title script style noscript template nav aside footer button select textarea iframe object svg canvas "
    "dialog menu".split()
)
# Words in a class, id or role that mark what surrounds the content.
_ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav(?:bar|igation)?|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Of these, the words for text that varies as much as the content, so that its amount tells nothing.
_VARYING_WORDS = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|comments?|disqus|promo\w*|related|replies|sponsor\w*)(?=$|[_-])", re.IGNORECASE
)
# Classes that tell what a page has, not what the element is.
_STATE = re.compile(r"(?:has|no|with|without)[_-]", re.IGNORECASE)
_CONTENT_TAGS = ("article", "main")
_CONTAINERS = frozenset("article main section div td body html".split())


class _Element:
    __slots__ = ("aside", "marks", "parent", "parts", "tag")

    def __init__(self, tag: str, parent: _Element | None, aside: bool, marks: tuple[str, ...] = ()) -> None:
        self.tag, self.parent, self.aside, self.marks = tag, parent, aside, marks
        self.parts: list[_Element | str] = []

    def children(self) -> list[_Element]:
        return [x for x in self.parts if not isinstance(x, str)]

    def own_text(self) -> str:
        return " ".join(" ".join(x for x in self.parts if isinstance(x, str)).split())


def _marks(tag: str, given: dict[str, str | None]) -> tuple[str, ...]:
    """Classes, ids and roles by which an element may surround the content; a form may by its tag."""
    if tag in ("main", "body", "html"):
        return ()
    names = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
    if tag == "article":
        return tuple(x for x in names.split() if "comment" in x.lower() and not _STATE.match(x))
    marks = ("<form>",) if tag == "form" else ()
    if _ASIDE_WORDS.search(names):
        marks += tuple(x for x in names.split() if _ASIDE_WORDS.search(x) and not _STATE.match(x))
    return marks


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = _Element("", None, False)

    def _close(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is in between."""
        element = self.open
        while element.parent is not None and element.tag not in within:
            if element.tag in tags:
                self.open = element.parent
                return
            element = element.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._close(("p",), _BLOCKS - {"p"})
        if tag in _SIBLINGS:
            self._close(_SIBLINGS[tag], _LISTS)
        given = dict(attrs)
        in_content = tag == "header" and self._inside_content()
        aside = tag in _ASIDE_TAGS or (tag == "header" and not in_content) or "hidden" in given
        element = _Element(tag, self.open, aside, () if aside else _marks(tag, given))
        self.open.parts.append(element)
        if tag not in _VOID:
            self.open = element

    def _inside_content(self) -> bool:
        element: _Element | None = self.open
        while element is not None and element.tag not in _CONTENT_TAGS:
            element = element.parent
        return element is not None

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,), frozenset())

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def _tree(html: str) -> _Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _best_matches(a: list[_Element], b: list[_Element], known: dict) -> list[list[int]]:
    """Sizes of the largest matchings of all beginnings of two lists of elements, from those of their pairs."""
    table = [[0] * (len(b) + 1)]
    for x in a:
        above, row = table[-1], [0]
        for j, y in enumerate(b):
            both = above[j] + known[id(x), id(y)] if x.tag == y.tag else 0
            row.append(max(above[j + 1], row[j], both))
        table.append(row)
    return table


def _matching_sizes(a: _Element, b: _Element) -> dict[tuple[int, int], int]:
    """Size of the largest matching of two trees and of all their parts that can match.

    Works from the leaves up with a list of its own, so pages can be nested to any depth.
    """
    known: dict[tuple[int, int], int] = {}
    waiting = [(a, b, False)]
    while waiting:
        x, y, parts_known = waiting.pop()
        if (id(x), id(y)) in known:
            continue
        xs, ys = x.children(), y.children()
        if parts_known or not xs or not ys:
            known[id(x), id(y)] = 1 + _best_matches(xs, ys, known)[-1][-1]
        else:
            waiting.append((x, y, True))
            waiting.extend((p, q, False) for p in xs for q in ys if p.tag == q.tag)
    return known


def _template(a: _Element, b: _Element) -> set[int]:
    """Ids of the elements of ``a`` that match one of ``b`` with the same text of its own."""
    known = _matching_sizes(a, b)
    found: set[int] = set()
    waiting = [(a, b)]
    while waiting:
        x, y = waiting.pop()
        if x.own_text() == y.own_text():
            found.add(id(x))
        xs, ys = x.children(), y.children()
        table = _best_matches(xs, ys, known)
        i, j = len(xs), len(ys)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((xs[i], ys[j]))
    return found


def _varying_texts(root: _Element, template: set[int]) -> list[tuple[int, tuple[_Element, ...]]]:
    """Length of each text that is not template, with the marked and content elements around it, outermost first."""
    found, waiting = [], [(root, ())]
    while waiting:
        element, around = waiting.pop()
        if not element.aside:
            if element.marks or element.tag in _CONTENT_TAGS:
                around = (*around, element)
            if id(element) not in template and (text := element.own_text()):
                found.append((len(text), around))
            waiting.extend((x, around) for x in element.children())
    return found


def _set_marked_aside(root: _Element, template: set[int]) -> None:
    """Set marked elements aside, except those that hold the content."""
    marked, waiting = set(), [root]
    while waiting:
        element = waiting.pop()
        if not element.aside:
            if element.marks:
                marked.add(element)
            waiting.extend(element.children())
    if not marked:
        return
    texts = _varying_texts(root, template) or _varying_texts(root, set())
    unmarked, inside = 0, Counter()
    free: set[_Element] = set()
    for size, around in texts:
        first = next((i for i, x in enumerate(around) if x.marks), len(around))
        unmarked += size * (first == len(around))
        free.update(around[:first])
        inside.update({x: size for x in around if not x.marks})
    wrappers: set[_Element] = set()
    if not free and inside:
        content = max(inside, key=lambda x: (x.tag == "main", inside[x]))
        if content.tag == "main" or inside[content] >= unmarked:
            free = {content}
            wrappers.update(_path(content))
    # Where a page names its content, only marks inside it are weighed.
    total, held = 0, Counter()
    for size, around in texts:
        start = next((i + 1 for i, x in enumerate(around) if x in free), None if free else 0)
        marks = {m for x in around[start:] for m in x.marks} if start is not None else None
        if marks is not None and not any(map(_VARYING_WORDS.search, marks)):
            total += size
            held.update(dict.fromkeys(marks, size))
    for element in marked - wrappers:
        element.aside = not any(2 * held[m] > total for m in element.marks)


def _slots(root: _Element, template: set[int]) -> list[_Element]:
    """Elements with text of their own that are neither template nor set aside."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if not element.aside:
            if id(element) not in template and element.own_text():
                found.append(element)
            waiting.extend(element.children())
    return found


def _path(element: _Element | None) -> list[_Element]:
    path = []
    while element is not None:
        path.append(element)
        element = element.parent
    return path[::-1]


def _content(root: _Element, template: set[int]) -> _Element:
    """The smallest container of all filled slots; the article around it if there is one."""
    slots = _slots(root, template) or _slots(root, set())
    if not slots:
        return root
    common = _path(slots[0])
    for slot in slots[1:]:
        path = _path(slot)
        shared = next((i for i, (x, y) in enumerate(zip(common, path, strict=False)) if x is not y), None)
        common = common[: min(len(common), len(path)) if shared is None else shared]
    for element in common:
        if element.tag in _CONTENT_TAGS:
            return element
    return next((x for x in reversed(common) if x.tag in _CONTAINERS), root)


def _blocks(content: _Element) -> list[str]:
    """Texts of the blocks inside an element, in page order."""
    blocks: list[list[str]] = [[]]
    waiting: list[_Element | str | None] = [content]
    while waiting:
        part = waiting.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.aside:
            edge = [None] if part.tag in _BLOCKS else []
            waiting.extend([*edge, *reversed(part.parts), *edge])
    texts = (" ".join("".join(parts).split()) for parts in blocks)
    return [text for text in texts if text]


def main_text(html: str | None, other_page: str | None = None) -> str:
    """Text of a page's content, its blocks joined by an empty line.

    ``other_page`` comes from the same template; without one, or if it is the
    same page, all text that is not set aside counts as filled slots.
    """
    if not html:
        return ""
    root = _tree(html)
    template = _template(root, _tree(other_page)) if other_page and other_page != html else set()
    _set_marked_aside(root, template)
    return "\n\n".join(_blocks(_content(root, template)))


def _with_references(pages: DataFrame, html_column: str, references: DataFrame) -> DataFrame:
    """Add ``_shortest`` and ``_longest`` of each page's ``_host``.

    Usually few hosts have all the pages, and their references are small enough to
    be sent to every executor. The longest page then goes to copies of the shortest
    only, which alone need it; otherwise each row would carry it to the Python workers.
    """
    size = references.agg(F.sum(F.octet_length("_shortest") + F.octet_length("_longest"))).first()[0] or 0
    if size > _SMALL_BYTES:
        return pages.join(references, "_host", "left")
    longest = references.select("_host", F.xxhash64("_shortest").alias("_hash"), "_longest")
    return (
        pages.withColumn("_hash", F.xxhash64(html_column))
        .join(F.broadcast(references.drop("_longest")), "_host", "left")
        .join(F.broadcast(longest), ["_host", "_hash"], "left")
        .drop("_hash")
    )


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page; a column of that name is replaced.

    Pages without a readable host are treated as pages of one host. NULL and
    empty pages, and pages without text, give an empty string. Repeated rows stay.
    """
    pages = pages.withColumn("_host", F.coalesce(F.try_parse_url(F.col(url_column), F.lit("HOST")), F.lit("")))
    sized = F.struct(F.length(html_column), F.col(html_column).alias("html"))
    references = (
        pages.filter(F.length(html_column) > 0)
        .groupBy("_host")
        .agg(F.min(sized)["html"].alias("_shortest"), F.max(sized)["html"].alias("_longest"))
        .filter(F.col("_shortest") != F.col("_longest"))
    )
    # Read back from storage, they are not dealt by host yet, which lets Spark split a host with very many pages.
    references = numbered_rows(references).drop(ROW)
    other = F.when(F.col(html_column) == F.col("_shortest"), F.col("_longest")).otherwise(F.col("_shortest"))

    @F.pandas_udf("string")
    def text(html: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, y) for x, y in zip(html, other, strict=True)], dtype="object")

    return (
        _with_references(pages, html_column, references)
        .withColumn("text", text(F.col(html_column), other))
        .drop("_host", "_shortest", "_longest")
    )
