"""Main text of web pages by scoring the tree of their elements.

Each block of text gives points for its length and its commas to its
ancestors, fewer the further up and the more of it is link text.  The element
with most points is the article; what stands next to it and isn't mostly links
is kept too.  Parts that are never article
text (menus, notices, adverts, forms, reader comments and the like, by tag,
role or name) are left out before anything is scored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|annotation|annotation-xml)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>"']|"[^"]*+"|'[^']*+'|["'])*?)>
    | <[!?][^>]*+>""",
    re.S | re.I | re.X,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meta link q s samp small span strike strong sub sup time tt u var wbr "
    "math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle mpadded mphantom menclose msub msup msubsup munder mover munderover mmultiscripts mtable mtr mtd semantics".split()
)
_VOID = frozenset("area base br col embed hr img input param source track".split())
_CLOSES_P = frozenset(
    "address article aside blockquote center details dir div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_OWN_KIND = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ()}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT = _HEADINGS | {"p", "pre", "blockquote"}
_LEFT_OUT = frozenset("head nav footer aside form button dialog object canvas audio video menu".split())
_FIELDS = frozenset("form button input select textarea".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Words in class names and ids of parts that aren't article text.
_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal overlay "
    "nav navbar navigation menu menus breadcrumb breadcrumbs sidebar aside footer masthead topbar toolbar pagination pager "
    "comment comments disqus respond replies share sharing social related recommended newsletter subscribe subscription signup login search widget skip".split()
)
#: Of these, words that an article's own parts may be named with too.
_AMBIGUOUS = frozenset("notice notices search related recommended social share sharing menu menus banner skip login signup widget aside footer navigation nav promotion".split())
#: Words that such names are joined with.  With any other word, as in "related-work", a name may speak of something else.
_JOINED = frozenset(
    "page site global main top bottom left right inner outer box list item items bar block area section container wrapper wrap row col column panel unit slot "
    "content text body title head header link links post posts article articles story stories media button buttons icon icons form field module js id the and".split()
)
#: Of the names, parts that may be longer than the article.
_REPLIES = frozenset("comment comments disqus respond replies".split())
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


class _Element:
    __slots__ = ("tag", "parent", "out", "score", "first", "last", "article", "never", "most", "unsure", "fields")

    def __init__(self, tag: str, parent: _Element | None, never: bool, most: float, unsure: bool, first: int, fields: int):
        self.tag, self.parent, self.out, self.first, self.last = tag, parent, False, first, -1
        # never article text, or not by its name unless it has more than this share of the page's text
        self.never, self.most = never, most
        # whether its name needs other evidence, such as the form fields inside
        self.unsure, self.fields = unsure, -fields
        self.score = 25.0 if tag in ("article", "main") else 0.0
        # the outermost article or main part that holds the element
        self.article = parent and parent.article or (self if tag in ("article", "main") else None)


def _left_out(tag: str, more: str, parent: _Element) -> tuple[bool, float, bool]:
    """Whether an element is never article text, the share of the page's text up to which its name says so, and if that needs other evidence."""
    if parent.never or tag in _LEFT_OUT or tag == "header" and not parent.article:
        return True, 0.0, False
    if tag == "fieldset":
        return False, 0.5, True
    if not more or tag in ("html", "body", "article", "main"):
        return False, 0.0, False
    if _HIDDEN.search(more):
        return True, 0.0, False
    most, unsure = 0.0, True
    for found in _NAMED.finditer(more):
        value = found.group(2) or found.group(3) or found.group(4) or ""
        if found.group(1).lower() == "role":
            if value.lower() in _ROLES:
                return True, 0.0, False
            continue
        for name in value.split():
            words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) - {""}
            names = words & _NAMES
            if names:
                sure = words <= _NAMES | _JOINED and not ((parent.article or tag in _TEXT) and names <= _AMBIGUOUS)
                if sure or tag not in _TEXT:
                    most, unsure = max(most, 0.5 if names.isdisjoint(_REPLIES) else 0.9), unsure and not sure
    return False, most, unsure


def _leave_out(elements: list[_Element], plain: list[int], size: list[int]) -> None:
    """Set ``out``, where ``plain`` has the characters outside links up to each block, and ``size`` all of them.

    Names like "has-sidebar" also stand on wrappers of whole pages, so an element
    stays that has most of the text, or the article if none is found elsewhere.
    """
    for e in elements:
        if e.unsure and not e.fields and 2 * (plain[e.last] - plain[e.first]) >= size[e.last] - size[e.first]:
            e.most = 0.0  # neither a form nor mostly links
        e.out = e.never or e.most > 0 or bool(e.parent and e.parent.out)
    articles = [e for e in elements if e.tag in ("article", "main") and not e.never and plain[e.last] > plain[e.first]]
    if any(not e.out for e in articles):
        return
    starts = [e.first for e in articles]
    seen = False
    for e in elements:
        named = e.most > 0
        if named and not e.never and not seen:
            k = bisect_left(starts, e.first)
            holds = k < len(articles) and articles[k].last <= e.last
            named = not holds and plain[e.last] - plain[e.first] <= e.most * plain[-1]
        e.out = e.never or named or bool(e.parent and e.parent.out)
        seen = seen or e.tag in ("article", "main") and not e.out and plain[e.last] > plain[e.first]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none."""
    if not html:
        return ""
    root = now = _Element("body", None, False, 0.0, False, 0, 0)
    elements = [root]
    blocks: list[tuple[str, _Element, int]] = []  # text, the element that directly holds it, and characters in links
    parts: list[str] = []
    open_tags: Counter[str] = Counter()
    linked = in_link = at = fields = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text and not now.never:
                blocks.append((text, now, min(linked, len(text))))
        linked = 0

    def close(element: _Element) -> None:
        """End this element and all that is open inside it."""
        nonlocal now
        end_block()
        while now is not element:
            now.last = len(blocks)
            now.fields += fields
            open_tags[now.tag] -= 1
            now = now.parent
        element.last = len(blocks)
        element.fields += fields
        open_tags[element.tag] -= 1
        now = element.parent or root

    def find(tags: tuple[str, ...], stop: tuple[str, ...] = ()) -> _Element | None:
        element = now if any(open_tags[tag] for tag in tags) else root
        while element is not root and element.tag not in stop:
            if element.tag in tags:
                return element
            element = element.parent
        return None

    end = len(html)
    for markup in _MARKUP.finditer(html + ">"):  # which ends a tag that the page breaks off in
        if markup.start() > at:
            parts.append(html[at : markup.start()])
            if in_link:
                linked += markup.start() - at
        at = markup.end()
        tag = markup["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not markup["end"]
        fields += tag in _FIELDS and not markup["end"]
        if tag in _INLINE or tag in ("html", "body"):
            continue
        if markup["end"]:
            if open_ := find((tag,)):
                close(open_)
            else:
                end_block()
        elif tag in _VOID:
            end_block()
        else:
            if tag in _CLOSES_P and (open_ := find(("p",), ("td", "th", "button", "object"))):
                close(open_)
            elif tag in _OWN_KIND and (open_ := find(("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,), _OWN_KIND[tag])):
                close(open_)
            end_block()
            now = _Element(tag, now, *_left_out(tag, markup["more"].strip(), now), len(blocks), fields)
            elements.append(now)
            open_tags[tag] += 1
    parts.append(html[at:end])
    if in_link:
        linked += max(0, end - at)
    close(root)
    if not blocks:
        return ""
    _leave_out(elements, [0, *accumulate(len(text) - links for text, _, links in blocks)], [0, *accumulate(len(text) for text, _, _ in blocks)])
    for text, holder, links in blocks:
        if not holder.out:
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
            above = holder.parent if holder.tag in ("p", "pre", "li", "td", "blockquote") or holder.tag in _HEADINGS else holder
            for share in range(1, 6):
                if above:
                    above.score += points / share
                    above = above.parent
    best = max((e for e in elements if not e.out), key=lambda e: e.score)
    best = best.article or best
    size = [0, *accumulate(0 if e.out else len(text) for text, e, _ in blocks)]
    in_links = [0, *accumulate(0 if e.out else links for _, e, links in blocks)]
    while not best.article and best.parent and size[best.parent.last] - size[best.parent.first] == size[best.last] - size[best.first]:
        best = best.parent  # a wrapper of nothing else
    keep = [False] * len(blocks)
    for e in elements:
        beside = e is not best and e.parent is best.parent and not e.out and not best.article
        prose = 3 * (in_links[e.last] - in_links[e.first]) <= size[e.last] - size[e.first]
        if e is best or beside and (prose or e.score >= max(10, best.score / 5) or e.tag == "p" or e.tag in _HEADINGS):
            keep[e.first : e.last] = [True] * (e.last - e.first)
    beside = None if best.article else best.parent  # whose own text may stand between its parts
    return " ".join(text for (text, e, links), kept in zip(blocks, keep) if not e.out and (kept or e is beside and 3 * links <= len(text)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.record_batch({
            "page_id": batch.column("page_id"), "url": batch.column("url"),
            "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        })


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``.

    Character references are decoded, white space within a block becomes one
    space, and blocks stand in page order with one space between them.  A null
    or empty page, or one without article text, gives an empty text; a page
    without markup is one block.  Rows are independent of each other.
    """
    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long")
