"""A small element tree for report pages, built from one regular-expression scan.

The report extractor needs four things from a page: elements by tag and class,
descendants in document order, all descendant text, and forgiving handling of
truncated pages.  Tokens are start tags, end tags, comments and declarations;
everything else is text with character references decoded.  Elements left open
at the end are closed, a new ``td``/``th``/``tr``/``p``/``thead``/``tbody``
closes an open sibling of the same family, and an end tag closes everything
opened after its start tag.  An unfinished tag at the end of a truncated page
stays text.

Tokens are numbered in page order.  An element is the number of its start tag and
that of the token that closes it, so its text and its descendants are slices of
lists that the whole page shares, and only elements that are asked for become objects.
"""

from __future__ import annotations

import html as _html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"})
_CLOSES_P = ("p", "div", "table", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "form", "hr", "blockquote")
# Starting the key tag closes an open element of the first set, searching no further than the second.
_IMPLIED = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
    **dict.fromkeys(_CLOSES_P, ({"p"}, {"td", "th", "table", "div", "body"})),
}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<![^>]*>"
    r"|<\?[^>]*>"
    r"|<(/?)([A-Za-z][^\t\n\r\f />]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")


def _text(s: str) -> str:
    return _html.unescape(s) if "&" in s else s


def _attrs(raw: str) -> dict[str, str]:
    out: dict[str, str] = {}
    if not raw or raw.isspace() or raw.strip() == "/":
        return out
    for name, value in _ATTR.findall(raw):
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        key = name.lower()
        if key not in out:
            out[key] = _text(value)
    return out


class Element:
    __slots__ = ("_page", "_at", "_end")

    def __init__(self, page: Document, at: int, end: int):
        self._page = page
        self._at = at
        self._end = end

    @property
    def attrs(self) -> dict[str, str]:
        return _attrs(self._page.attributes[self._at])

    @property
    def classes(self) -> tuple[str, ...]:
        return self._page.classes(self._at)

    def _places(self, tag: str, cls: str | None) -> list[int]:
        """Start tags of the descendants with this tag and class, in document order."""
        places = self._page.places(tag, cls)
        return places[bisect_right(places, self._at) : bisect_left(places, self._end)]

    def find_all(self, tag: str, cls: str | None = None) -> list[Element]:
        page, ends = self._page, self._page.ends
        return [Element(page, at, ends[at]) for at in self._places(tag, cls)]

    def find(self, tag: str, cls: str | None = None) -> Element | None:
        found = self._places(tag, cls)
        return Element(self._page, found[0], self._page.ends[found[0]]) if found else None

    def text(self) -> str:
        """All descendant text joined with no separator."""
        if self._end == self._at + 1:  # nothing but text inside, as in most cells
            return _text(self._page.texts[self._end])
        texts = self._page.texts[self._at + 1 : self._end + 1]
        joined = "".join(texts)
        return "".join(map(_text, texts)) if "&" in joined else joined


class Document:
    """A parsed page: the texts between its tokens, and where each element starts and ends."""

    def __init__(self, page: str):
        parts = _TOKEN.split(page)
        slashes, names = parts[1::4], parts[2::4]
        self.texts = parts[::4]  # the text before each token, and the one after the last
        self.attributes = attributes = parts[3::4]
        self.ends = ends = [len(names)] * len(names)
        self._by_tag = by_tag = defaultdict(list)
        self._by_class: dict[tuple[str, str], list[int]] = {}
        self._classes: dict[str, tuple[str, ...]] = {}
        tags, starts = ["#document"], [-1]  # open elements, the innermost last
        for at, name in enumerate(names):
            if name is None:
                continue
            tag = name.lower()
            if slashes[at]:
                # End tag: close it and everything opened after it; ignore a stray one.
                if tags[-1] == tag:
                    tags.pop()
                    ends[starts.pop()] = at
                elif tag in tags:
                    while tags.pop() != tag:
                        ends[starts.pop()] = at
                    ends[starts.pop()] = at
                continue
            implied = _IMPLIED.get(tag)
            if implied and tags[-1] not in implied[1]:
                closes, boundary = implied
                depth = len(tags) - 1
                while depth and tags[depth] not in boundary:
                    if tags[depth] in closes:
                        for start in starts[depth:]:
                            ends[start] = at
                        del tags[depth:], starts[depth:]
                        break
                    depth -= 1
            by_tag[tag].append(at)
            raw = attributes[at]
            if raw and raw.rstrip().endswith("/") or tag in VOID:
                ends[at] = at
            else:
                tags.append(tag)
                starts.append(at)

    @property
    def root(self) -> Element:
        """The whole page as an element.  It is made when asked for: kept, page and element would hold each other in memory."""
        return Element(self, -1, len(self.ends))

    def classes(self, at: int) -> tuple[str, ...]:
        """Class names of the start tag ``at``.  Start tags of a page repeat the same few attributes, each parsed once."""
        raw = self.attributes[at]
        if raw not in self._classes:
            self._classes[raw] = tuple(_attrs(raw).get("class", "").split())
        return self._classes[raw]

    def places(self, tag: str, cls: str | None = None) -> list[int]:
        """Start tags of all elements with this tag and class, in document order."""
        tagged = self._by_tag.get(tag, [])
        if cls is None:
            return tagged
        if (tag, cls) not in self._by_class:
            self._by_class[tag, cls] = [at for at in tagged if cls in self.classes(at)]
        return self._by_class[tag, cls]

    def first(self, tag: str, cls: str | None = None) -> Element | None:
        return self.root.find(tag, cls)

    def all(self, tag: str) -> list[Element]:
        return self.root.find_all(tag)
