"""Parse an HTML page into the elements and text runs needed to compute text density.

Parsing uses the standard library. Elements are stored in a flat list in document order, so a
subtree is a contiguous range and arbitrarily deep nesting needs no recursion.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by category.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as has-sidebar or tag-cookies describe contents or topic, not element role.
_MODIFIER = re.compile(
    r"(?<![A-Za-z])(?:category|has|no|show|tag|with|without)[-_A-Z]\S*"
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Element:
    """An HTML element.

    ``names`` holds the words in its class, id and role attributes. ``end`` is the exclusive end
    index of its subtree.
    """

    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    unseen: bool = False
    end: int = 0


@dataclass(frozen=True)
class TextRun:
    """Text directly inside an element. Runs with the same ``block`` form one block of text."""

    element: int
    block: int
    text: str


class Page(HTMLParser):
    """A parsed page: its elements under a single root, and its visible text."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", 0)]
        self.runs: list[TextRun] = []
        self._stack = [0]
        self._open: dict[str, list[int]] = defaultdict(list)
        self._block = 0
        # Treat marked sections as comments, as browsers do; HTMLParser may otherwise reject them.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        for unclosed in self._stack:
            self.elements[unclosed].end = len(self.elements)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            self._end(
                ("p",), ("td", "th", *NON_CONTENT_TAGS) if self._is_unseen() else ()
            )
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return

        element = Element(
            tag, self._stack[-1], unseen=tag in NON_CONTENT_TAGS or self._is_unseen()
        )
        if attrs:
            attr_map = {name: value or "" for name, value in attrs}
            # Skip headings and code, whose ids and classes reflect heading text or code syntax.
            if tag not in HEADING_TAGS and not self._innermost(("code", "pre")):
                names = " ".join(
                    attr_map.get(name, "") for name in ("class", "id", "role")
                )
                words = _NAME_PARTS.findall(_MODIFIER.sub("", names))
                element.names = frozenset(map(str.lower, words))
            hidden = "hidden" in attr_map or _HIDING_STYLE.search(
                attr_map.get("style", "").lower()
            )
            element.unseen |= bool(hidden)
        self._stack.append(len(self.elements))
        self._open[tag].append(len(self.elements))
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
        self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,))

    def handle_data(self, data: str) -> None:
        if not self._is_unseen():
            self.runs.append(TextRun(self._stack[-1], self._block, data))

    def _is_unseen(self) -> bool:
        return self.elements[self._stack[-1]].unseen

    def _end(self, tags, boundary_tags=()) -> None:
        """Close the innermost open element in ``tags`` and its descendants, if it is in scope."""
        target = self._innermost(tags)
        if target > self._innermost(boundary_tags):
            while self._stack[-1] >= target:
                element = self.elements[self._stack.pop()]
                element.end = len(self.elements)
                self._open[element.tag].pop()

    def _innermost(self, tags) -> int:
        return max([0, *(self._open[tag][-1] for tag in tags if self._open.get(tag))])
