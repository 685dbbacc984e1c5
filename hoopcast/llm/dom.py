"""Parse HTML into a flattened DOM tree, tolerating malformed markup as a browser would."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Tag names, grouped by their behavior in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Start tag -> (tags it implicitly closes, scope tags that prevent this when nested more deeply).
IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Very long numeric references can exceed Python's int conversion limit and aren't valid code points.
OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str | None]
    parent: int
    in_link: bool


class TextNode(NamedTuple):
    """Decoded text directly inside an `element`. Nodes in the same `block` form a single line."""

    element: int
    block: int
    characters: str


def parse_html(html: str) -> tuple[list[Element], list[TextNode]]:
    """Return elements and text nodes in document order: the body at 0, parents before children."""
    builder = _TreeBuilder()
    builder.feed(OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    return builder.elements, builder.texts


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", {}, 0, False)]
        self.texts = []
        self._open = [0]
        self._depths_of = defaultdict(list)
        self._block = self._muted = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
            self._block += 1
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._nearest, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            return

        parent = self._open[-1]
        self._depths_of[tag].append(len(self._open))
        self._open.append(len(self.elements))
        self._muted += tag in NON_TEXT_TAGS
        attributes = dict(attrs)
        in_link = self.elements[parent].in_link or tag == "a" and "href" in attributes
        self.elements.append(Element(tag, attributes, parent, in_link))

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self.texts.append(TextNode(self._open[-1], self._block, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Treat `<![...>` as a comment, as browsers do. The base class may raise an error on it.
        return self.parse_bogus_comment(start, report)

    def _nearest(self, tags: list[str]) -> int:
        return max(
            (depth for tag in tags for depth in self._depths_of[tag][-1:]), default=0
        )

    def _close(self, tag: str) -> None:
        if self._depths_of[tag]:
            self._close_from(self._depths_of[tag][-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self.elements[self._open.pop()].tag
            self._depths_of[tag].pop()
            self._muted -= tag in NON_TEXT_TAGS
            self._block += tag in BLOCK_TAGS
