"""Parse an HTML page into text blocks and the layout of the elements that contain them.

Malformed markup is handled roughly as in browsers: unclosed paragraphs, list items and table cells
are closed by the next one, unmatched end tags are ignored, and any elements still open are closed
at the end of the page.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Tags that start a new text block. Break tags do so without creating a layout element.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr", "html", "head", "body"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate is detected by tag name or by a keyword in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing sidebar social sponsor sponsored subscribe""".split()
)

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])"
    rf"{_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# As in browsers, text nested deeper than this is attached to the ancestor at the depth limit.
_MAX_DEPTH = 200


class Block(NamedTuple):
    """A block of text. ``node`` is its layout node ID, ``furniture`` is true if it is inside a
    boilerplate element, and ``linked`` is true if it is mostly link text."""

    text: str
    node: int
    furniture: bool
    linked: bool


def parse_page(html: str) -> tuple[str, list[Block]]:
    """Return the page's layout and its text blocks in document order.

    The layout has one ``<depth> <tag> <words of class, id and role>`` line per block element, in
    document order. Adjacent siblings with the same structure share their lines, so an article's
    layout does not grow with its length.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.text(text)
    return builder.finish()


class _Element:
    __slots__ = (
        "tag",
        "label",
        "marked",
        "children",
        "size",
        "headed",
        "shape",
        "node",
        "furniture",
    )

    def __init__(self, tag: str, label: str, is_flagged: bool) -> None:
        self.tag = tag
        self.label = label
        self.marked = is_flagged
        self.children: list[_Element] = []
        self.size, self.headed = 0, tag in ("h1", "main")


class _TreeBuilder:
    def __init__(self) -> None:
        self._elements = [_Element("body", "body", False)]
        self._tags: list[tuple[str, bool]] = []
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._blocks: list[tuple[str, _Element, bool]] = []

    def text(self, text: str) -> None:
        text = _decode_entities(text) if "&" in text else text
        self._pieces.append(text)
        if self._open["a"]:
            self._linked += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._flush()
        is_self_closing = (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if tag in _BREAK_TAGS or tag in _VOID_TAGS or is_self_closing:
            return
        words, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        # Skip the keyword check for headings, whose class or id is often derived from their text.
        has_keyword = tag not in HEADINGS and not _BOILERPLATE_KEYWORDS.isdisjoint(
            words
        )
        is_flagged = is_hidden or has_keyword or tag in _BOILERPLATE_TAGS
        if tag in _BLOCK_TAGS:
            self._flush()
            self._end_implied(tag)
        is_element = tag in _BLOCK_TAGS or is_flagged
        if len(self._elements if is_element else self._tags) >= _MAX_DEPTH:
            return
        if is_element:
            self._flush()
            is_flagged = is_flagged or (tag == "article" and self._open["article"] > 0)
            element = _Element(tag, " ".join([tag, *words]), is_flagged)
            self._elements[-1].children.append(element)
            self._elements.append(element)
        self._tags.append((tag, is_element))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._flush()
        if self._open[tag]:
            self._end_nearest(
                {tag}, () if tag in _BLOCK_TAGS or tag == "a" else _BLOCK_TAGS
            )

    def finish(self) -> tuple[str, list[Block]]:
        self._end_from(0)
        self._flush()
        root, lines = self._elements[0], []
        _assign_node_ids(root, 0, lines)
        _mark_boilerplate(root, root.size, False, False)
        blocks = [
            Block(text, e.node, e.furniture, linked) for text, e, linked in self._blocks
        ]
        return "\n".join(lines), blocks

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(
                    (text, self._elements[-1], 3 * self._linked > 2 * len(text))
                )
                self._elements[-1].size += len(text)
            self._pieces, self._linked = [], 0

    def _end_implied(self, tag: str) -> None:
        if self._open["p"]:
            self._end_nearest({"p"}, ())
        if self._elements[-1].tag in HEADINGS and (tag in HEADINGS or tag == "p"):
            self._end_nearest(HEADINGS, ())
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])

    def _end_nearest(
        self, tags: set | frozenset, scope_tags: tuple | set | frozenset
    ) -> None:
        for index in reversed(range(len(self._tags))):
            if self._tags[index][0] in tags:
                self._end_from(index)
                break
            if self._tags[index][0] in scope_tags:
                break

    def _end_from(self, index: int) -> None:
        while len(self._tags) > index:
            tag, is_element = self._tags.pop()
            self._open[tag] -= 1
            if is_element:
                self._flush()
                element, parent = self._elements.pop(), self._elements[-1]
                shapes = [
                    child.shape
                    for child in _collapse_similar_siblings(element.children)
                ]
                element.shape = hash((element.label, *shapes))
                parent.size += (
                    element.size if element.headed or not element.marked else 0
                )
                parent.headed |= element.headed


def _collapse_similar_siblings(children: list[_Element]) -> list[_Element]:
    """Keep the first element of each run of adjacent siblings with the same structure."""
    return [
        c for i, c in enumerate(children) if not i or c.shape != children[i - 1].shape
    ]


def _assign_node_ids(
    element: _Element, depth: int, lines: list[str], node_id: int = 0
) -> int:
    """Assign layout node IDs to a subtree, starting at ``node_id``, and return the next free ID."""
    element.node = node_id
    if node_id == len(lines):
        lines.append(f"{depth} {element.label}")
    next_id, previous = node_id + 1, None
    for child in element.children:
        same_shape = previous is not None and child.shape == previous.shape
        next_id = _assign_node_ids(
            child, depth + 1, lines, previous.node if same_shape else next_id
        )
        previous = child
    return next_id


def _mark_boilerplate(
    element: _Element, page_size: int, in_boilerplate: bool, in_article: bool
) -> None:
    """Propagate boilerplate flags down a subtree.

    The flag is ignored on an element that contains the headline and most of the unflagged text,
    such as a form wrapping the whole page. An article's own header is boilerplate except for its
    headings.
    """
    is_boilerplate = element.marked and not (
        element.headed and 2 * element.size > page_size
    )
    element.furniture = in_boilerplate or is_boilerplate
    is_article_header = in_article and not in_boilerplate and "header" in element.label
    for child in element.children:
        inherits_flag = element.furniture and not (
            is_article_header and child.tag in HEADINGS
        )
        _mark_boilerplate(
            child, page_size, inherits_flag, in_article or element.tag == "article"
        )


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return sorted({word.lower() for word in _NAME_WORD.findall(names)}), is_hidden


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, so replace oversized numeric character
    # references first. None that long is a valid code point.
    return unescape(re.sub("&#[0-9]{100,};?", "�", text))
