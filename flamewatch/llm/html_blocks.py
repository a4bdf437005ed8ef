"""Parse HTML into blocks of visible text with their positions in the DOM. Accepts any input, however malformed."""

from __future__ import annotations

import html
import re
from collections import Counter

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
           | !-- (?: -?> | .*? (?: --> | \Z ) )
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ADVERT_CLASS = re.compile(
    r"(?<![a-z])(ads?|adsbygoogle|advert[a-z]*|sponsored)(?![a-z])", re.IGNORECASE
)
_OVERLONG_NUMBER = re.compile(r"&#\d{100,};?")

# End-tag patterns for raw text elements, whose content is neither parsed as markup nor displayed.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements whose text is not part of the prose.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements without content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that start and end a block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


class Element:
    """An HTML element at ``index`` in document order. ``box`` is the index of its nearest block ancestor-or-self."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None, index: int
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.index = index
        self.depth = parent.depth + 1 if parent else 0
        self.box = index if tag in _BLOCK_TAGS or parent is None else parent.box
        self.link = parent is not None and (
            parent.link or (tag == "a" and "href" in attributes)
        )
        self.hidden = parent is not None and (
            parent.hidden or _is_hidden(tag, attributes)
        )


class Block:
    """A text block with its link density and containing element.

    ``fork_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    def __init__(
        self, text: str, link_share: float, element: Element, fork_depth: int
    ) -> None:
        self.text = text
        self.link_share = link_share
        self.element = element
        self.fork_depth = fork_depth


class Page:
    """A parsed page's elements and text blocks, in document order. Element 0 is the root.

    Entities are decoded and whitespace is collapsed. A single ``<br>`` is whitespace; two in a row end a block.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element("", {}, None, 0)]
        self.blocks = []
        self._top = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._link_length = 0
        self._fork_depth = 0
        self._after_break = False
        pos = 0
        while markup := _MARKUP.search(source, pos):
            if markup.start() > pos:
                self._add_text(source[pos : markup.start()])
            pos, (closing, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(source, pos).end()
                )
            elif tag:
                self._start(tag, attributes)
        self._add_text(source[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._top.hidden:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_NUMBER.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._top.link:
            self._link_length += len(text.strip())

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                container := self.elements[self._top.box]
            ).tag == "p" or container.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(container.tag)
        elif tag == "br":
            self._add_text(" ")
            if self._after_break:
                self._end_block()
            self._after_break = True
        self_closing = raw_attrs == "/" or raw_attrs.endswith(("'/", '"/', " /"))
        if tag in _VOID_TAGS or (self_closing and tag not in _BLOCK_TAGS):
            return
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        self._top = Element(tag, attributes, self._top, len(self.elements))
        self.elements.append(self._top)
        self._open[self._scope(tag)] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[self._scope(tag)]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._top.tag
            self._open[self._scope(closed_tag)] -= 1
            self._top = self._top.parent
        self._fork_depth = min(self._fork_depth, self._top.depth)

    def _scope(self, tag: str) -> tuple[str, int]:
        """Return the tag's scope key. An inline end tag only closes elements opened in the same block element."""
        return tag, (
            0
            if tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS or tag == "a"
            else self._top.box
        )

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                container = self.elements[self._top.box]
                self.blocks.append(
                    Block(
                        text,
                        min(self._link_length / len(text), 1),
                        container,
                        self._fork_depth,
                    )
                )
                self._fork_depth = container.depth
            self._parts, self._link_length = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or is an inline ad, which block-level classification cannot remove."""
    if tag in _HIDDEN_TAGS or not attributes:
        return tag in _HIDDEN_TAGS
    is_inline_ad = tag not in _BLOCK_TAGS and _ADVERT_CLASS.search(
        attributes.get("class", "")
    )
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return bool(
        is_inline_ad
        or has_hidden_attr
        or _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
