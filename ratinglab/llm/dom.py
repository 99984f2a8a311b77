"""Extract the visible text of a web page as the leaf blocks of its DOM tree.

The parser is single-pass and non-recursive. Like a browser, it tolerates malformed HTML: end tags
may be missing, unmatched or misnested, and the input may be truncated at any point.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Element categories from the HTML standard. All other elements are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object rp select svg template video".split()
)
_RAW_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_INLINE_IMPLIED_END_TAGS = {"a": "a", "button": "button", "rt": "rp"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    r"(?P<text>[^<]++|<(?![a-z/!?]))|<!(?=--).*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>(?P<inside>.*?)(?=</(?P=raw)|\Z)"
    rf"|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}+;?")

# Browsers cap nesting at this depth. Deeper elements keep their text but add no cues.
_MAX_CUE_DEPTH = 512


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the text blocks from index ``first`` to ``end`` (exclusive).

    ``cues`` holds the tag names and the class, id and role tokens of the element and its ancestors.
    ``parent`` is the nearest block-level ancestor, and ``level`` is the block nesting depth.
    """

    tag: str
    parent: "Element | None"
    level: int
    cues: frozenset[str]
    first: int
    end: int = 0
    is_unread: bool = False
    is_ended: bool = False

    @property
    def box(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.tag in BLOCK_TAGS else self.parent


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block-level boundaries, and the ``element`` that contains all of it.

    ``shared_level`` is the level of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_chars: int
    element: Element
    shared_level: int


class Page:
    """A parsed page, with its ``title`` and its text ``blocks`` in document order.

    Character references are decoded, and whitespace, including a single ``<br>``, is collapsed to
    one space. Two consecutive ``<br>`` tags end a block. Scripts, styles, controls and hidden
    elements are skipped because they are not rendered as readable text.
    """

    def __init__(self, markup: str):
        self.title = ""
        self.blocks: list[Block] = []
        self._open = [Element("html", None, 0, frozenset(), 0)]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._pieces: list[tuple[str, Element]] = []
        self._link: Element | None = None
        self._linked_pieces: list[str] = []
        self._shared_level = 0
        self._follows_break = False
        for token in _TOKEN.finditer(markup):
            if token["text"]:
                self._add_text(_unescape_html(token["text"]))
            elif token["closes"]:
                self._end_tag(token["tag"].lower())
            elif token["tag"]:
                self._start(token["tag"].lower(), token["attributes"])
            elif token["raw"] and token["raw"].lower() == "title" and not self.title:
                self.title = " ".join(_unescape_html(token["inside"]).split())
        self._finish_block()
        for element in self._open:
            element.end = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append((text, self._open[-1]))
            self._follows_break &= text.isspace()
            if self._link and not self._link.is_ended:
                self._linked_pieces.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._follows_break:
                self._finish_block()
            self._add_text(" ")
            self._follows_break = True
        elif tag in BLOCK_TAGS:
            self._finish_block()
            tags_to_close = ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]
            while self._open[-1].box.tag in tags_to_close:
                self._end(self._open[-1].box.tag)
        elif tag in _INLINE_IMPLIED_END_TAGS:
            self._end(_INLINE_IMPLIED_END_TAGS[tag])
        is_self_closing = tag in IGNORED_TAGS and attributes.endswith("/")
        if (
            tag not in VOID_TAGS
            and tag not in ("html", "head", "body")
            and not is_self_closing
        ):
            attrs = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            element = self._element(tag, attrs)
            self._open.append(element)
            self._open_by_tag[tag].append(element)
            if tag == "a" and "href" in attrs:
                self._link = element

    def _element(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self._open[-1]
        names = _NAME_PART.findall(
            " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        )
        element_cues = {f"<{tag}>", *(name.lower().removesuffix("s") for name in names)}
        adds_cues = len(self._open) < _MAX_CUE_DEPTH and not element_cues <= parent.cues
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        return Element(
            tag,
            parent.box,
            parent.level + (tag in BLOCK_TAGS),
            parent.cues | element_cues if adds_cues else parent.cues,
            len(self.blocks),
            is_unread=parent.is_unread or is_hidden or tag in IGNORED_TAGS,
        )

    def _end_tag(self, tag: str) -> None:
        """Handle an end tag.

        As in browsers, ``</br>`` is a line break and an unmatched ``</p>`` is an empty paragraph.
        """
        if tag == "br":
            self._start(tag, "")
        elif tag == "p":
            self._finish_block()
        self._end(tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its descendants.

        Closing a visible inline element is deferred until any block element opened inside it closes.
        """
        if not self._open_by_tag[tag]:
            return
        target = self._open_by_tag[tag][-1]
        n_open = len(self._open_by_tag[tag])
        target.is_ended = True
        if not (
            tag in BLOCK_TAGS or target.is_unread or target.box is self._open[-1].box
        ):
            return
        while len(self._open_by_tag[tag]) == n_open or self._open[-1].is_ended:
            element = self._open.pop()
            self._open_by_tag[element.tag].pop()
            element.is_ended = True
            if element.tag in BLOCK_TAGS:
                self._finish_block()
                self._shared_level = min(self._shared_level, element.level - 1)
            element.end = len(self.blocks)

    def _finish_block(self) -> None:
        fragments = self._pieces
        link_text = " ".join(self._linked_pieces)
        self._pieces, self._linked_pieces = [], []
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            containers = [
                element for fragment, element in fragments if fragment.strip()
            ]
            element = (
                containers[0] if containers[0] is containers[-1] else containers[0].box
            )
            link_chars = min(len(" ".join(link_text.split())), len(text))
            self.blocks.append(Block(text, link_chars, element, self._shared_level))
            self._shared_level = element.level


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )
