"""Features for main-content extraction, based on each block's ancestors, text and position."""

import re
from collections import Counter
from itertools import accumulate

from ratinglab.llm.crf import Chain
from ratinglab.llm.dom import Block, Element, Page

# Phrases that are typical of site boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertis|comment|cookie|copyright|log in|newsletter|privacy|read more|related|repl[yi]"
    r"|rights reserved|says:|share|sign (?:in|up)|sponsor|subscri|wrote:)"
)
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_MAX_NOTICE_LENGTH = 200
_MIN_ARTICLE_LENGTH = 100
_MAX_LEVEL_DELTA = 3


def describe(page: Page) -> Chain:
    """Extract each block's CRF features, with edges typed by DOM distance to the previous block."""
    layout = _PageLayout(page)
    features = [
        _tag_features(block, layout.story)
        + _text_features(block, page.title)
        + layout.place(i)
        for i, block in enumerate(page.blocks)
    ]
    edges = ["start", *map(_edge_type, page.blocks, page.blocks[1:])]
    return Chain(features, edges[: len(features)])


def _edge_type(before: Block, block: Block) -> str:
    up, down = (b.element.level - block.shared_level for b in (before, block))
    both_prose = all(b.element.box.tag in _PROSE_TAGS for b in (before, block))
    return f"up {min(up, _MAX_LEVEL_DELTA)} down {min(down, _MAX_LEVEL_DELTA)} prose {both_prose}"


def _tag_features(block: Block, article: Element | None) -> list[str]:
    """Return tag and markup cue features for a block.

    Cues shared with the article element, such as "with-sidebar" on a wrapper, get separate
    features because they describe the surrounding layout rather than the block.
    """
    box = block.element.box
    article_cues = article.cues if article else ()
    cues = (
        f"{'around' if cue in article_cues else 'in'} {cue}"
        for cue in sorted(block.element.cues)
    )
    return ["any", f"tag {box.tag}", f"parent {_parent_or_self(box).tag}", *cues]


def _text_features(block: Block, title: str) -> list[str]:
    text = block.text
    features = [
        f"length {min(len(text).bit_length(), 10)}",
        f"links {_quarter_bucket(block.link_chars, len(text))}",
        f"ends a sentence {text[-1] in '.!?…。！？'}",
        f"in title {len(text) > 8 and text in title}",
    ]
    if len(text) <= _MAX_NOTICE_LENGTH:
        features += sorted(
            {f"says {word}" for word in _BOILERPLATE_PATTERN.findall(text.lower())}
        )
    return features


class _PageLayout:
    """The distribution of a page's text across its DOM elements."""

    def __init__(self, page: Page):
        self._blocks = page.blocks
        self._boxes = [block.element.box for block in page.blocks]
        plain_chars = [len(block.text) - block.link_chars for block in page.blocks]
        self._plain = list(accumulate(plain_chars, initial=0))
        self._linked = list(
            accumulate((block.link_chars for block in page.blocks), initial=0)
        )

        container_chars = Counter()
        for box, n_chars in zip(self._boxes, plain_chars):
            container_chars[_get_container(box)] += n_chars
        self._densest = max(container_chars, key=container_chars.get, default=None)
        self.story = self._story(page.title)
        self._n_alike = Counter(
            map(
                _markup_signature,
                {*container_chars, *map(_parent_or_self, container_chars)},
            )
        )

    def place(self, index: int) -> list[str]:
        """Return position and container features for the block at ``index``."""
        container = _get_container(self._boxes[index])
        plain_chars, link_chars = self._chars(container)
        n_similar = max(
            self._n_alike[_markup_signature(el)]
            for el in (container, _parent_or_self(container))
        )
        positions = (
            f"{_relative_position(index, self._densest)} densest",
            f"{_relative_position(index, self.story)} story",
        )
        is_prose = self._boxes[index].tag in _PROSE_TAGS
        return [
            *positions,
            f"{' '.join(positions)} prose {is_prose}",
            f"right in densest {container is self._densest} prose {is_prose}",
            f"right in story {container is self.story} prose {is_prose}",
            f"container share {_quarter_bucket(plain_chars, self._plain[-1])}",
            f"container links {_quarter_bucket(link_chars, plain_chars + link_chars)}",
            f"container blocks {min((container.end - container.first).bit_length(), 4)}",
            f"containers alike {min(n_similar, 3)}",
        ]

    def _story(self, title: str) -> Element | None:
        """Find the article: the innermost element with the headline and enough body text."""

        def headline_rank(block: Block) -> tuple[bool, bool, int]:
            is_title = not block.link_chars and block.text in title
            return is_title, block.element.box.tag == "h1", is_title * len(block.text)

        headings = [
            block for block in self._blocks if block.element.box.tag in ("h1", "h2")
        ]
        if not headings:
            return None
        headline = max(headings, key=headline_rank)
        article = headline.element.box
        while article.parent and article.tag not in ("article", "main"):
            if self._chars(article)[0] > len(headline.text) + _MIN_ARTICLE_LENGTH:
                break
            article = article.parent
        return article

    def _chars(self, element: Element) -> tuple[int, int]:
        start, end = element.first, element.end
        return (
            self._plain[end] - self._plain[start],
            self._linked[end] - self._linked[start],
        )


def _parent_or_self(element: Element) -> Element:
    return element.parent or element


def _get_container(box: Element) -> Element:
    return box if box.end - box.first > 1 else _parent_or_self(box)


def _markup_signature(element: Element) -> tuple:
    """Return a key shared by siblings with the same markup, such as the comments in a thread."""
    return element.parent, element.tag, element.cues


def _relative_position(index: int, element: Element | None) -> str:
    if element is None:
        return "no"
    return (
        "before"
        if index < element.first
        else "within" if index < element.end else "after"
    )


def _quarter_bucket(count: int, total: int) -> int:
    """Bin ``count / total`` into quarters, rounding up so that only a zero count maps to 0."""
    return -(-4 * count // max(total, 1))
