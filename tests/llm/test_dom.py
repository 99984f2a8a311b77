"""Tests that stray, missing and misnested tags do not drop text, join words or split paragraphs.

The markup in this file is synthetic and intentionally malformed.
"""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratinglab.llm.block_features import describe
from ratinglab.llm.dom import Page

TAGS = [
    "a href=/",
    "b",
    "span",
    "br",
    "p",
    "div",
    "li",
    "ul",
    "td",
    "table",
    "h1",
    "article",
]
HTML_FRAGMENTS = [
    "x",
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag.split()[0]}>" for tag in TAGS),
]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a</br>b</p>", ["a b"]),
        ("<p>one</p>two</p>three", ["one", "two", "three"]),
        ("<b><p>one</b> two</p><p>three</p>", ["one two", "three"]),
        ("<span><div>one</span> two</div>", ["one two"]),
        ("<div><button>Yes<button>No</button><p>Text after</p></div>", ["Text after"]),
        ("<button><p>Yes</button>Text after", ["Text after"]),
        ("<p>a <noframes><p>x</noframes><noembed>y</noembed>b</p>", ["a b"]),
        ("<ruby>字<rp>(<rt>ji<rp>)</ruby> follows", ["字ji follows"]),
    ],
)
def test_malformed_markup_preserves_words_and_paragraphs(markup, texts):
    assert [block.text for block in Page(markup).blocks] == texts


def test_unclosed_link_ends_at_next_link():
    page = Page("<a href=/><p>one<a href=/>two</a> plain</p><p>plain text</p>")
    assert [block.link_chars for block in page.blocks] == [len("one two"), 0]


def test_misnested_element_closes_when_inner_block_ends():
    advert, story = Page("<span class=advert><p>Buy</span> now<p>The story").blocks
    assert "advert" in advert.element.cues and "advert" not in story.element.cues


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=80))
def test_arbitrary_visible_tags_preserve_text(fragments):
    page = Page("".join(fragments))
    assert sum(block.text.count("x") for block in page.blocks) == fragments.count("x")
    for index, block in enumerate(page.blocks):
        assert block.element.box.first <= index < block.element.box.end
    describe(page)


def test_parses_deeply_misnested_markup():
    page = Page("<b><div>" * 50_000 + "</b>" * 50_000 + "the end")
    assert [block.text for block in page.blocks] == ["the end"]
