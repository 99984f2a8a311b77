"""Tests for parsing visible text blocks, the CRF (against brute force) and article extraction.

The pages in this file are synthetic, and some are deliberately malformed.
"""

import html
import math
import random
import re
from itertools import pairwise, product

import pytest

from ratinglab.llm import crf
from ratinglab.llm.dom import Page
from ratinglab.llm.layouts import generate_page
from ratinglab.llm.main_text import MainTextModel, block_labels, generate_training_pages
from ratinglab.sources.tables import create_small_table
from tests.llm.support import (
    assert_columns_preserved,
    generate_words,
    with_conflicting_columns,
)
from tests.support import physical_plan

ARTICLE_BLOCKS = [
    "Harbour bridge reopens after repairs",
    "The harbour bridge opened again on Monday, eleven weeks after engineers found cracks in two "
    "of its piers. Buses & lorries must wait until the spring.",
    "Why so late?",
    "The steel came from abroad, the council says, and the first delivery was the wrong size.",
    "Indeed.",
]
PAGE_FRAGMENTS = {
    "title": ARTICLE_BLOCKS[0],
    "body": "<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(
        *map(html.escape, ARTICLE_BLOCKS[1:])
    ),
    "links": "".join(
        f"<a href=/{name}>{name}</a> " for name in ("News", "Sport", "Weather")
    ),
    "chat": "I crossed it this morning and it felt just the same as ever. What a waste of money. "
    * 4,
    "pitch": "Winter tyres at half the price, fitted while you wait. Only this week.",
}
LAYOUTS = [
    "<header><h1>Daily Tide</h1><nav>{links}</nav></header><main><article><header><h1>{title}</h1>"
    "</header>{body}<footer>{links}</footer></article><section id=comments><h2>Responses</h2>"
    "<article><p>{chat}</article><article><p>{chat}</article></section></main>"
    "<aside><p>{pitch}</aside><footer><p>Daily Tide, 1 Quay Street</footer>",
    "<div id=cookieBanner>This site stores small files on your device.</div><div class='page "
    "has-sidebar'><div class=topMenu>{links}</div><div class=post><h1>{title}</h1>"
    "<div class=ad-box>{pitch}</div>{body}</div><div class=sidebar><p>{pitch}</div>"
    "<div class=user-comments><div class=comment><p>{chat}</div></div></div>"
    "<div id=footer>Daily Tide</div>",
    "<table><tr><td>{links}<td><h1>{title}</h1>{body}<tr><td>© Daily Tide</table>",
    "<form><div>{links}</div><div><h1>{title}</h1><div>{body}</div></div><div>{links}</div></form>",
    "<article><h1>{title}</h1>{body}<form><p>Get the week's best stories by mail.<input></form>"
    "<div class=comments><p>{chat}<p>{chat}</div></article>",
]


def create_pages_df(spark, html_docs):
    return create_small_table(
        spark, enumerate(html_docs), "page_id bigint, html string"
    )


def extract_texts(model, pages):
    return [row.text for row in sorted(model.extract(pages).collect())]


@pytest.fixture(scope="module")
def model(corpus):
    return MainTextModel.fit(generate_training_pages(corpus.pages))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b\n c</b> <i>d</p>e<P>f<p>", ["ab c d", "e", "f"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        ("&lt;p&gt;&nbsp;&amp;amp; &#233;&#x1F600; 1 < 2", ["<p> &amp; é😀 1 < 2"]),
        (
            '<title>t</title><script>"</p><p>x"</script><STYLE>p{}</STYLE>a<!-- <p> -->b',
            ["ab"],
        ),
        (
            "<a title='>'>a</a><div hidden><p>x</div><p style='display: none'>y<p>b",
            ["a", "b"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></b><svg/>d<svg><text>x</svg>",
            list("abcd"),
        ),
        ("<?xml?><![odd]>a<select><option>x</select><div class='cut off", ["a"]),
        (f"&#{'9' * 5000};<!-- never ends <p>x", ["�"]),
    ],
)
def test_parses_visible_text_blocks(markup, texts):
    assert [block.text for block in Page(markup).blocks] == texts


def test_block_labels_follow_main_text_order_and_ignore_line_wrapping():
    page = Page(
        "".join(
            f"<p>{text}"
            for text in [
                ARTICLE_BLOCKS[0],
                "Menu",
                *ARTICLE_BLOCKS[:3],
                "Menu",
                ARTICLE_BLOCKS[3],
            ]
        )
    )
    main_text = "\n\n".join(
        [*ARTICLE_BLOCKS[:3], ARTICLE_BLOCKS[3].replace(", ", ",\n")]
    )
    assert block_labels(page, main_text) == [
        False,
        False,
        True,
        True,
        True,
        False,
        True,
    ]


def random_chain(rng, length):
    features = [rng.sample("abcde", 2) for _ in range(length)]
    return crf.Chain(features, rng.choices("xy", k=length))


def score_all_label_sequences(chain, weights):
    return {
        labels: sum(
            weights[crf.transition_features(edge)[2 * prev_label + label]]
            + label * sum(map(weights.get, features))
            for features, edge, (prev_label, label) in zip(
                *chain, pairwise([False, *labels])
            )
        )
        for labels in product([False, True], repeat=len(chain.edges))
    }


def test_viterbi_matches_brute_force():
    rng = random.Random(1)
    feature_names = [
        *"abcde",
        *crf.transition_features("x"),
        *crf.transition_features("y"),
    ]
    for length in [0, 1, 2, 7] * 20:
        chain = random_chain(rng, length)
        weights = {name: rng.gauss() for name in feature_names}
        scores = score_all_label_sequences(chain, weights)
        assert tuple(crf.viterbi(chain, weights)) == max(scores, key=scores.get)


def test_training_minimises_brute_force_loss():
    rng = random.Random(2)
    chains = [random_chain(rng, length) for length in [0, 1, 3, 5] * 8]
    labels = [
        [("a" in features) ^ (rng.random() < 0.2) for features in c.features]
        for c in chains
    ]

    def loss(weights):
        total = sum(weight**2 for weight in weights.values()) / 2
        for chain, chain_labels in zip(chains, labels):
            scores = score_all_label_sequences(chain, weights)
            total += (
                math.log(sum(map(math.exp, scores.values())))
                - scores[tuple(chain_labels)]
            )
        return total

    fitted = crf.train(chains, labels, penalty=1.0)
    perturbed = (
        fitted | {name: fitted[name] + step}
        for name in fitted
        for step in (-0.05, 0.05)
    )
    assert loss(fitted) < min(map(loss, perturbed))


def test_extracts_articles_from_handwritten_layouts(spark, model):
    pages = create_pages_df(
        spark, [layout.format(**PAGE_FRAGMENTS) for layout in LAYOUTS]
    )
    assert extract_texts(model, pages) == ["\n\n".join(ARTICLE_BLOCKS)] * len(LAYOUTS)


def test_precision_and_recall_on_held_out_pages(spark, model):
    rng = random.Random(3)
    html_docs, expected = zip(
        *(generate_page(generate_words(rng, 2000), f"held out {n}") for n in range(300))
    )
    actual = extract_texts(model, create_pages_df(spark, html_docs))
    actual, expected = (
        set("\n".join(texts).splitlines()) for texts in (actual, expected)
    )
    matched_chars = sum(map(len, actual & expected))
    assert (
        matched_chars / sum(map(len, actual)) > 0.96
        and matched_chars / sum(map(len, expected)) > 0.98
    )


def test_sample_page_text_matches_article_element(larger_corpus, model):
    for row in model.extract(larger_corpus.pages).collect():
        paragraphs = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1].split(
            "<p>"
        )
        word_lists = (
            html.unescape(re.sub("<[^>]*>", "", part)).split() for part in paragraphs
        )
        assert row.text == "\n\n".join(" ".join(words) for words in word_lists if words)


def test_learns_main_text_from_custom_labels(spark, tmp_path):
    def build_example(i):
        return f"<p>Story {i}</p><div class=recipe>Step {i}</div>", f"Step {i}"

    rows = [
        *map(build_example, range(40)),
        build_example(1),
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    labelled = create_small_table(spark, rows, "html string, main_text string")
    MainTextModel.fit(with_conflicting_columns(labelled, "ticket"), 30).save(
        spark, str(tmp_path)
    )
    model = MainTextModel.load(spark, str(tmp_path))
    assert extract_texts(model, create_pages_df(spark, [build_example(99)[0]])) == [
        "Step 99"
    ]


def test_handles_edge_case_pages_and_empty_input(spark, model):
    paragraphs = [f"{ARTICLE_BLOCKS[3]} {i}" for i in range(20_000)]
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        (f"<nav>{PAGE_FRAGMENTS['links']}</nav>", ""),
        (ARTICLE_BLOCKS[1], ARTICLE_BLOCKS[1]),
        ("<div><b>" * 30_000 + f"<p>{ARTICLE_BLOCKS[1]}", ARTICLE_BLOCKS[1]),
        ("<a " * 100_000, ""),
        (f"<article><p>{'<p>'.join(paragraphs)}", "\n\n".join(paragraphs)),
    ]
    html_docs, expected = map(list, zip(*cases))
    pages = with_conflicting_columns(create_pages_df(spark, html_docs), "text")
    assert extract_texts(model, pages) == expected
    assert_columns_preserved(model.extract(pages))
    assert "Exchange" not in physical_plan(model.extract(pages))

    untrained = MainTextModel.fit(generate_training_pages(create_pages_df(spark, [])))
    assert extract_texts(untrained, create_pages_df(spark, ["<p>a<nav>b"])) == [
        "a\n\nb"
    ]
    assert extract_texts(model, create_pages_df(spark, [])) == []
