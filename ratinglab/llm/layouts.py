"""Synthetic labelled HTML pages, generated by placing corpus text in common site layouts.

Each page is built around its article, so the main text is known without manual labelling. The same
text also fills the menus, adverts and comments, so a model cannot separate them by vocabulary and
must learn features that generalise to real sites: markup, class names, links and position.
"""

import html
import random
from collections.abc import Callable, Sequence
from itertools import batched

# Typical HTML tags and CSS class names for each page section.
PAGE_SECTIONS = {
    "frame": (
        "div",
        "wrapper container page site layout row column inner grid content main",
    ),
    "header": ("header", "header site-header masthead top topbar banner branding head"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumbs pagination links",
    ),
    "article": (
        "article article main",
        "article post entry story content main main-content",
    ),
    "headline": ("header", "entry-header post-title article-head headline title"),
    "body": (
        "div section",
        "entry-content post-body article-body story-text prose text",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail related related-posts popular recommended",
    ),
    "advert": (
        "div aside",
        "ad ad ads advert advertisement ad-slot sponsor sponsored promo",
    ),
    "notice": (
        "div dialog",
        "cookie-banner cookies consent notice alert modal popup disclaimer",
    ),
    "form": ("form", "newsletter subscribe search login signup contact form"),
    "share": ("div footer", "share social sharing tags post-tags tools"),
    "comments": (
        "section div",
        "comments comment-list discussion responses replies thread",
    ),
    "comment": ("article div li", "comment comment-body reply response"),
    "footer": ("footer", "footer site-footer foot bottom copyright legal colophon"),
}

# Common boilerplate text, by page section.
BOILERPLATE_PHRASES = {
    "sidebar": ("Related articles", "Most read", "About us", "Read more"),
    "advert": ("Advertisement", "Sponsored"),
    "notice": (
        "We use cookies to improve your experience.",
        "Please read our privacy policy.",
    ),
    "form": ("Subscribe to our newsletter", "Sign in", "Sign up", "Leave a reply"),
    "share": ("Share this", "Tags"),
    "comments": ("Comments", "Replies"),
    "footer": ("© All rights reserved.", "Copyright", "©"),
}

# Non-paragraph article content, as (outer tag, inner tag, maximum number of inner elements).
EMBEDDED_ELEMENTS = (
    ("ul", "li", 5),
    ("ol", "li", 3),
    ("table", "td", 8),
    ("dl", "dd", 3),
    ("blockquote", "p", 2),
    ("figure", "figcaption", 1),
    ("div", "pre", 1),
    ("span", "pre", 1),
    ("span", "blockquote", 1),
)


def generate_page(paragraphs: Sequence[str], seed: str) -> tuple[str, str]:
    """Generate a random page from ``paragraphs`` and return its HTML and main text."""
    return _PageGenerator(paragraphs or ["Text"], seed).page()


class _PageGenerator:
    """Generates a page with randomly chosen rates of semantic tags and descriptive class names."""

    def __init__(self, paragraphs: Sequence[str], seed: str):
        self._random = random.Random(seed)
        self._words = " ".join(paragraphs).split()
        styles = [(1, 0), (1, 0.2), (0.9, 0.9), (0, 1), (0.2, 0.9), (0, 0)]
        self._semantic, self._named = self._random.choice(styles)
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        title = self._phrase(1, 12)
        page_title = self._random.choice(
            [title, f"{title} | {self._phrase(1, 2)}", self._phrase(1, 4)]
        )
        if self._chance(0.06):
            tag = self._random.choice(["p", "div", "pre", ""])
            body = "".join(
                self._content(tag, self._paragraph()) for _ in self._several(1, 2)
            )
        else:
            body = self._site(title)
        markup = f"<title>{html.escape(page_title)}</title>{self._framed(body)}"
        return markup, "\n\n".join(self._main_text)

    def _site(self, title: str) -> str:
        comments = self._maybe(0.5, self._comments)
        nest_comments = self._chance(0.2)
        article = self._article(title, comments * nest_comments) + comments * (
            not nest_comments
        )
        columns = [self._framed(self._extra() + article + self._extra())]
        for _ in range(self._random.choice([0, 0, 1, 1, 2])):
            columns.insert(self._random.randint(0, len(columns)), self._sidebar())
        top = self._maybe(0.3, self._notice) + self._maybe(0.6, self._header)
        top += self._maybe(0.7, self._menu)
        if self._chance(0.3 * (1 - self._semantic)):
            rows = top, "<td>".join(columns), self._imprint()
            return f"<table>{''.join(f'<tr><td>{row}' for row in rows)}</table>"
        bottom = self._maybe(0.85, self._footer) + self._maybe(0.15, self._notice)
        body = top + self._framed("".join(columns)) + bottom
        return f"<form>{body}</form>" if self._chance(0.03) else body

    def _article(self, title: str, comments: str) -> str:
        if self._chance(0.03):
            return comments
        headline = ""
        if self._chance(0.85):
            headline = self._content("h1" if self._chance(0.85) else "h2", title)
            headline = (
                self._part("headline", headline) if self._chance(0.2) else headline
            )
        tag = self._random.choice(["p"] * 8 + ["div", ""])
        sections = [
            "".join(
                self._passage(tag)
                for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 14]))
            )
            for _ in range(self._random.choice([1] * 6 + [2, 4]))
        ]
        if len(sections) > 1 or self._chance(0.4):
            start_tag, end_tag = self._markup("body")
            sections = [start_tag + section + end_tag for section in sections]
        body = "".join(sections) + self._maybe(0.25, self._share) + comments
        if self._chance(0.1):
            return headline + self._part("article", body)
        return self._part("article", headline + body)

    def _passage(self, tag: str) -> str:
        """Generate a paragraph, optionally with a subheading, embedded element or boilerplate."""
        heading_tag = self._random.choice(["h2", "h2", "h3"])
        passage = (
            self._content(heading_tag, self._phrase(1, 8)) if self._chance(0.14) else ""
        )
        passage += self._content(tag, self._paragraph()) + self._maybe(
            0.18, self._exhibit
        )
        build_boilerplate = self._random.choice(
            [self._advert, self._sidebar, self._form]
        )
        return passage + self._maybe(
            0.07 * max(self._semantic, self._named), build_boilerplate
        )

    def _exhibit(self) -> str:
        outer_tag, inner_tag, max_items = self._random.choice(EMBEDDED_ELEMENTS)
        items = [
            self._content(inner_tag, self._phrase(1, 60 // max_items))
            for _ in self._several(1, max_items)
        ]
        rows = (
            "<tr>" * (inner_tag == "td") + "".join(pair) for pair in batched(items, 2)
        )
        return f"<{outer_tag}>{''.join(rows)}</{outer_tag}>"

    def _content(self, tag: str, text: str) -> str:
        self._main_text.append(text)
        words = html.escape(text).split()
        if len(words) > 3 and self._chance(0.2):
            link_index = self._random.randrange(len(words))
            words[link_index] = f'<a href="/">{words[link_index]}</a>'
        inner_html = " ".join(words)
        if self._chance(0.1):
            inner_html = "<{0}>{1}</{0}>".format(
                self._random.choice(["b", "em", "span"]), inner_html
            )
        return f"<{tag}>{inner_html}</{tag}>" if tag else f"{inner_html}<br><br>"

    def _header(self) -> str:
        site_name = self._text(
            self._random.choice(["h1", "div", "div"]), 1, 3, self._chance(0.6)
        )
        tagline = self._text("p", 3, 14) * self._chance(0.4)
        return self._part("header", site_name + tagline + self._maybe(0.4, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        widgets = []
        for _ in self._several(1, 2):
            teasers = "".join(self._text("p", 8, 50) for _ in self._several(1, 2))
            widget = self._heading("sidebar") + (
                self._links(9) if self._chance(0.65) else teasers
            )
            widgets.append(f"<div>{widget}</div>" if self._chance(0.4) else widget)
        return self._part("sidebar", "".join(widgets))

    def _advert(self) -> str:
        ad_text = self._text(
            self._random.choice(["p", "span", ""]), 1, 35, self._chance(0.3)
        )
        return self._part(
            "advert", self._heading("advert") * self._chance(0.3) + ad_text
        )

    def _notice(self) -> str:
        boilerplate = self._random.choice(BOILERPLATE_PHRASES["notice"]) * self._chance(
            0.5
        )
        text = f"{boilerplate} {self._text('', 4, 30)} {self._text('', 1, 2, True) * self._chance(0.5)}"
        return self._part("notice", f"<p>{text}</p>" if self._chance(0.5) else text)

    def _form(self) -> str:
        fields = "".join(
            f"{self._text('label', 1, 4)}<input>" for _ in self._several(1, 2)
        )
        description = self._text("p", 5, 25) * self._chance(0.5)
        return self._part(
            "form", f"<form>{self._heading('form')}{description}{fields}</form>"
        )

    def _share(self) -> str:
        return self._part("share", self._heading("share") + self._links(1))

    def _comments(self) -> str:
        start_tag, end_tag = self._markup("comment")
        author_tag, body_tag = (
            self._random.choice(tags) for tags in (["b", "div", "h4"], ["p", "div", ""])
        )
        has_author = self._chance(0.6)
        has_reply_link = self._chance(0.3)
        comments = (
            f"{start_tag}{self._text(author_tag, 1, 3) * has_author} {self._text(body_tag, 3, 70)}"
            f"{'<p><a href=#>Reply</a></p>' * has_reply_link}{end_tag}"
            for _ in self._several(1, 6)
        )
        return self._part("comments", self._heading("comments") + "".join(comments))

    def _footer(self) -> str:
        return self._part("footer", self._imprint())

    def _imprint(self) -> str:
        boilerplate = self._random.choice(BOILERPLATE_PHRASES["footer"]) * self._chance(
            0.7
        )
        line = self._random.choice(["{} {}", "<p>{} {}</p>"]).format(
            boilerplate, self._text("", 1, 30)
        )
        return self._links(2) * self._chance(0.5) + line

    def _extra(self) -> str:
        builders = [
            self._advert,
            self._advert,
            self._form,
            self._notice,
            self._menu,
            self._sidebar,
        ]
        return self._maybe(0.5, self._random.choice(builders))

    def _links(self, max_words: int) -> str:
        tag = self._random.choice(["li", "li", "div", ""])
        links = " ".join(
            self._text(tag, 1, max_words, True) for _ in self._several(2, 7)
        )
        return f"<ul>{links}</ul>" if tag == "li" else links

    def _heading(self, section: str) -> str:
        text = self._random.choice(
            [*BOILERPLATE_PHRASES[section], self._text("", 1, 3), self._text("", 1, 3)]
        )
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{text}</{tag}>" * self._chance(0.6)

    def _framed(self, inner_html: str) -> str:
        if self._chance(0.15 * self._semantic):
            return f"<main>{inner_html}</main>"
        return self._part("frame", inner_html) if self._chance(0.35) else inner_html

    def _part(self, section: str, inner_html: str) -> str:
        return inner_html.join(self._markup(section))

    def _markup(self, section: str) -> tuple[str, str]:
        """Return a section's start and end tags. Semantic sites add class names to generic tags."""
        tag, class_name = (
            self._random.choice(options.split()) for options in PAGE_SECTIONS[section]
        )
        tag = tag if self._chance(self._semantic) else "div"
        is_generic_tag = tag in ("div", "section") and section not in ("frame", "body")
        if not self._chance(max(self._named, self._semantic * is_generic_tag)):
            class_name = f"c{self._random.randrange(99)}" * self._chance(0.3)
        return f'<{tag} class="{class_name}">', f"</{tag}>"

    def _text(
        self, tag: str, min_words: int, max_words: int, is_link: bool = False
    ) -> str:
        text = html.escape(self._phrase(min_words, max_words))
        text = f'<a href="/">{text}</a>' if is_link else text
        return f"<{tag}>{text}</{tag}>" if tag else text

    def _paragraph(self) -> str:
        return self._phrase(
            *self._random.choice([(1, 4), (5, 20), (5, 60), (20, 90), (40, 200)])
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        n_words = self._random.randint(min_words, max_words)
        words = (
            self._words[(start + offset) % len(self._words)]
            for offset in range(n_words)
        )
        return " ".join(words) + "." * self._chance(0.8 if n_words > 7 else 0.2)

    def _several(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _maybe(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
