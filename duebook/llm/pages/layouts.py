"""Training data augmentation: render text from sampled pages in random layouts with known labels.

Only pages with semantic markup can be labelled automatically, and a labeller trained on those alone
would overfit to the ``article`` tag. Synthetic pages also put the same words in elements with class names, in plain
divs and in layout tables, surrounded by every kind of boilerplate, so the model has to learn from context.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from duebook.llm.pages.blocks import HINT_KEYWORDS

# Semantic HTML tags for each page region.
_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "notice": ("div", "dialog", "aside"),
    "advert": ("div", "aside"),
    "form": ("form",),
    "comments": ("section", "div"),
    "meta": ("div", "footer"),
}

# Stock phrases for each kind of boilerplate.
_PHRASES = {
    "footer": ("© All rights reserved.", "Privacy policy · Terms of use · Contact"),
    "sidebar": ("Related articles", "Most popular", "Read more"),
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript to continue.",
    ),
    "advert": ("Advertisement", "Sponsored content"),
    "form": ("Subscribe to our newsletter", "Your email address", "Search"),
    "comments": ("Comments", "Leave a reply", "Reply"),
    "meta": ("Share this", "Tags", "Posted by the editor"),
}


class SyntheticPageGenerator:
    """Generates HTML pages from a sequence of ``words``. Output is deterministic for a given seed."""

    def __init__(self, words: Sequence[str], seed: int = 0) -> None:
        self._words = words
        self._random = Random(seed)
        self._style = ""
        self._main_text: list[str] = []

    def compose(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        self._style = self._random.choice(
            ("semantic", "semantic", "named", "named", "mixed", "nameless", "nameless")
        )
        self._main_text = []
        article = self._article()
        if self._chance(0.06):
            page = self._part("content", article) if self._chance(0.4) else article
        elif self._style == "nameless" and self._chance(0.3):
            page = self._in_table(article)
        else:
            page = self._in_boxes(
                article if self._chance(0.1) else self._part("content", article)
            )
        return page, "\n".join(self._main_text)

    def _in_boxes(self, article: str) -> str:
        before_article = self._some(
            (0.2, self._menu), (0.3, self._advert), (0.1, self._notice)
        )
        after_article = self._some(
            (0.5, self._comments),
            (0.25, self._sidebar),
            (0.2, self._advert),
            (0.2, self._form),
        )
        main_column = self._frame(before_article + article + after_article)
        columns = [
            self._some((0.25, self._sidebar)),
            main_column,
            self._some((0.4, self._sidebar)),
        ]
        if self._style != "semantic" and self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        top = self._some(
            (0.3, self._notice),
            (0.6, self._header),
            (0.7, self._menu),
            (0.2, self._advert),
        )
        bottom = self._some(
            (0.15, self._form), (0.9, self._footer), (0.2, self._notice)
        )
        page = self._frame(top + self._frame("".join(columns)) + bottom)
        return f"<form>{page}</form>" if self._chance(0.03) else page

    def _in_table(self, article: str) -> str:
        def build_cells(*builders: Callable[[], str]) -> str:
            return "".join(
                f"<td>{build().removeprefix('<div>')}</td>"
                for build in builders
                if self._chance(0.6)
            )

        article_row = (
            f"{build_cells(self._menu)}<td>{article}</td>{build_cells(self._sidebar)}"
        )
        rows = (
            build_cells(self._header),
            build_cells(self._advert),
            article_row,
            build_cells(self._comments),
            build_cells(self._footer),
        )
        return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"

    def _article(self) -> str:
        heading_tag = self._random.choice(("h1", "h1", "h1", "h2"))
        title = (
            f"<{heading_tag}>{self._content(2, 12)}</{heading_tag}>"
            if self._chance(0.85)
            else ""
        )
        title += self._some((0.15 * (self._style != "nameless"), self._meta))
        if self._style == "semantic" and self._chance(0.3):
            title = f"<header>{title}</header>"
        paragraph_template = self._random.choice(
            ("<p>{}</p>",) * 5 + ("<div>{}</div>", "{}<br>", "<div><p>{}</p></div>")
        )
        body = ""
        for _ in range(self._random.choice((1, 1, 1, 2, 3))):
            section = "".join(
                self._passage(paragraph_template)
                for _ in range(self._random.choice((1, 1, 2, 3, 4, 6, 9)))
            )
            body += f"<section>{section}</section>" if self._chance(0.2) else section
        if self._chance(0.35):
            body = f"<div{self._name('content')}>{body}</div>"
        if self._style != "nameless":
            body += self._some(
                (0.2, self._meta),
                (0.15, self._comments),
                (0.1, self._sidebar),
                (0.05, self._footer),
            )
        return self._part("content", title + body)

    def _passage(self, paragraph_template: str) -> str:
        draw = self._random.random()
        if draw < 0.72:
            return paragraph_template.format(
                self._content(1, 8) if self._chance(0.2) else self._content(8, 120)
            )
        if draw < 0.78:
            return "<{0}>{1}</{0}>".format(
                self._random.choice(("h2", "h3", "h4")), self._content(1, 8)
            )
        if draw < 0.83:
            items = self._several(2, 5, lambda: f"<li>{self._content(2, 25)}</li>")
            return "<{0}>{1}</{0}>".format(self._random.choice(("ul", "ol")), items)
        if draw < 0.88:
            quote_templates = (
                "<blockquote>{}</blockquote>",
                "<blockquote><p>{}</p></blockquote>",
                "<pre>{}</pre>",
            )
            other_templates = (
                "<figure><figcaption>{}</figcaption></figure>",
                "<dl><dd>{}</dd></dl>",
            )
            return self._random.choice(quote_templates + other_templates).format(
                self._content(4, 50)
            )
        if draw < 0.90:
            rows = self._several(
                2, 3, lambda: f"<tr><td>{self._content(1, 4)}<td>{self._content(1, 12)}"
            )
            return f"<table>{rows}</table>"
        boilerplate_builders = (
            self._advert,
            self._advert,
            self._form,
            self._notice,
            self._sidebar,
        )
        boilerplate = (
            self._advert(linked=True)
            if self._style == "nameless"
            else self._random.choice(boilerplate_builders)()
        )
        return paragraph_template.format(self._content(8, 120)) + boilerplate

    def _content(self, min_words: int, max_words: int) -> str:
        words = self._draw_words(min_words, max_words)
        self._main_text.append(" ".join(words))
        words = [escape(word) for word in words]
        if len(words) > 5 and self._chance(0.3):
            start = self._random.randrange(len(words) - 2)
            words[start : start + 2] = f"<a>{words[start]}", f"{words[start + 1]}</a>"
        emphasis_template = self._random.choice(
            ("{}",) * 12 + ("<b>{}</b>", "<em>{}</em>", "<span>{}</span>")
        )
        return emphasis_template.format(" ".join(words))

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _header(self) -> str:
        brand_template = self._random.choice(
            ("<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a> ", "{} ")
        )
        extras = self._some(
            (0.4, lambda: self._line("header", 3, 14)),
            (0.4, self._menu),
            (0.15, self._form),
        )
        return self._part(
            "header", brand_template.format(self._filler("header", 1, 3)) + extras
        )

    def _footer(self) -> str:
        lines = self._several(1, 2, lambda: self._line("footer", 3, 35))
        return self._part(
            "footer", self._some((1, lambda: lines), (0.4, lambda: self._links(1, 3)))
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            heading = self._some((0.6, lambda: self._heading("sidebar")))
            body = self._some(
                (0.7, lambda: self._links(2, 10)),
                (0.5, lambda: self._line("sidebar", 6, 60)),
            )
            return (
                f"<div>{heading}{body}</div>" if self._chance(0.4) else heading + body
            )

        return self._part("sidebar", self._several(1, 2, build_widget))

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._line("notice", 5, 45)
            + self._some((0.4, lambda: self._link("notice", 1, 3))),
        )

    def _advert(self, linked: bool = False) -> str:
        return self._part(
            "advert",
            (self._link if linked or self._chance(0.3) else self._line)(
                "advert", 1, 35
            ),
        )

    def _form(self) -> str:
        fields = self._several(
            0, 2, lambda: f"<label>{self._filler('form', 1, 6)}</label><input>"
        )
        fields = (
            self._some(
                (0.3, lambda: self._heading("form")),
                (0.6, lambda: self._line("form", 3, 30)),
            )
            + fields
        )
        is_plain = self._style == "nameless" or self._chance(0.5)
        return f"<form>{fields}</form>" if is_plain else self._part("form", fields)

    def _meta(self) -> str:
        return self._part(
            "meta",
            self._links(1, 2) if self._chance(0.5) else self._filler("meta", 2, 8),
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            (
                "div",
                "div",
                "li",
                "article" if self._style == "semantic" else "div",
                "span",
            )
        )
        class_attr = self._name("comments") if self._chance(0.6) else ""
        author_template = self._random.choice(
            ("<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", "<a>{}</a>", "")
        )

        def build_comment() -> str:
            text = self._several(1, 2, lambda: f"<p>{self._filler('', 3, 90)}</p>")
            return f"<{tag}{class_attr}>{author_template.format(self._filler('', 1, 3))}{text}</{tag}>"

        thread = self._several(1, 5, build_comment)
        heading = self._some((0.7, lambda: self._heading("comments")))
        return self._part(
            "comments", heading + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        )

    def _links(self, min_words: int, max_words: int) -> str:
        item_template = self._random.choice(
            ("<li>{}</li>", "<li>{}</li>", "{} | ", "{} ", "<div>{}</div>", "<p>{}</p>")
        )
        links = self._several(
            2, 6, lambda: item_template.format(self._link("", min_words, max_words))
        )
        return f"<ul>{links}</ul>" if item_template.startswith("<li>") else links

    def _link(self, region: str, min_words: int, max_words: int) -> str:
        return f"<a>{self._filler(region, min_words, max_words)}</a>"

    def _heading(self, region: str) -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(("h2", "h3", "h4")), self._filler(region, 1, 4)
        )

    def _line(self, region: str, min_words: int, max_words: int) -> str:
        template = self._random.choice(
            ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} ")
        )
        return template.format(self._filler(region, min_words, max_words))

    def _filler(self, region: str, min_words: int, max_words: int) -> str:
        use_stock_phrase = region in _PHRASES and self._chance(0.2)
        return (
            self._random.choice(_PHRASES[region])
            if use_stock_phrase
            else escape(" ".join(self._draw_words(min_words, max_words)))
        )

    def _part(self, region: str, inner_html: str) -> str:
        """Wrap a page region in an element whose tag and class follow the current markup style."""
        is_semantic = self._style == "semantic" or (
            self._style == "mixed" and self._chance(0.5)
        )
        tag = self._random.choice(_SEMANTIC_TAGS[region]) if is_semantic else "div"
        has_class = (
            self._chance(0.3)
            if tag not in ("div", "section")
            else region != "content" or self._chance(0.8)
        )
        return f"<{tag}{self._name(region) if has_class else ''}>{inner_html}</{tag}>"

    def _frame(self, inner_html: str) -> str:
        """Randomly add a wrapper element whose tag or class may misrepresent its contents."""
        if self._chance(0.5):
            return inner_html
        tag = "main" if self._style == "semantic" and self._chance(0.3) else "div"
        class_attr = (
            self._name("content" if self._chance(0.75) else "sidebar")
            if self._chance(0.35)
            else ""
        )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _name(self, region: str) -> str:
        return (
            ""
            if self._style == "nameless"
            else f' class="{self._random.choice(HINT_KEYWORDS[region].split())}"'
        )

    def _draw_words(self, min_words: int, max_words: int) -> list[str]:
        start = self._random.randrange(len(self._words))
        count = round(min_words * (max_words / min_words) ** self._random.random())
        words = [self._words[(start + i) % len(self._words)] for i in range(count)]
        if max_words > 6 and self._chance(0.6):
            words[-1] += "."
        return words

    def _some(self, *options: tuple[float, Callable[[], str]]) -> str:
        """Run each builder with its given probability and concatenate the results in random order."""
        return "".join(
            build()
            for probability, build in self._random.sample(options, len(options))
            if self._chance(probability)
        )

    def _several(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
