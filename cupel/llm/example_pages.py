"""Synthetic web pages labeled with their main text, used to train the default content model.

Pages use one of three common markup styles: semantic elements, descriptive class names or meaningless
class names. Words are random letters, since the model only sees structure and text length.
"""

import string
from random import Random

# Maps each page component to its semantic tag and the class names that sites commonly give it.
PAGE_COMPONENTS = {
    "advert": ("div", "ad ads ad-slot advert sponsored promo banner"),
    "article": ("article", "post entry story article content main-text"),
    "body": ("div", "entry-content post-body text articleBody"),
    "comment": ("article", "comment reply comment-body"),
    "comments": ("section", "comments discussion responses"),
    "footer": ("footer", "footer site-footer bottom copyright"),
    "form": ("form", "newsletter signup search subscribe"),
    "head": ("header", "entry-header post-head title"),
    "main": ("main", "main content page container has-sidebar"),
    "masthead": ("header", "header masthead topbar site-header"),
    "menu": ("nav", "nav menu navbar breadcrumbs"),
    "notice": ("div", "cookie-notice consent alert notice popup"),
    "related": ("aside", "related share tags social pager"),
    "sidebar": ("aside", "sidebar widget rail side"),
}


def generate_example_pages(count: int = 1_600, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of page HTML and main text."""
    rng = Random(seed)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(5_000)
    ]
    return [_PageGenerator(rng, vocabulary).written() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random, vocabulary: list[str]):
        self._random = rng
        self._words = vocabulary
        self._lines = []
        self._habit = rng.choice(
            ["semantic", "semantic", "named", "named", "meaningless"]
        )
        self._longest = rng.choice([8, 30, 80, 150])

    def written(self) -> tuple[str, str]:
        top = self._some(0.6, self._notice, self._masthead, self._menu, self._advert)
        main_column = (
            self._some(0.15, self._menu, self._advert, self._notice) + self._article()
        )
        main_column += self._some(
            0.35, self._related, self._advert, self._comments, self._form
        )
        columns = [
            self._part("main", main_column) if self._chance(0.5) else main_column,
            self._some(0.6, self._sidebar),
        ]
        self._random.shuffle(columns)
        bottom = self._some(
            0.15, self._comments, self._form, self._advert
        ) + self._some(0.9, self._footer)
        if self._habit != "semantic" and self._chance(0.25):
            rows = (
                "".join(f"<td>{cell}" for cell in row if cell)
                for row in ([top], columns, [bottom])
            )
            body = "<table>" + "".join(f"<tr>{row}" for row in rows if row) + "</table>"
        else:
            body = (
                top
                + self._wrapped("".join(columns))
                + bottom
                + self._some(0.15, self._notice)
            )
        if self._chance(0.06):
            self._lines.clear()
            body = (
                self._some(0.6, self._title) + self._body()
                if self._chance(0.6)
                else self._article()
            )
        body = (
            f"<form><input>{body}</form>" if self._chance(0.03) else self._wrapped(body)
        )
        return f"<html><body>{body}</body></html>", "\n".join(self._lines)

    def _article(self) -> str:
        head = self._some(0.85, self._title)
        head = self._part("head", head) if self._chance(0.2) else head
        body = self._part("body", self._body()) if self._chance(0.3) else self._body()
        sections = self._times(1, 3, self._section) if self._chance(0.15) else ""
        tail = self._some(0.12, self._related, self._comments, self._footer)
        return self._part(
            "article", head + self._some(0.1, self._related) + body + sections + tail
        )

    def _title(self) -> str:
        return self._block("h1" if self._chance(0.8) else "h2", 12)

    def _heading(self) -> str:
        return self._block(self._random.choice(["h2", "h3"]), 8)

    def _section(self) -> str:
        tag = "section" if self._habit == "semantic" else "div"
        return f"<{tag}>{self._some(0.7, self._heading)}{self._body()}</{tag}>"

    def _body(self) -> str:
        tag = self._random.choice(["p"] * 8 + ["div", "br"])
        content_renderers = [
            self._heading,
            lambda: self._block("pre"),
            lambda: self._block("blockquote"),
            lambda: f"<blockquote>{self._block('p')}</blockquote>",
            lambda: f"<figure><img>{self._block('figcaption', 15)}</figure>",
            lambda: f"<ul>{self._times(1, 5, lambda: self._block('li', 25))}</ul>",
            lambda: f"<table>{self._times(1, 3, self._table_row)}</table>",
        ]
        boilerplate_renderers = [
            self._advert,
            self._advert,
            self._related,
            self._form,
            self._sidebar,
            self._notice,
        ]
        content_rate = self._random.choice([0, 0.1, 0.4])
        boilerplate_rate = self._random.choice([0, 0.1, 0.3])

        def render_paragraph() -> str:
            html = self._block(tag) + self._some(
                content_rate, self._random.choice(content_renderers)
            )
            return html + self._some(
                boilerplate_rate, self._random.choice(boilerplate_renderers)
            )

        return self._times(1, self._random.choice([1, 4, 14]), render_paragraph)

    def _table_row(self) -> str:
        return "<tr>" + self._times(1, 3, lambda: self._block("td", 9))

    def _block(self, tag: str, max_words: int | None = None) -> str:
        """Render an article element and record its text as a line of the main text."""
        text = self._text(1, max_words or self._longest)
        link_text = self._text(1, 4) if max_words is None and self._chance(0.2) else ""
        self._lines.append(f"{text} {link_text}".strip())
        inner = f'{text} <a href="/">{link_text}</a>' if link_text else text
        return f"{inner}<br>" if tag == "br" else f"<{tag}>{inner}</{tag}>"

    def _masthead(self) -> str:
        tag = self._random.choice(["h1", "div"])
        site_name = (
            f"<{tag}>{self._link() if self._chance(0.5) else self._text(1, 3)}</{tag}>"
        )
        return self._part(
            "masthead",
            site_name
            + self._some(0.4, lambda: self._prose(12), self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _related(self) -> str:
        return self._part("related", self._some(0.5, self._caption) + self._links(10))

    def _sidebar(self) -> str:
        return self._part(
            "sidebar",
            self._some(0.6, self._caption, lambda: self._prose(70))
            + self._hint(self._links),
        )

    def _advert(self) -> str:
        return self._remark("advert", 30, self._hint(self._link))

    def _notice(self) -> str:
        return self._remark("notice", 50, self._hint(lambda: "<button>ok</button>"))

    def _remark(self, component: str, max_words: int, hint: str) -> str:
        """Render a short component, sometimes as a plain paragraph with a descriptive class name."""
        if self._habit == "meaningless" or self._chance(0.75):
            return self._part(component, self._prose(max_words) + hint)
        return f'<p class="{self._random.choice(PAGE_COMPONENTS[component][1].split())}">{self._text(3, max_words)} {hint}</p>'

    def _footer(self) -> str:
        inner = self._prose(40) + self._some(0.5, self._links)
        return (
            f"<hr>{inner}<br>"
            if self._habit == "meaningless" and self._chance(0.3)
            else self._part("footer", inner)
        )

    def _form(self) -> str:
        fields = (
            self._some(0.5, self._caption, lambda: self._prose(25))
            + f"<label>{self._text(1, 3)}</label><input>"
        )
        return (
            self._part("form", fields)
            if self._chance(0.5)
            else f"<form>{fields}</form>"
        )

    def _comments(self) -> str:
        is_list = self._chance(0.3)
        max_words = self._random.choice([20, 60, 150])

        def render_comment() -> str:
            author = self._hint(
                lambda: f"<div>{self._link() if self._chance(0.5) else self._text(1, 4)}</div>"
            )
            inner = (
                author
                + self._times(1, 2, lambda: self._prose(max_words))
                + self._some(0.3, self._link)
            )
            return f"<li>{inner}</li>" if is_list else self._part("comment", inner)

        comments = self._times(1, 5, render_comment)
        thread_html = f"<ol>{comments}</ol>" if is_list else comments
        return self._part(
            "comments",
            self._some(0.7, self._caption) + thread_html + self._some(0.3, self._form),
        )

    def _part(self, component: str, inner: str) -> str:
        semantic_tag, class_names = PAGE_COMPONENTS[component]
        tag = semantic_tag if self._habit == "semantic" and self._chance(0.9) else "div"
        is_descriptive = self._habit != "meaningless" and self._chance(
            {"div": 0.97, "section": 0.7}.get(tag, 0.3)
        )
        class_name = (
            self._random.choice(class_names.split())
            if is_descriptive
            else f"c{self._random.randrange(99)}"
        )
        return f'<{tag} class="{class_name}">{self._wrapped(inner, 0.15)}</{tag}>'

    def _hint(self, render) -> str:
        """Randomly render a cue that identifies a component, more often when tags and class names do not."""
        return self._some(0.9 if self._habit == "meaningless" else 0.4, render)

    def _links(self, max_words: int = 5) -> str:
        if self._chance(0.3):
            return self._times(2, 6, lambda: self._link(max_words) + " | ")
        return (
            f"<ul>{self._times(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _caption(self) -> str:
        return f"<h3>{self._text(1, 3)}</h3>"

    def _prose(self, max_words: int) -> str:
        return (
            f"<p>{self._text(3, max_words)}</p>"
            if self._chance(0.65)
            else self._text(3, max_words) + " "
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _wrapped(self, inner: str, probability: float = 0.35) -> str:
        return f"<div>{inner}</div>" if self._chance(probability) else inner

    def _some(self, probability: float, *renderers) -> str:
        return "".join(render() for render in renderers if self._chance(probability))

    def _times(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
