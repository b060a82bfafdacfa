"""Weak labels and synthetic pages for training the extraction model without hand-labelled data.

Some pages identify their article in the markup. These have the cleanest HTML, so a model trained only on them would
overfit to tags. Their words are therefore also used to generate pages with random layouts and known main text.
"""

import random
from collections.abc import Callable
from html import escape

from tallyhouse.llm.html_blocks import Page
from tallyhouse.llm.html_features import CUE_WORDS, cues

# Semantic HTML tags by page region.
PART_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
NEUTRAL_NAMES = "box col container grid inner item row section text wrap".split()


def declared_main_text(html: str) -> str | None:
    """Return the text of the page's ``article``, excluding link-only blocks and regions marked as boilerplate.

    Returns None if the page doesn't have exactly one ``article`` or no text remains.
    """
    page, states = Page(html), ["outside"]
    if sum(element.tag == "article" for element in page.elements) != 1:
        return None
    for element in page.elements[1:]:
        state = states[element.parent.number]
        non_content_cues = cues(element.tag, element.names) - {"content"}
        if non_content_cues - {"header"} and element.tag not in ("html", "body"):
            state = "boilerplate"
        states.append(
            "inside" if state == "outside" and element.tag == "article" else state
        )
    article_blocks = (
        block for block in page.blocks if states[block.element.number] == "inside"
    )
    return (
        "\n".join(block.text for block in article_blocks if block.link_share < 1)
        or None
    )


def relaid(html: str, seed: int) -> tuple[str, str]:
    """Generate a page with a random layout from the words in ``html``, and return its HTML and main text."""
    layout = _Layout(
        [word for block in Page(html).blocks for word in block.text.split()]
        or ["text"],
        seed,
    )
    return layout.page(), "\n".join(layout.main_lines)


class _Layout:
    """Random page generator. Depending on ``style``, regions get semantic tags, descriptive class names or neither."""

    def __init__(self, words: list[str], seed: int):
        self.words = words
        self.random = random.Random(seed)
        self.main_lines = []
        self.style = self.random.choice(
            ["tags", "tags", "names", "names", "plain", "plain"]
        )
        self.title = self.phrase(3, 12)

    def page(self) -> str:
        if self.random.random() < 0.06:
            return self.several(
                lambda: self.main_line(
                    self.random.choice(["p", "div", ""]), self.prose(1, 40)
                ),
                1,
                2,
            )
        if self.random.random() < 0.06:
            article = self.main_line("h1", self.title) + self.section("p", 7)
            return f"{self.links(3)}{article}<p><small>© {escape(self.phrase(2, 12))}</small></p>"
        column = (
            self.maybe(self.menu, 0.2)
            + self.article()
            + self.maybe(self.comments)
            + self.maybe(self.sidebar, 0.2)
        )
        column = self.random.choice(
            [column, self.box(column), f"<main>{column}</main>"]
        )
        columns = [self.maybe(self.sidebar, 0.3), column, self.maybe(self.sidebar)]
        top = [
            self.maybe(self.notice, 0.4),
            self.maybe(self.header, 0.7),
            self.menu(),
            self.maybe(self.advert),
        ]
        bottom = [
            self.maybe(render, 0.25) for render in (self.advert, self.form, self.notice)
        ]
        middle = self.random.choice([str, str, self.box])("".join(columns))
        body = "".join(
            [*top, middle, *bottom, self.footer(), self.maybe(self.notice, 0.2)]
        )
        if self.random.random() < 0.2:
            rows = [[self.links(3)], columns, [escape(self.small_print())]]
            body = (
                "<table>"
                + "".join(f"<tr><td>{'<td>'.join(cells)}</tr>" for cells in rows)
                + "</table>"
            )
        body = self.random.choice([body, body, self.box(body), f"<form>{body}</form>"])
        return (
            self.maybe(
                lambda: f"<title>{escape(self.title)} | {escape(self.phrase(1, 2))}</title>",
                0.8,
            )
            + body
        )

    def article(self) -> str:
        title = self.maybe(
            lambda: self.main_line(
                self.random.choice(["h1"] * 6 + ["h2", "div"]), self.title
            ),
            0.9,
        )
        if title and self.style != "plain" and self.random.random() < 0.4:
            title += self.maybe(lambda: self.main_line("p", self.prose(8, 40)))
            title += self.maybe(lambda: self.part("meta", self.text(self.phrase(2, 6))))
            title = self.part("header", title) if self.random.random() < 0.7 else title
        tag = self.random.choice(["p", "p", "p", "p", "div", ""])
        n_sections, max_paragraphs = self.random.choice(
            [(1, 7), (1, 7), (2, 7), (3, 5), (6, 1)]
        )
        wrappers = [
            '<div class="part">{}</div>',
            "<section>{}</section>",
            "<table><tr><td>{}</table>",
        ]
        wrap = self.random.choice(
            [str, str, self.box, self.box, *(wrapper.format for wrapper in wrappers)]
        )
        body = "".join(
            wrap(self.section(tag, max_paragraphs)) for _ in range(n_sections)
        )
        body = (
            self.part("content", body, named=True)
            if self.random.random() < 0.3
            else body
        )
        if self.style != "plain":
            body += "".join(
                self.maybe(render, 0.12)
                for render in (self.sharing, self.footer, self.comments)
            )
        return (
            title + self.part("content", body)
            if self.random.random() < 0.1
            else self.part("content", title + body)
        )

    def section(self, tag: str, max_paragraphs: int) -> str:
        parts = []
        for _ in range(self.random.randint(1, max_paragraphs)):
            parts.append(
                self.maybe(
                    lambda: self.main_line(
                        self.random.choice(["h2", "h3"]), self.phrase(1, 7)
                    ),
                    0.15,
                )
            )
            parts.append(self.main_line(tag, self.prose(1, 150)))
            parts.append(self.maybe(self.inset, 0.15) + self.maybe(self.menu, 0.04))
            if self.style != "plain":
                render_aside = self.random.choice(
                    [self.advert, self.advert, self.sidebar, self.form, self.notice]
                )
                parts.append(self.maybe(render_aside, 0.1))
        return "".join(parts)

    def inset(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return self.several(
                lambda: self.main_line(tag, self.phrase(1, max_words)), 2, 4
            )

        def render_table() -> str:
            return (
                "<table>"
                + self.several(lambda: f"<tr>{render_items('td', 3)}</tr>", 1, 3)
                + "</table>"
            )

        renderers = [
            lambda: f"<ul>{render_items('li', 20)}</ul>",
            lambda: f"<ol>{render_items('li', 8)}</ol>",
            lambda: f"<blockquote>{self.main_line('p', self.prose(5, 50))}</blockquote>",
            lambda: f"<figure><img>{self.main_line('figcaption', self.phrase(2, 12))}</figure>",
            lambda: self.main_line(
                self.random.choice(["pre", "blockquote"]), self.phrase(3, 40)
            ),
            render_table,
        ]
        return self.random.choice(renderers)()

    def main_line(self, tag: str, text: str) -> str:
        self.main_lines.append(text)
        words = escape(text).split()
        if self.random.random() < (0.25 if len(words) > 6 else 0.05):
            start = self.random.randrange(len(words))
            words[start : start + 4] = [self.link(" ".join(words[start : start + 4]))]
        return f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"{' '.join(words)}<br>"

    def header(self) -> str:
        site_name = self.text(self.phrase(1, 3), ["div", "div", "p", "h1"])
        return self.part(
            "header",
            site_name
            + self.maybe(lambda: self.text(self.prose(3, 15)))
            + self.maybe(self.menu),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(3))

    def sharing(self) -> str:
        return self.part("meta", self.links(2))

    def sidebar(self) -> str:
        def render_widget() -> str:
            heading = self.maybe(
                lambda: self.text(self.phrase(1, 4), ["h2", "h3", "h4"]), 0.7
            )
            return heading + self.random.choice([self.links(9), self.paragraphs(2, 50)])

        return self.part("sidebar", self.several(render_widget, 1, 2))

    def advert(self) -> str:
        text = escape(
            self.random.choice([self.prose(2, 30), self.prose(2, 30), "Advertisement"])
        )
        return self.part(
            "advert", self.random.choice([text, f"<p>{text}</p>", self.link(text)])
        )

    def notice(self) -> str:
        text = self.random.choice(["", "We use cookies. "]) + self.prose(5, 50)
        return self.part(
            "notice", self.text(text) + self.maybe(lambda: "<button>OK</button>")
        )

    def form(self) -> str:
        fields = f"<label>{escape(self.phrase(1, 5))}</label><input><button>{escape(self.phrase(1, 2))}</button>"
        return self.part(
            "form", self.maybe(lambda: self.text(self.prose(4, 25))) + fields
        )

    def comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article"])
        name = self.name("comments")

        def render_comment() -> str:
            return f'<{tag} class="{name}">{self.text(self.phrase(1, 4)) * has_author}{self.paragraphs(2, 70)}</{tag}>'

        has_author = self.random.random() < 0.7
        thread = (
            self.several(render_comment, 1, 5)
            if self.random.random() < 0.8
            else self.paragraphs(8, 70)
        )
        heading = self.text(
            self.random.choice(["Comments", self.phrase(1, 3)]), ["h2", "h3"]
        )
        return self.part("comments", self.maybe(lambda: heading, 0.7) + thread)

    def footer(self) -> str:
        return self.part(
            "footer", self.maybe(lambda: self.links(3)) + self.text(self.small_print())
        )

    def small_print(self) -> str:
        return self.random.choice(["", "© "]) + self.prose(3, 40)

    def part(self, cue: str, content: str, named: bool = False) -> str:
        if self.style == "tags" and cue in PART_TAGS and not named:
            return f"<{PART_TAGS[cue]}>{content}</{PART_TAGS[cue]}>"
        if self.style == "plain" and self.random.random() < 0.3:
            return f"<table><tr><td>{content}</td></tr></table>"
        return f'<div class="{self.name(cue)}">{content}</div>'

    def name(self, cue: str) -> str:
        return (
            f"c{self.random.randrange(99)}"
            if self.style == "plain"
            else self.random.choice(CUE_WORDS[cue].split())
        )

    def box(self, content: str) -> str:
        return f'<div class="{self.random.choice(NEUTRAL_NAMES)}">{content}</div>'

    def links(self, max_words: int) -> str:
        links = [
            self.link(escape(self.phrase(1, max_words)))
            for _ in range(self.random.randint(2, 6))
        ]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        inline_html = self.random.choice([" | ", " ", "<br>"]).join(links)
        return self.random.choice(
            [list_html, list_html, f"<p>{inline_html}</p>", f"{inline_html}<br>"]
        )

    def paragraphs(self, max_paragraphs: int, max_words: int) -> str:
        return self.several(
            lambda: self.text(self.prose(4, max_words)), 1, max_paragraphs
        )

    def text(self, text: str, tags: list[str] | None = None) -> str:
        tag = self.random.choice(tags or ["p", "p", "div", ""])
        return f"<{tag}>{escape(text)}</{tag}>" if tag else f"{escape(text)}<br>"

    def prose(self, min_words: int, max_words: int) -> str:
        max_words = max(min_words, max_words // self.random.choice([1, 1, 3, 15]))
        return self.phrase(min_words, max_words) + self.random.choice(
            [".", ".", ".", ""]
        )

    def phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )

    def several(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def maybe(self, render: Callable[[], str], probability: float = 0.5) -> str:
        return render() if self.random.random() < probability else ""

    @staticmethod
    def link(content: str) -> str:
        return f'<a href="/">{content}</a>'
