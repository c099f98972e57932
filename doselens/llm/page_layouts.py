"""Generate synthetic labelled pages to train the content model on common web layouts that a crawl may lack.

The model ignores the words themselves, so the text is filler. Pages vary in their structure and in
how much of it they expose through semantic tags and descriptive class names.
"""

import random
from collections.abc import Callable

from doselens.llm.dom import BOILERPLATE_WORDS, COMMENT_WORDS, CONTENT_WORDS


def generate_labelled_layouts(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Return ``count`` synthetic pages as (HTML, main text) pairs."""
    rng = random.Random(seed)
    return [_LayoutGenerator(rng).page() for _ in range(count)]


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self._chance, self._lines = rng, []
        self._semantic, self._named = self._sometimes(0.55), self._sometimes(0.6)

    def page(self) -> tuple[str, str]:
        title = self._words(2, 10)
        site_name = self._words(1, 2)
        body = (
            self._in_a_table(title, site_name)
            if self._sometimes(0.1)
            else self._in_columns(title, site_name)
        )
        if self._sometimes(0.3):
            wrapper = self._chance.choice(["div", "div", "div", "center", "form"])
            body = f"<{wrapper}>{body}</{wrapper}>"
        page_title = self._chance.choice(
            [
                title,
                f"{title} | {site_name}",
                f"{title} | {site_name}",
                self._words(2, 6),
            ]
        )
        return (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>",
            "\n".join(self._lines),
        )

    def _in_columns(self, title: str, site_name: str) -> str:
        article = self._article(title)
        if not (self._semantic or self._named) or self._sometimes(0.88):
            article = self._box(
                self._chance.choice(["article"] * 4 + ["main", "div"]),
                CONTENT_WORDS,
                article,
            )
        main_column = self._some(0.2, self._link_row, self._notice) + article
        main_column += self._some(
            0.35, self._link_row, self._notice, self._sidebar, self._comments
        )
        columns = [
            (
                self._box("main", CONTENT_WORDS, main_column)
                if self._sometimes(0.5)
                else main_column
            )
        ]
        columns += [
            self._sidebar() for _ in range(self._chance.choice([0, 0, 1, 1, 2]))
        ]
        self._chance.shuffle(columns)
        columns_html = "".join(columns)
        if self._sometimes(0.45):
            columns_html = self._box(
                "div", ["with-sidebar", "content-side", *["row"] * 8], columns_html
            )
        header_html = (
            self._some(0.3, self._notice)
            + self._header(site_name)
            + self._some(0.3, self._menu, self._notice)
        )
        return (
            header_html
            + columns_html
            + self._some(0.9, self._footer)
            + self._some(0.2, self._notice)
        )

    def _in_a_table(self, title: str, site_name: str) -> str:
        side_cells = [
            self._chance.choice([self._menu, self._remark, self._sidebar])()
            for _ in range(2)
        ]
        rows = [
            [self._header(site_name)],
            [side_cells[0], self._article(title), side_cells[1]],
            [self._remark()],
        ]
        return self._tagged(
            "table",
            "".join(f"<tr><td>{'</td><td>'.join(cells)}</td></tr>" for cells in rows),
        )

    def _article(self, title: str) -> str:
        headline = ""
        if self._sometimes(0.75):
            self._lines.append(title)
            headline = self._tagged(
                self._chance.choice(["h1", "h1", "h1", "h2"]), title
            )
            if self._sometimes(0.2):
                headline = self._box("header", ["entry-header", "headline"], headline)
        tag = self._chance.choice(["p"] * 5 + ["div", ""])
        nesting_depth = self._chance.choice([0] * 10 + [1, 2])
        sections = [
            self._section(tag, nesting_depth)
            for _ in range(self._chance.choice([1, 1, 1, 2, 2, 3]))
        ]
        if self._sometimes(0.3):
            headline, sections[0] = "", headline + sections[0]
        if sections[1:] or self._sometimes(0.3):
            class_name = self._chance.choice([*CONTENT_WORDS, *["part"] * 8])
            sections = [
                self._box("section", [class_name], section) for section in sections
            ]
        body = (self._interruption(0.4) or self._some(0.3, self._link_row)).join(
            sections
        )
        trailing_html = self._some(0.15, self._link_row, self._menu, self._form)
        if self._named:
            trailing_html += self._some(0.15, self._notice, self._comments)
        if self._semantic:
            trailing_html += self._some(0.1, self._footer)
        return headline + body + trailing_html

    def _section(self, tag: str, nesting_depth: int) -> str:
        """Generate ``tag`` paragraphs, each nested in ``nesting_depth`` divs, mixed with other content and boilerplate."""

        def build_paragraph() -> str:
            return (
                "<div>" * nesting_depth
                + self._paragraph(tag)
                + "</div>" * nesting_depth
            )

        parts = [build_paragraph()]
        for _ in range(self._chance.choice([0, 1, 2, 3, 5, 10])):
            parts += [
                self._interruption(0.1),
                self._insert() if self._sometimes(0.25) else build_paragraph(),
            ]
        return "".join(parts)

    def _interruption(self, probability: float) -> str:
        """Randomly generate in-article boilerplate, but only on pages whose tags or class names can identify it."""
        should_include = (self._semantic or self._named) and self._sometimes(
            probability
        )
        return (
            self._box("aside", BOILERPLATE_WORDS, self._remark())
            if should_include
            else ""
        )

    def _paragraph(self, tag: str, max_words: int = 90) -> str:
        words = self._words(
            1, self._chance.choice([4, 25, max_words, max_words])
        ).split()
        self._lines.append(" ".join(words))
        if len(words) > 2 and self._sometimes(0.25):
            words[1] = f"<a href='/'>{words[1]}</a>"
        return self._tagged(tag, " ".join(words)) if tag else " ".join(words) + "<br>"

    def _insert(self) -> str:
        """Generate a non-paragraph article element, such as a heading, list or table."""
        tag = self._chance.choice(
            [
                "h2",
                "h2",
                "h3",
                "h4",
                "pre",
                "blockquote",
                "ul",
                "ol",
                "dl",
                "table",
                "figure",
            ]
        )
        child_tag = {
            "blockquote": "p",
            "ul": "li",
            "ol": "li",
            "dl": "dd",
            "table": "td",
            "figure": "figcaption",
        }.get(tag)
        if not child_tag or (tag == "blockquote" and self._sometimes(0.5)):
            return self._paragraph(tag, 12)
        items = "".join(
            self._paragraph(child_tag, 20) for _ in range(self._chance.randint(1, 4))
        )
        return self._tagged(tag, self._tagged("tr", items) if tag == "table" else items)

    def _header(self, site_name: str) -> str:
        site_title = self._tagged(
            self._chance.choice(["h1", "div", "p"]),
            self._chance.choice([site_name, self._link(site_name)]),
        )
        inner_html = (
            site_title
            + self._some(0.6, self._menu)
            + self._some(0.25, self._remark, self._form)
        )
        return (
            self._box("header", BOILERPLATE_WORDS, inner_html)
            if self._sometimes(0.8)
            else self._menu()
        )

    def _footer(self) -> str:
        return self._box(
            "footer",
            BOILERPLATE_WORDS,
            self._remark() + self._some(0.4, self._link_row, self._remark),
        )

    def _sidebar(self) -> str:
        heading = self._tagged(
            self._chance.choice(["h2", "h3", "h4"]), self._words(1, 3)
        )
        builders = self._chance.choices(
            [self._menu, self._remark, self._teaser, self._form],
            k=self._chance.randint(1, 3),
        )
        return self._box(
            "aside",
            BOILERPLATE_WORDS,
            heading * self._sometimes(0.6) + self._some(1, *builders),
        )

    def _teaser(self) -> str:
        heading = self._tagged(
            self._chance.choice(["h2", "h3"]), self._link(self._words(3, 8))
        )
        return self._tagged(
            self._chance.choice(["article", "div"]), heading + self._remark()
        )

    def _comments(self) -> str:
        posts = [self._tagged("h3", self._words(1, 2)) * self._sometimes(0.6)]
        for _ in range(self._chance.randint(1, 5)):
            author = self._tagged(
                self._chance.choice(["b", "a", "div"]), self._words(1, 2)
            ) * self._sometimes(0.8)
            comment_body = self._tagged("p", self._words(3, 90))
            posts.append(
                self._box(
                    self._chance.choice(["article", "div"]),
                    [*COMMENT_WORDS, "item"],
                    author + comment_body,
                )
            )
        return self._box(
            "section", COMMENT_WORDS, "".join(posts) + self._some(0.3, self._form)
        )

    def _menu(self) -> str:
        items = "".join(
            f"<li>{self._link(self._words(1, 4))}</li>"
            for _ in range(self._chance.randint(2, 5))
        )
        return self._box("nav", BOILERPLATE_WORDS, f"<ul>{items}</ul>")

    def _link_row(self) -> str:
        links = " | ".join(
            self._link(self._words(1, 2)) for _ in range(self._chance.randint(2, 5))
        )
        return self._box(
            self._chance.choice(["nav", "div", "p"]), BOILERPLATE_WORDS, links
        )

    def _notice(self) -> str:
        return self._box("div", BOILERPLATE_WORDS, self._remark())

    def _form(self) -> str:
        return (
            f"<form>{self._remark()}<input><button>{self._words(1, 1)}</button></form>"
        )

    def _remark(self) -> str:
        text = self._words(2, self._chance.choice([10, 50]))
        text += f" {self._link(self._words(1, 2))}" * self._sometimes(0.3)
        return self._tagged(self._chance.choice(["p", "span"]), text)

    def _box(self, tag: str, class_names: list[str], inner_html: str) -> str:
        """Wrap the HTML in a container, using a semantic tag or descriptive class name only if this page uses them."""
        tag = tag if self._semantic else "div"
        class_name = (
            self._chance.choice(class_names)
            if self._named and (tag in ("div", "section") or self._sometimes(0.5))
            else ""
        )
        if class_name in BOILERPLATE_WORDS and self._sometimes(0.15):
            class_name = f"{self._chance.choice(CONTENT_WORDS)}-{class_name}"
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self._sometimes(probability)
        )

    def _sometimes(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self._chance.getrandbits(16):x}"
            for _ in range(self._chance.randint(min_words, max_words))
        )

    def _link(self, text: str) -> str:
        return f"<a href='/'>{text}</a>"

    def _tagged(self, tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"
