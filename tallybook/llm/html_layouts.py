"""Synthetic labelled pages for bootstrapping the extractor without manual annotations.

Pages combine common web layouts in three markup styles: semantic elements, divs with descriptive
class names, and divs with meaningless class names. The text is random filler, since the extractor
only uses structural text features and a few boilerplate phrases.
"""

import random

from tallybook.llm.html_features import NAME_CUES, BOILERPLATE_PHRASES

MARKUP_STYLES = ("semantic", "named", "anonymous")
SEMANTIC_TAGS = {
    "content": "article",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}


class SyntheticPage:
    """A page generated deterministically from a seed, with `html` and ground-truth `main_text`."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = MARKUP_STYLES[seed % len(MARKUP_STYLES)]
        self._main_blocks: list[str] = []
        page_top = self._some(self._notice, self._header, self._menu, self._advert)
        main_column = self._story() + self._some(
            self._sharing, self._advert, self._comments
        )
        main_column = self._maybe_in(
            "main" if self._style == "semantic" else "div", main_column
        )
        columns = self._random.sample([main_column, self._some(self._sidebar)], 2)
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        page_bottom = self._some(self._form, self._footer, self._notice)
        body = page_top + self._maybe_in("div", "".join(columns)) + page_bottom
        self.html = f"<html><body>{self._maybe_in('div', body)}</body></html>"
        self.main_text = "\n\n".join(self._main_blocks)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(0.6))

    def _several(self, builder, max_count: int) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _maybe_in(self, tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>" if self._chance(0.5) else inner_html

    def _words(self, max_words: int) -> str:
        lengths = self._random.choices(
            range(2, 10), k=self._random.randint(1, max_words)
        )
        return " ".join(self._random.randbytes(5).hex()[:length] for length in lengths)

    def _prose(self, max_words: int) -> str:
        return self._words(max_words) + ("." if self._chance(0.85) else "")

    def _stock(self, category: str, probability: float = 0.5) -> str:
        return f"{self._random.choice(BOILERPLATE_PHRASES[category])} " * self._chance(
            probability
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._link(max_words) + self._several(
                lambda: f" | {self._link(max_words)}", 5
            )
        return (
            f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 7)}</ul>"
        )

    def _region(self, category: str, inner_html: str) -> str:
        if self._style == "anonymous":
            return f'<div class="x{self._random.randrange(1000)}">{inner_html}</div>'
        class_attr = f' class="{self._random.choice(NAME_CUES[category].split())}"'
        if self._style == "semantic" and category in SEMANTIC_TAGS:
            tag = SEMANTIC_TAGS[category]
            class_attr = class_attr * self._chance(0.3)
        else:
            tag = self._random.choice(
                ["div", "div", "section", "div" if "<" in inner_html else "p"]
            )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _main(self, tag: str, text: str) -> str:
        text = self._stock(self._random.choice(list(BOILERPLATE_PHRASES)), 0.02) + text
        self._main_blocks.append(text)
        if self._chance(0.2):
            words = text.split(" ")
            n_linked = self._random.randint(1, 4)
            text = f'<a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}'
        return f"<{tag}>{text}</{tag}>"

    def _story(self) -> str:
        heading_tag = self._random.choice(["h1"] * 8 + ["h2", None])
        header = self._main(heading_tag, self._prose(12)) if heading_tag else ""
        if self._style != "anonymous" and self._chance(0.3):
            header += self._region("details", self._words(5))
        if self._chance(0.25):
            header = self._region("header", header)
        paragraph_tag = "div" if self._chance(0.15) else "p"
        body = self._main(paragraph_tag, self._prose(self._random.choice([8, 60, 120])))
        if self._chance(0.9):
            body += self._several(lambda: self._story_part(paragraph_tag), 14)
        if self._chance(0.3):
            body = f"<div>{body}</div>"
        has_footer = self._style != "anonymous" and self._chance(0.4)
        footer = (
            self._some(self._sharing, self._footer, self._form, self._comments)
            * has_footer
        )
        return self._region("content", header + body + footer)

    def _story_part(self, paragraph_tag: str) -> str:
        def make_builder(tag: str, max_words: int):
            return lambda: self._main(tag, self._words(max_words))

        def build_paragraph() -> str:
            return self._main(
                paragraph_tag, self._prose(self._random.choice([6, 40, 120]))
            )

        def build_row() -> str:
            return f"<tr>{self._several(make_builder(self._random.choice(['td', 'th']), 4), 3)}</tr>"

        def build_figure() -> str:
            return f"<figure><img>{self._main('figcaption', self._prose(12))}</figure>"

        list_tag = self._random.choice(["ol", "ul"])
        builders = [
            make_builder(f"h{self._random.choice([2, 2, 3, 3, 4, 5, 6])}", 8),
            make_builder("h2", 8),
            make_builder("pre", 30),
            build_figure,
            lambda: self._main(paragraph_tag, self._words(40).replace(" ", " | ")),
            lambda: f"<blockquote>{build_paragraph()}</blockquote>",
            lambda: self._main("blockquote", self._prose(40)),
            lambda: f"<section>{self._several(build_paragraph, 4)}</section>",
            lambda: f"<{list_tag}>{self._several(make_builder('li', 14), 5)}</{list_tag}>",
            lambda: f"<dl>{make_builder('dt', 3)()}{make_builder('dd', 20)()}</dl>",
            lambda: f"<table>{self._several(build_row, 3)}</table>",
        ]
        if self._style != "anonymous":
            builders += [
                self._advert,
                self._advert,
                self._sidebar,
                self._form,
                self._notice,
            ]
        else:
            builders += [self._evident_advert]
        return (
            build_paragraph() if self._chance(0.65) else self._random.choice(builders)()
        )

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "h1"])
        site_name = self._link() if self._chance(0.6) else self._words(3)
        extras = self._some(lambda: f"<p>{self._prose(8)}</p>", self._menu)
        return self._region("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _sharing(self) -> str:
        return self._region("sharing", self._links(2))

    def _notice(self) -> str:
        text = self._stock("notice") + self._prose(35) + self._some(self._link)
        return self._region("notice", self._maybe_in("p", text))

    def _advert(self) -> str:
        if self._chance(0.5):
            return self._evident_advert()
        return self._region("advert", self._maybe_in("p", self._prose(25)))

    def _evident_advert(self) -> str:
        text = (
            self._link(10)
            if self._chance(0.6)
            else self._stock("advert", 1) + self._prose(25)
        )
        return self._region("advert", self._maybe_in("p", text))

    def _form(self) -> str:
        fields = f"<form><label>{self._words(4)}</label><input></form>"
        call_to_action = self._some(
            lambda: f"<p>{self._stock('form')}{self._prose(20)}</p>"
        )
        return self._region("form", call_to_action + fields)

    def _sidebar(self) -> str:
        def build_widget() -> str:
            inner_html = (
                self._links(9) if self._chance(0.7) else f"<p>{self._prose(50)}</p>"
            )
            return self._maybe_in(
                "div", self._some(lambda: f"<h3>{self._words(3)}</h3>") + inner_html
            )

        return self._region("sidebar", self._several(build_widget, 3))

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._style == "semantic" else "div"]
        )

        def build_comment() -> str:
            author = self._some(lambda: f"<div>{self._words(3)}</div>")
            return f"<{tag}>{author}<p>{self._prose(70)}</p></{tag}>"

        heading_tag = self._random.choice(["h2", "h3"])
        title = self._stock("comments") + self._words(2)
        heading = self._some(lambda: f"<{heading_tag}>{title}</{heading_tag}>")
        return self._region("comments", heading + self._several(build_comment, 6))

    def _footer(self) -> str:
        notice = (
            self._random.choice(["© ", "© ", ""])
            + self._stock("footer")
            + self._prose(16)
        )
        links = self._some(lambda: self._links(2))
        return self._region("footer", links + self._maybe_in("p", notice))
