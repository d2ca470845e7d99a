"""Synthetic web pages in varied layouts, each paired with its expected article text."""

import random

from tests.llm.texts import generate_prose, words

STYLES = ("semantic", "named", "cryptic", "bare")
# The semantic HTML tag and descriptive CSS class for each page section.
BOILERPLATE_ELEMENTS = {
    "menu": ("nav", "main-menu"),
    "notice": ("dialog", "cookie-banner"),
    "advert": ("aside", "ad-slot"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("aside", "comments"),
    "footer": ("footer", "site-footer"),
    "article": ("article", "post"),
}


class PageGenerator:
    def __init__(self, seed: int, style: str):
        self.draw, self.style = random.Random(seed), style

    def page(self) -> tuple[str, str]:
        headline = self.label(3, 8)
        paragraphs = [self.text(4, 120) for _ in range(self.draw.randint(2, 9))]
        heading_tag = self.draw.choice(["h1", "h1", "h2", None])
        title = (
            f"{headline} | {self.label(1, 2)}" if heading_tag else paragraphs[0][:60]
        )
        article = self.part(
            "article",
            (f"<{heading_tag}>{headline}</{heading_tag}>" if heading_tag else "")
            + self.body(paragraphs),
        )
        authors = [self.label(1, 3) for _ in range(self.draw.randint(1, 9))]
        comments = "".join(
            f"<div><div>{author}</div><p>{self.text(15, 200)}</p></div>"
            for author in authors
        )
        teasers = "".join(
            f"<div><h3>{self.link()}</h3><p>{self.text(15, 40)}</p></div>"
            for _ in range(3)
        )
        columns = [
            f"<div>{article}{self.maybe('comments', comments)}</div>",
            self.maybe("sidebar", teasers),
        ]
        self.draw.shuffle(columns)
        return (
            f"<html><head><title>{title}</title></head><body>"
            + self.maybe("notice", f"<p>{self.text(20, 60)}</p><button>OK</button>")
            + self.part(
                "menu",
                "<ul>" + "".join(f"<li>{self.link()}" for _ in range(8)) + "</ul>",
            )
            + f"<div>{''.join(columns)}</div>"
            + self.part(
                "footer",
                f"<p>{self.text(10, 50)}</p><p>{self.link()} {self.link()}</p>",
            ),
            " ".join([headline, *paragraphs] if heading_tag else paragraphs),
        )

    def body(self, paragraphs: list[str]) -> str:
        template = self.draw.choice(
            [
                "<p>{}</p>",
                "<p>{}",
                "<div>{}</div>",
                "{}<br><br>",
                "<div><p>{}</p></div>",
            ]
        )
        blocks = [
            template.format(self.with_link(paragraph)) for paragraph in paragraphs
        ]
        first_half = "".join(blocks[: len(blocks) // 2])
        second_half = "".join(blocks[len(blocks) // 2 :])
        advert = self.maybe(
            "advert", f"<div>{self.link()}</div><div>{self.link()}</div>"
        )
        layout = self.draw.choice(
            ["{}{}{}", "<div>{}{}{}</div>", "<div>{}</div>{}<div>{}</div>"]
        )
        return layout.format(first_half, advert, second_half)

    def part(self, name: str, content: str) -> str:
        tag, class_name = BOILERPLATE_ELEMENTS[name]
        if self.style == "semantic":
            return f"<{tag}>{content}</{tag}>"
        classes = {
            "named": class_name,
            "cryptic": f"x{self.draw.randrange(999)}",
            "bare": "",
        }[self.style]
        return f'<div class="{classes}">{content}</div>'

    def maybe(self, name: str, content: str) -> str:
        return self.part(name, content) if self.draw.random() < 0.7 else ""

    def with_link(self, paragraph: str) -> str:
        first_word, rest = paragraph.split(" ", 1)
        return self.draw.choice(
            [
                paragraph,
                f'<a href="/">{first_word}</a> {rest}',
                f"<em>{first_word}</em> {rest}",
            ]
        )

    def link(self) -> str:
        return f'<a href="/">{self.label(1, 5)}</a>'

    def label(self, min_words: int, max_words: int) -> str:
        return " ".join(
            words(self.draw.randint(min_words, max_words), self.draw.getrandbits(30))
        )

    def text(self, min_words: int, max_words: int) -> str:
        return generate_prose(
            self.draw.randint(min_words, max_words), self.draw.getrandbits(30)
        )
