"""Generate labelled synthetic pages in common web layouts, used to train every extractor.

Crawled pages can be labelled only where they use semantic tags. Synthetic pages cover the other
cases: layouts with only class names, layouts with no hints, and adverts or comments within an
article. The text is placeholder text, since the model uses only structural features.
"""

from __future__ import annotations

from random import Random

# Page part -> (semantic tag, class names that a non-semantic layout might use).
_PARTS = {
    "header": ("header", "site-header masthead"),
    "menu": ("nav", "main-menu navbar breadcrumbs"),
    "notice": ("", "cookie-notice consent-banner modal"),
    "advert": ("", "ad sponsored promo-box sponsored-content"),
    "sidebar": ("aside", "sidebar related-posts widget"),
    "form": ("form", "newsletter search"),
    "sharing": ("", "share post-tags"),
    "comments": ("", "comments discussion post-comments"),
    "footer": ("footer", "site-footer legal"),
    "article": ("article", "content post entry-content story main"),
}

# Optional heading text by page part.
_CAPTIONS = {"comments": "Comments", "sidebar": "Related posts"}

# Non-paragraph article content, as (container tag, item tag, maximum words per item).
_CONTENT_ELEMENTS = [
    ("ul", "li", 14),
    ("table", "td", 4),
    ("blockquote", "p", 40),
    ("div", "pre", 20),
]


class _Layout(Random):
    """Seeded random generator for the layout and content of one page."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.style = self.choice(["semantic", "semantic", "named", "named", "bare"])
        self.in_tables = self.style != "semantic" and self.chance(0.25)
        self.main_blocks: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        return f"w{self.getrandbits(16):x}" + " words" * (
            self.randint(min_words, max_words) - 1
        )

    def prose(self, max_words: int) -> str:
        return (
            self.words(1, 10) if self.chance(0.2) else self.words(8, max_words)
        ) + "." * self.chance(0.9)

    def links(self, max_words: int) -> str:
        links = [
            f"<a>{self.words(1, max_words)}</a>" for _ in range(self.randint(2, 5))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.6)
            else " | ".join(links)
        )

    def teaser(self) -> str:
        tag = "article" if self.style == "semantic" else "div"
        return (
            f"<{tag}><h3><a>{self.words(2, 9)}</a></h3><p>{self.prose(20)}</p></{tag}>"
        )

    def wrap(self, part: str, content: str) -> str:
        tag, class_names = _PARTS[part]
        if tag and (self.style == "semantic" and self.chance(0.85) or tag == "form"):
            return f"<{tag}>{content}</{tag}>"
        class_name = "" if self.style == "bare" else self.choice(class_names.split())
        return (
            f"<table><td class='{class_name}'>{content}</table>"
            if self.in_tables
            else f"<div class='{class_name}'>{content}</div>"
        )

    def comment(self) -> str:
        tag = self.choice(
            ["div", "li", "article" if self.style == "semantic" else "div"]
        )
        author = f"<p>{self.words(1, 5)}</p>" * self.chance(0.6)
        reply = "<a>Reply</a>" * self.chance(0.4)
        return f"<{tag}>{author}<p>{self.prose(90)}</p>{reply}</{tag}>"

    def furniture(self, part: str) -> str:
        caption = (
            _CAPTIONS[part]
            if part in _CAPTIONS and self.chance(0.4)
            else self.words(1, 3)
        )
        heading = self.choice(["<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]).format(
            caption
        ) * self.chance(0.6)
        site_name = f"<{(tag := self.choice(['h1', 'div', 'a', 'a']))}>{self.words(1, 5)}</{tag}>"
        description = f"<p>{self.prose(50)}</p>" * self.chance(0.5)
        open_tag = self.choice(["", "<p>"])
        builders = {
            "header": lambda: site_name + self.links(2) * self.chance(0.3),
            "menu": lambda: self.links(2),
            "notice": lambda: open_tag
            + "We use cookies. " * self.chance(0.5)
            + self.prose(40),
            "advert": lambda: self.choice(["", "<p>", "<a>"]) + self.prose(30),
            "sidebar": lambda: heading + description + self.links(9) * self.chance(0.7),
            "form": lambda: heading + description + self.words(1, 4),
            "sharing": lambda: self.links(2),
            "comments": lambda: heading
            + "".join(self.comment() for _ in range(self.randint(1, 4))),
            "footer": lambda: self.links(2) * self.chance(0.5)
            + open_tag
            + "© " * self.chance(0.7)
            + self.prose(50),
        }
        return self.wrap(part, builders[part]())

    def some(self, parts: str, probability: float) -> str:
        return "".join(
            self.furniture(part) for part in parts.split() if self.chance(probability)
        )

    def main_block(self, tag: str, text: str) -> str:
        link = self.words(1, 4) if self.chance(0.15) else ""
        text = "Copyright " * self.chance(0.03) + text
        self.main_blocks.append(f"{link} {text}".strip())
        return f"<{tag}><a>{link}</a> {text}</{tag}>"

    def loose_insert(self) -> str:
        """Generate boilerplate to insert between paragraphs, without a container element."""
        advert = (
            "<p>Advertisement</p>"
            if self.style == "bare"
            else f"<p class='sponsored'>{self.prose(30)}</p>"
        )
        return self.choice(
            [advert, f"<h3>{_CAPTIONS['sidebar']}</h3><div>{self.links(9)}</div>"]
        )

    def passage(self, paragraph_tag: str, wrapper: str) -> str:
        """Generate paragraphs, each in ``wrapper``, with an optional heading and trailing list, table or quotation."""
        html = self.main_block("h2", self.words(1, 8)) if self.chance(0.3) else ""
        html += "".join(
            wrapper.format(self.main_block(paragraph_tag, self.prose(110)))
            for _ in range(self.randint(1, 4))
        )
        html += self.loose_insert() if self.chance(0.08) else ""
        outer_tag, item_tag, max_words = self.choice(_CONTENT_ELEMENTS)
        if self.chance(0.35):
            html += f"<{outer_tag}>{''.join(self.main_block(item_tag, self.words(1, max_words)) for _ in range(3))}</{outer_tag}>"
        return html

    def article(self) -> str:
        title = (
            self.main_block(self.choice(["h1"] * 6 + ["h2"]), self.words(2, 12))
            if self.chance(0.9)
            else ""
        )
        title = self.wrap("header", title) if self.chance(0.2) else title
        paragraph_tag = self.choice(["p"] * 5 + ["div"])
        section = self.choice(["{}"] * 4 + ["<section>{}</section>"])
        inline_parts = (
            "sharing" if self.style == "bare" else "advert sidebar form notice menu"
        )
        trailing_parts = (
            "sharing" if self.style == "bare" else "sharing footer comments"
        )
        n_passages = self.randint(1, 3)
        wrapper = self.choice(["{}"] * 9 + ["<div>{}</div>"])
        passages = (
            section.format(self.passage(paragraph_tag, wrapper))
            + self.some(inline_parts, 0.1)
            for _ in range(n_passages)
        )
        body = self.choice(["{}", "{}", "<div>{}</div>"]).format("".join(passages))
        if self.chance(0.1) and title.startswith("<h1>"):
            return title + self.wrap("article", body)
        if self.chance(0.1):
            return title + body
        comments = (
            f"<h2>{_CAPTIONS['comments']}</h2>"
            + f"<p>{self.prose(60)}</p>" * self.randint(1, 3)
        )
        return self.wrap(
            "article",
            title
            + body
            + self.some(trailing_parts, 0.2)
            + comments * self.chance(0.08),
        )

    def page(self) -> str:
        content = (self.article() if self.chance(0.8) else "") + self.some(
            "advert comments form", 0.4
        )
        content += f"<div>{self.teaser() * self.randint(2, 4)}</div>" * self.chance(0.1)
        content = (
            f"<main>{content}</main>"
            if self.style == "semantic" and self.chance(0.5)
            else content
        )
        template = self.choice(
            [
                "{}{}",
                "{}{}",
                "<div>{}{}</div>",
                "<div>{1}{0}</div>",
                "<table><td>{1}<td>{0}</table>",
            ]
        )
        top = self.some("notice header menu advert", 0.6)
        bottom = self.some("footer", 0.9) + self.some("notice", 0.2)
        wrapper = self.choice(
            ["{}"] * 6
            + ["<div>{}</div>", "<form>{}</form>", "<div class='with-sidebar'>{}</div>"]
        )
        return wrapper.format(
            top + template.format(content, self.some("sidebar", 0.6)) + bottom
        )


def generate_synthetic_page(seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its ground-truth main text."""
    layout = _Layout(seed)
    return layout.page(), "\n\n".join(layout.main_blocks)
