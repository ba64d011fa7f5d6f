"""Parse HTML into leaf blocks: the text between block-level tags, annotated with context from its ancestors.

A *cue* indicates which page region a block probably belongs to. It comes from an ancestor's tag or
attributes, or from a preceding caption such as "3 comments". Cues are only features and never filter out a block.

Malformed markup is handled much as a browser would handle it, in a single pass and in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Maps each cue to the tags, and the class, id or role keywords, that trigger it.
_CUES = {
    "article": ("article", ""),
    "main": ("main", "main"),
    "content": ("", "content article post entry story body text prose"),
    "list": ("ul ol dl", ""),
    "table": ("table", ""),
    "quote": ("blockquote pre figure", ""),
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc skip",
    ),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer foot contentinfo copyright legal colophon"),
    "sidebar": (
        "aside",
        "aside side sidebar complementary widget rail related recommended popular trending bio",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert dialog modal popup overlay paywall disclaimer",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner",
    ),
    "form": ("form fieldset", "form search login signup subscribe newsletter"),
    "sharing": ("", "share sharing social tags toolbar"),
    "comments": (
        "",
        "comment comments commentlist reply replies respond responses discussion disqus",
    ),
}

# One bit per cue. A second, higher set of bits flags cues repeated by another ancestor, as in nested forms.
CUE_BITS = {name: 1 << bit for bit, name in enumerate(_CUES)}

# Cues from "menu" onward indicate boilerplate.
BOILERPLATE_MASK = (1 << len(CUE_BITS)) - CUE_BITS["menu"]

_TAG_TO_CUE = {
    tag: CUE_BITS[name] for name, (tags, _) in _CUES.items() for tag in tags.split()
}
_WORD_TO_CUE = {
    word: CUE_BITS[name] for name, (_, words) in _CUES.items() for word in words.split()
}

# Section captions in English, German, French and Spanish.
_CAPTION = re.compile(
    r"""[\W\d]*(?:
          (?P<comments> (?:(?:no|one|all|user|readers?'?)\ )?(?:comments?|replies) | leave\ a\ (?:reply|comment)
            | (?<=\d\ )responses? | (?:leser)?kommentare? | commentaires? | comentarios? )
        | (?P<sidebar> (?:related|more|popular|recent|latest)\ (?:articles|posts|stories|news|links) | related
            | most\ read | read\ (?:more|next) | you\ m(?:ay|ight)\ also\ like
            | mehr\ zum\ thema | à\ lire\ aussi | noticias\ relacionadas )
        | (?P<advert> advert(?:isement)?s? | sponsored(?:\ content|\ links)? | anzeige | publicité | publicidad )
        | (?P<sharing> share\ this(?:\ \w+)? | follow\ us )
        )[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
_MAX_CAPTION_LENGTH = 40

_NAMING_ATTRIBUTES = frozenset(
    "class id role itemprop aria-label data-testid data-component".split()
)

# Names such as "has-comments" or "tag-social" describe an element's state or topic rather than its role.
_STATE_NAME = re.compile(
    r"(?<![\w-])(?:has|no|with|without|is|tag|category)(?:[-_]|(?=[A-Z]))[\w-]*"
)

# Strips common prefixes and suffixes from cue keywords in names such as "topnav" and "adbox".
_COMPOUND_WORD = re.compile(
    "(?:top|bottom|left|right|main|sub|site|page|user)?(.+?)(?:box|bar|area|block|list|slot|unit|wrap|wrapper)?"
)

_CONTAINERS = frozenset(
    "div section article main aside nav header footer form td center dialog details".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg select button object canvas video audio".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OTHER_BLOCKS = "p ul ol li dl dt dd table tr th caption blockquote pre figure figcaption address fieldset menu summary hr"
_BLOCKS = _CONTAINERS | _NON_TEXT_TAGS | _HEADINGS | frozenset(_OTHER_BLOCKS.split())
_INLINE = frozenset("a span ins small font label b i em strong sup".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_TAGS_CLOSED_BY = {
    tag: frozenset(["p", *_IMPLIED_END_TAGS.get(tag, "").split()]) for tag in _BLOCKS
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?![^<>]*/>) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
        | (/?) ([a-z][^\s/>]*) ([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*) (?:>|\Z)
        | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CLASS_OR_VISIBILITY_HINT = re.compile("class|hidden|style", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Container:
    """An element spanning blocks ``[first, stop)``. ``parent`` is the nearest ancestor that spans more blocks."""

    parent: Container | None
    first: int
    stop: int = 0

    @property
    def span(self) -> range:
        return range(self.first, self.stop)


class Block(NamedTuple):
    text: str
    link_share: float
    tag: str
    cues: int
    container: Container


class _Element(NamedTuple):
    tag: str
    cues: int
    container: Container
    unseen: bool


@dataclass
class _InlineMarker:
    """A hidden or boilerplate inline element. It is closed along with the block-level element at ``depth``."""

    tag: str
    cues: int
    hidden: bool
    depth: int
    n_open: int = 1


def _extract_name_cues(names: str) -> int:
    cues = 0
    for word in map(str.lower, _NAME_WORD.findall(_STATE_NAME.sub("", names))):
        cues |= _WORD_TO_CUE.get(word) or _WORD_TO_CUE.get(
            _COMPOUND_WORD.fullmatch(word)[1], 0
        )
    return cues


def _read_attributes(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's attribute cues and whether it is hidden. Heading IDs and long ARIA labels are ignored."""
    cues, hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        is_prose = (
            name == "id"
            and tag in _HEADINGS
            or name == "aria-label"
            and value.count(" ") > 1
        )
        if name in _NAMING_ATTRIBUTES and not is_prose:
            cues |= _extract_name_cues(value)
        elif name.split("-")[:2] == ["data", "ad"]:
            cues |= CUE_BITS["advert"]
        hidden |= name == "hidden" or name == "style" and bool(_INVISIBLE.search(value))
    return cues, hidden


class _PageParser:
    """Incremental parser that tracks the stack of open block-level elements and collects leaf blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.in_link = False
        self._containers = [Container(None, 0)]
        self._open = [_Element("body", 0, self._containers[0], False)]
        self._n_open = Counter()
        self._mark: _InlineMarker | None = None
        self._parts: list[str] = []
        self._linked = 0
        # Inline cues apply to a block only if they cover all of its text.
        self._inline_cues = BOILERPLATE_MASK

    def add(self, text: str) -> None:
        if self._open[-1].unseen or self._mark and self._mark.hidden:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
        self._parts.append(text)
        if self.in_link:
            self._linked += len(text.strip())
        if not text.isspace():
            self._inline_cues &= self._mark.cues if self._mark else 0

    def end_block(self) -> None:
        if self._parts and not self._open[-1].unseen:
            if text := " ".join("".join(self._parts).split()):
                tag, cues, container, _ = self._open[-1]
                self.blocks.append(
                    Block(
                        text,
                        self._linked / len(text),
                        tag,
                        cues | self._inline_cues,
                        container,
                    )
                )
            self._parts, self._linked, self._inline_cues = [], 0, BOILERPLATE_MASK

    def inline(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not closing
        if self._mark and self._mark.tag == tag:
            self._mark.n_open += -1 if closing else 1
            self._mark = self._mark if self._mark.n_open else None
        elif not (
            self._mark or closing or attributes.endswith("/")
        ) and _CLASS_OR_VISIBILITY_HINT.search(attributes):
            cues, hidden = _read_attributes(tag, attributes)
            if hidden or cues & BOILERPLATE_MASK:
                self._mark = _InlineMarker(tag, cues, hidden, len(self._open))

    def start(self, tag: str, attributes: str) -> None:
        cues, hidden = _read_attributes(tag, attributes) if attributes else (0, False)
        if tag not in _NON_TEXT_TAGS:
            self.end_block()
            while self._open[-1].tag in _TAGS_CLOSED_BY.get(tag, ()):
                self._pop()
        if (
            tag == "hr"
            or (tag in _NON_TEXT_TAGS or "-" in tag)
            and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        container = parent.container
        if tag in _CONTAINERS or "-" in tag:
            self._containers.append(container := Container(container, len(self.blocks)))
        cues |= _extract_name_cues(tag) if "-" in tag else _TAG_TO_CUE.get(tag, 0)
        cues |= parent.cues | (cues & parent.cues) << len(CUE_BITS)
        self._open.append(
            _Element(
                tag, cues, container, parent.unseen or hidden or tag in _NON_TEXT_TAGS
            )
        )
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _HEADINGS and self._open[-1].tag in _HEADINGS:
            tag = self._open[-1].tag
        if self._n_open[tag] or tag == "p":
            self.end_block()
            self.in_link = False
        while self._n_open[tag] and self._pop() != tag:
            pass

    def finish(self) -> None:
        """Close any open elements and update parent links to skip wrappers that span the same blocks."""
        while self._open[-1].unseen:
            self._pop()
        self.end_block()
        while self._open:
            self._pop()
        for container in self._containers[1:]:
            if container.span == container.parent.span:
                container.parent = container.parent.parent

    def _pop(self) -> str:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        element.container.stop = len(self.blocks)
        if self._mark and self._mark.depth > len(self._open):
            self._mark = None
        return element.tag


def find_enclosing_section(heading: Block) -> Container:
    """Return the smallest container spanning more than the heading, falling back to the heading's own."""
    container = heading.container
    return (
        container.parent if len(container.span) == 1 and container.parent else container
    )


def _get_caption_range(blocks: list[Block], index: int, cue_name: str) -> range:
    """Return the range of blocks that a caption applies to, including the caption itself.

    A heading caption extends to the next heading of equal or higher rank, or to the end of its section.
    Body text often resumes after a list of links, so a mid-section caption covers only link-heavy
    blocks unless it introduces comments.
    """
    caption, stop = blocks[index], index + 1
    section = find_enclosing_section(caption)
    include_prose = cue_name == "comments" or section.first == index
    while caption.tag in _HEADINGS and not caption.link_share and stop < section.stop:
        block = blocks[stop]
        ends_section = (
            block.tag in _HEADINGS
            and block.tag <= caption.tag
            and block.container is caption.container
        )
        if (
            ends_section
            or block.tag == "h1"
            or not (include_prose or block.link_share > 0.5)
        ):
            break
        stop += 1
    return range(index, stop)


def _add_caption_cues(blocks: list[Block]) -> None:
    caption_range = range(0)
    for index, block in enumerate(blocks):
        may_be_caption = (
            len(block.text) <= _MAX_CAPTION_LENGTH
            and block.tag != "h1"
            and index not in caption_range
        )
        if may_be_caption and (match := _CAPTION.fullmatch(block.text)):
            for i in (
                caption_range := _get_caption_range(blocks, index, match.lastgroup)
            ):
                blocks[i] = blocks[i]._replace(
                    cues=blocks[i].cues | CUE_BITS[match.lastgroup]
                )


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _PageParser()
    tokens = iter([*_MARKUP.split(html.lstrip("\ufeff")), None, None, None, None])
    for text, _, closing, tag, attributes in zip(
        tokens, tokens, tokens, tokens, tokens
    ):
        if text:
            parser.add(text)
        tag = (tag or "").lower()
        # Treat a custom element as inline unless its name contains a boilerplate cue.
        is_block = (
            tag in _BLOCKS or "-" in tag and _extract_name_cues(tag) & BOILERPLATE_MASK
        )
        if is_block and closing:
            parser.end(tag)
        elif is_block:
            parser.start(tag, attributes)
        elif tag in _INLINE:
            parser.inline(tag, bool(closing), attributes)
        elif tag == "br":
            parser.add(" ")
    parser.finish()
    _add_caption_cues(parser.blocks)
    return parser.blocks
