"""Parse HTML, including malformed markup, into blocks of visible text and their enclosing elements."""

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by layout behaviour.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
HIDDEN_TAGS = frozenset(
    "template svg canvas object video audio select datalist button".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
TEXT_PART_TAGS = HEADINGS | frozenset(
    "p pre blockquote li ul ol dl dt dd figure figcaption".split()
)
# Maps a start tag to the open elements it implicitly closes and the ancestors that limit the search for them.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags, roles and class/id keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog search".split())
BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search skip
    header masthead banner footer foot contentinfo copyright sidebar side aside rail complementary widget widgets
    ad ads adv advert adverts advertisement advertising adsense adslot sponsor sponsored promo promotion
    cookie cookies consent gdpr notice notification alert alertdialog dialog modal popup overlay disclaimer
    newsletter subscribe signup login share sharing social related recommended trending popular tags byline
    comment comments commentlist reply replies respond discussion disqus""".split()
)
ARTICLE_NAMES = frozenset("article main content entry post story prose".split())

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


class ElementFlags(NamedTuple):
    """Properties of an element derived from its start tag."""

    unseen: bool = False
    link: bool = False
    surrounding: bool = False
    article: bool = False
    classes: str = ""


class Element:
    """An HTML element with state inherited from its ancestors. It contains the page's ``blocks[first:stop]``.

    ``box``, ``container`` and ``article`` are the nearest ancestor-or-self that is, respectively, a block-level box,
    a box whose tag is not in ``TEXT_PART_TAGS``, and an article. ``parent`` is the enclosing box.
    """

    def __init__(
        self,
        tag: str,
        marks: ElementFlags,
        parent_element: "Element | None",
        is_box: bool,
        first: int,
    ):
        self.tag = tag
        self.marks = marks
        self.first = first
        self.stop = first
        self.parent = parent_element and parent_element.box
        self.depth = parent_element.depth + is_box if parent_element else 0
        self.unseen = marks.unseen or bool(parent_element and parent_element.unseen)
        self.linked = marks.link or bool(parent_element and parent_element.linked)
        self.box = self if is_box else parent_element.box
        self.container = (
            self if is_box and tag not in TEXT_PART_TAGS else parent_element.container
        )
        self.article = (
            self
            if is_box and tag == "article"
            else parent_element and parent_element.article
        )


class Block(NamedTuple):
    """A block of visible text. ``distance`` is the path length from the previous block in the box tree."""

    text: str
    linked_share: float
    box: Element
    distance: int


class Page:
    """A parsed page: its ``title``, its ``blocks`` in document order, and its ``boxes`` in pre-order."""

    def __init__(self, html: str):
        root = Element("body", ElementFlags(), None, is_box=True, first=0)
        self.title = ""
        self.blocks: list[Block] = []
        self.boxes = [root]
        self._open, self._places = [root], {}
        self._parts = []
        self._linked = 0
        self._shallowest = 0
        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in ("", "html", "head", "body"):
                continue
            if closing_slash:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
        self._add_text(html[position:])
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            text = _decode_entities(text)
            self._parts.append(text)
            self._linked += len(text.strip()) if self._open[-1].linked else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
        if (
            tag in BLOCK_TAGS
            and tag != "br"
            and self._innermost(("p",)) > self._innermost(HIDDEN_TAGS)
        ):
            self._close_from(self._innermost(("p",)))
        if tag in IMPLIED_END_TAGS:
            close_idx, scope_idx = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_idx > scope_idx:
                self._close_from(close_idx)
        if (
            tag in VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        parent_element = self._open[-1]
        flags = _classify_element(tag, attributes)
        # Inline or custom elements flagged as boilerplate (e.g. ads) are scored separately from the surrounding text.
        is_block_level = tag in BLOCK_TAGS or (
            flags.surrounding and not self._innermost(("pre", "code"))
        )
        is_box = is_block_level and not (flags.unseen or parent_element.unseen)
        if is_box:
            self._end_block()
        element = Element(tag, flags, parent_element, is_box, len(self.blocks))
        if is_box:
            self.boxes.append(element)
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def _end(self, tag: str) -> None:
        stack_idx = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        element = self._open[stack_idx]
        if not stack_idx:
            if tag in ("p", "br"):
                self._end_block()
        elif (
            element.box is element
            or element.box is self._open[-1].box
            or element.unseen
            or tag == "a"
        ):
            self._close_from(stack_idx)

    def _innermost(self, tags) -> int:
        """Return the stack index of the innermost open element with any of these tags, or 0 if there is none."""
        return max(
            (self._places[tag][-1] for tag in self._places.keys() & tags), default=0
        )

    def _close_from(self, stack_idx: int) -> None:
        while len(self._open) > stack_idx:
            element = self._open[-1]
            if element.box is element:
                self._end_block()
                element.stop, self._shallowest = len(self.blocks), min(
                    self._shallowest, element.depth - 1
                )
            self._open.pop()
            if self._open:
                self._places[element.tag].pop()
                if not self._places[element.tag]:
                    del self._places[element.tag]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            box = self._open[-1].box
            distance = (
                box.depth
                + (self.blocks[-1].box.depth if self.blocks else 0)
                - 2 * self._shallowest
            )
            self.blocks.append(
                Block(text, min(1.0, self._linked / len(text)), box, distance)
            )
            self._shallowest = box.depth
        self._parts, self._linked = [], 0


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )


@lru_cache(4096)
def _classify_element(tag: str, attributes: str) -> ElementFlags:
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    # A heading's id is usually a slug of its text, so it does not indicate the heading's role in the page.
    hint_attrs = (
        ("class", "role") if tag in HEADINGS else ("class", "role", "id", "itemprop")
    )
    hint_text = MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attr_values.get(attribute, "") for attribute in hint_attrs)
    )
    keywords = {word.lower() for word in NAME_WORD_PATTERN.findall(hint_text)}
    is_hidden = (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    )
    return ElementFlags(
        unseen=tag in HIDDEN_TAGS or bool(is_hidden),
        link=tag == "a" and "href" in attr_values,
        surrounding=tag in BOILERPLATE_TAGS
        or tag == "form"
        or bool(keywords & BOILERPLATE_NAMES),
        article=tag in ("article", "main") or bool(keywords & ARTICLE_NAMES),
        classes=attr_values.get("class", ""),
    )
