"""Linear-time parsing of possibly malformed HTML into a sequence of tags and text blocks.

A token's *role* is the path of its block-level ancestors, so the same text produces different
tokens in a menu and in an article. Tokens are hashes: positive for tags, negative for text.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# Markup-based element hints, ordered from likely article text (CONTENT) to boilerplate (FURNITURE).
CONTENT, HEADER, FURNITURE = range(3)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MIN_WRAPPED_CHARS = 150
_ARTICLE_MARKS = ("h1", "main")
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is skipped, mapped to their end-tag patterns.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.I)
    for tag in """audio button canvas iframe label noscript object script select style svg
    template textarea title video""".split()
}
# Inline elements that may be hidden. The containers are also checked for boilerplate names.
_INLINE_CONTAINER_TAGS = frozenset("ins small span".split())
_INLINE_TAGS = _INLINE_CONTAINER_TAGS | frozenset(
    "a b em font i strong sub sup u".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: tags for tags in ({"dd", "dt"}, {"td", "th"}, HEADING_TAGS) for tag in tags
}
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Words in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer gdpr login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply respond search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Comment section headings in English, French, German and Spanish.
_COMMENT_HEADING_PATTERN = re.compile(
    r"""(?P<bare>comments|commentaires|kommentare|comentarios)
      | (?:[0-9]+|no|one|readers?'?|user)[ ]
        (?:comments?|repl(?:y|ies)|responses?|commentaires?|kommentare?|comentarios?)
        (?:[ ](?:on|to|sur|zu|en)[ ]["“„«].*)?
      | (?:comments|replies|responses|commentaires|kommentare|comentarios)[ ]?\([0-9]+\)
      | (?:add|leave|post)[ ]a[ ](?:comment|reply)""",
    re.I | re.X,
)
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)""",
    re.S | re.X,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HINT_ATTRIBUTE_PATTERN = re.compile(r"class|id\s*=|role|hidden|style", re.I)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level HTML element.

    ``is_certain`` is true if the hint comes from the tag or from hidden markup, as opposed to a
    name, which can be misleading. If only the id suggests boilerplate, ``anchor`` holds its words.
    Each element caches its parent's article and container to avoid traversing its ancestors.
    """

    tag: str
    name: str
    role: int
    parent: "Element | None"
    hint: int = CONTENT
    is_certain: bool = False
    anchor: tuple[str, ...] = ()
    has_end_tag: bool = False
    holds_article: bool = False
    first_block: int = 0
    end_block: int = 0
    chars: int = 0
    is_repeated: bool = False
    outer_article: "Element | None" = None
    outer_container: "Element | None" = None

    @property
    def article(self) -> "Element | None":
        """The nearest <article> or <main> among this element and its ancestors."""
        return self if self.tag in ("article", "main") else self.outer_article

    @property
    def container(self) -> "Element":
        """The nearest element that groups sibling paragraphs, list items or headings."""
        is_paragraph = self.end_block - self.first_block == 1 and self.is_repeated
        return (
            self
            if self.tag in _CONTAINER_TAGS and not is_paragraph
            else self.outer_container
        )

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True, eq=False)
class Block:
    text: str
    link_chars: int
    element: Element
    position: int


@dataclass
class Page:
    tokens: list[int] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def _split_name_words(names: str) -> tuple[str, ...]:
    return tuple(
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    )


def _is_custom_boilerplate_tag(tag: str) -> bool:
    return "-" in tag and not _BOILERPLATE_WORDS.isdisjoint(tag.split("-"))


def _classify_element(
    tag: str, attributes: str
) -> tuple[str, int, bool, tuple[str, ...]]:
    """Return an element's ``name`` (without digits), ``hint``, ``is_certain`` and ``anchor``."""
    matches = (
        _ATTRIBUTE_PATTERN.findall(attributes)
        if _HINT_ATTRIBUTE_PATTERN.search(attributes)
        else ()
    )
    values = {name.lower(): value.strip("\"'") for name, value in matches}
    class_words, id_words, role_words = (
        _split_name_words(values[key]) if key in values else ()
        for key in ("class", "id", "role")
    )
    words = class_words + id_words + role_words
    name = "-".join(words[:2])
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        return name, FURNITURE, True, ()
    if (
        tag == "form"
        or _is_custom_boilerplate_tag(tag)
        or _BOILERPLATE_WORDS.intersection(class_words + role_words)
    ):
        return name, FURNITURE, False, ()
    if _BOILERPLATE_WORDS.intersection(id_words):
        return name, FURNITURE, False, id_words
    return (
        name,
        HEADER if tag == "header" or "header" in words else CONTENT,
        tag == "header",
        (),
    )


class _PageParser:
    def __init__(self):
        self.page = Page()
        self.open = [Element("body", "", 0, None)]
        self.elements = list(self.open)
        self.open_tags = Counter()
        self.parts = []
        self.link_chars = 0
        self.in_link = False
        self.in_code = False
        self.muted: list[str] = []

    def text(self, raw: str) -> None:
        if not self.muted:
            self.parts.append(_decode_entities(raw))
            self.link_chars += self.in_link and len(self.parts[-1].strip())

    def end_block(self) -> None:
        self.muted.clear()
        if self.parts and (text := " ".join("".join(self.parts).split())):
            element, page = self.open[-1], self.page
            element.chars += len(text)
            link_chars = min(self.link_chars, len(text))
            page.blocks.append(Block(text, link_chars, element, len(page.tokens)))
            page.tokens.append(~(xxh3_64_intdigest(text.encode(), element.role) >> 1))
        self.parts, self.link_chars, self.in_code = [], 0, False

    def close(self) -> Element:
        element = self.open.pop()
        element.end_block = len(self.page.blocks)
        element.parent.chars += element.chars
        element.parent.holds_article |= (
            element.holds_article or element.tag in _ARTICLE_MARKS
        )
        self.open_tags[element.tag] -= 1
        self.page.tokens.append(element.role + 1)
        self.in_link = False
        return element

    def block_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        self.end_block()
        if is_end_tag:
            while self.open_tags[tag]:
                if (closed := self.close()).tag == tag:
                    closed.has_end_tag = True
                    break
            return
        while self.open[-1].tag == "p" or self.open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.close()
        is_plain = not attributes and tag in ("p", "li")
        name, *hint_fields = (
            ("", CONTENT) if is_plain else _classify_element(tag, attributes)
        )
        role = xxh3_64_intdigest(f"{tag}.{name}".encode(), self.open[-1].role) >> 2
        element = Element(
            tag,
            name,
            role,
            self.open[-1],
            *hint_fields,
            first_block=len(self.page.blocks),
        )
        self.open.append(element)
        self.elements.append(element)
        self.open_tags[tag] += 1
        self.page.tokens.append(role)

    def mutes(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element's text should be skipped as hidden or boilerplate.

        Names such as "comment" are ignored inside code, where they are used for syntax highlighting.
        """
        if tag not in _INLINE_TAGS or not _HINT_ATTRIBUTE_PATTERN.search(attributes):
            return False
        _, hint, is_certain, _ = _classify_element(tag, attributes)
        use_name_hints = tag in _INLINE_CONTAINER_TAGS and not (
            self.in_code or self.open_tags["pre"]
        )
        return hint == FURNITURE and (is_certain or use_name_hints)

    def inline_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag == "hr":
            self.end_block()
        elif self.muted[-1:] == [tag]:
            self.muted[-1:] = [] if is_end_tag else [tag, tag]
        elif attributes and self.mutes(tag, attributes):
            self.muted.append(tag)
        elif tag == "a":
            self.in_link = not is_end_tag
        elif tag == "code":
            self.in_code = not is_end_tag

    def finish(self) -> Page:
        self.end_block()
        while len(self.open) > 1:
            self.close()
        body, *elements = self.elements
        body.end_block = len(self.page.blocks)
        sibling_counts = Counter((element.parent, element.role) for element in elements)
        blocks = self.page.blocks
        wrappers = _find_content_wrappers(body, elements, blocks)
        comment_elements = _find_comment_elements(elements, blocks)
        for element in elements:
            element.is_repeated = sibling_counts[element.parent, element.role] > 1
            element.outer_article = element.parent.article
            element.outer_container = element.parent.container
            if element in comment_elements:
                element.hint = FURNITURE
            elif element in wrappers or _is_named_by_heading(element, blocks):
                element.hint = CONTENT
            element.hint = max(element.hint, element.parent.hint)
        return self.page


def _is_named_by_heading(element: Element, blocks: list[Block]) -> bool:
    """Return whether the id is a heading slug (e.g. "binary-search"), not a boilerplate marker."""
    if _BOILERPLATE_WORDS.issuperset(element.anchor) or not element.chars:
        return False
    heading, *rest = blocks[
        element.first_block : min(element.first_block + 2, element.end_block)
    ]
    if heading.element.tag not in HEADING_TAGS or any(
        b.link_chars == len(b.text) for b in rest
    ):
        return False
    return _split_name_words(heading.text.lower()) == element.anchor


def _find_comment_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Detect comment sections by heading text, returning each heading and the siblings under it.

    A bare "Comments" section is treated as article content if it is followed by a sibling heading
    of the same or a higher level.
    """
    comment_elements: set[Element] = set()
    open_sections: dict[Element, tuple[bool, list[Element]]] = {}
    for element in elements:
        is_heading = element.tag in HEADING_TAGS and element.chars > 0
        if element.parent in open_sections:
            is_bare, members = open_sections[element.parent]
            if not (is_heading and element.tag <= members[0].tag):
                members.append(element)
                continue
            del open_sections[element.parent]
            comment_elements.update(() if is_bare else members)
        if is_heading and element.tag != "h1" and element.first_block:
            if heading_match := _COMMENT_HEADING_PATTERN.fullmatch(
                blocks[element.first_block].text.rstrip(": ")
            ):
                open_sections[element.parent] = bool(heading_match["bare"]), [element]
    return comment_elements.union(*(members for _, members in open_sections.values()))


def _find_content_wrappers(
    body: Element, elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return elements that look like boilerplate but wrap the content, such as a page-wide form.

    An element qualifies if removing it would leave the page without a title or without any text.
    Actual boilerplate can also wrap the article if its end tag is missing.
    """
    content_elements = {body}
    for element in elements:
        if element.hint == CONTENT and element.parent in content_elements:
            content_elements.add(element)
    if any(element.tag in _ARTICLE_MARKS for element in content_elements):
        return set()
    content_chars = sum(
        len(block.text) for block in blocks if block.element in content_elements
    )
    article_ancestors = set()
    for element in reversed(elements):
        is_article = (
            element.tag == "main" or element.tag == "article" and element.holds_article
        )
        if is_article or element in article_ancestors:
            article_ancestors.add(element.parent)

    def is_wrapper(element: Element) -> bool:
        if element in article_ancestors and not (
            element.is_certain and element.has_end_tag
        ):
            return element.chars > content_chars
        if element.is_certain:
            return False
        if element.holds_article:
            return element.chars > max(content_chars, _MIN_WRAPPED_CHARS)
        is_layout = element.tag == "form" or element.name.endswith("-sidebar")
        return is_layout and not content_chars and element.chars > _MIN_WRAPPED_CHARS

    return {e for e in elements if e.hint != CONTENT and is_wrapper(e)}


def _decode_entities(raw: str) -> str:
    try:
        return html.unescape(raw)
    except ValueError:
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw)
        )


def parse_page(source: str) -> Page:
    """Parse HTML into tokens and text blocks, decoding entities and collapsing whitespace."""
    parser = _PageParser()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP_PATTERN.search(source, position):
        if markup.start() > position:
            parser.text(source[position : markup.start()])
        position, (slash, tag, attributes) = markup.end(), markup.groups("")
        if (tag := tag.lower()) in _BLOCK_TAGS or _is_custom_boilerplate_tag(tag):
            parser.block_tag(tag, attributes, bool(slash))
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            parser.inline_tag(tag, attributes, bool(slash))
        elif not (slash or attributes.endswith("/") or tag in unclosed_tags):
            if end_tag := _SKIPPED_TAG_END_PATTERNS[tag].search(source, position):
                position = end_tag.end()
            elif tag in ("script", "style"):
                position = len(source)
            else:
                unclosed_tags.add(tag)
    parser.text(source[position:])
    return parser.finish()
