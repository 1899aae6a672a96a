"""Parse an HTML page into text blocks and a tree of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by how they are rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol "
    "p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `names` holds lowercase tokens from its class, id, role and itemprop.

    `digest` hashes the tags and text of its whole subtree. Attributes are excluded as they often
    differ between pages with the same template. `chars` and `has_title` also cover the subtree.
    """

    tag: str
    parent: "Element | None"
    names: frozenset[str] = frozenset()
    digest: int = 0
    chars: int = 0
    has_title: bool = False
    parts: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """Whitespace-normalised text between two block boundaries, with its link character count."""

    text: str
    link_chars: int
    element: Element


class Page(NamedTuple):
    """Elements and blocks in document order. The root is first, and parents precede children."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML leniently. Unclosed elements end with their parent; stray end tags are ignored."""
    builder = _TreeBuilder()
    # Browsers treat a marked section as a comment, whereas HTMLParser may reject it.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.page


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    muted: bool
    in_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("html", None)
        self.page = Page([root], [])
        self._stack = [_OpenElement("html", root, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "body"):
            if tag in ("br", "hr") and not self._stack[-1].muted:
                self._end_block()
            return
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
            self._end_block()
        _, element, skip_text, in_link = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            element = Element(
                tag, element, _extract_name_tokens(attributes), has_title=tag == "h1"
            )
            self.page.elements.append(element)
        skip_text = skip_text or tag in _NON_PROSE_TAGS or _is_hidden(attributes)
        self._stack.append(
            _OpenElement(tag, element, skip_text, in_link or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                continue
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].muted:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].in_link else 0

    def close(self) -> None:
        # If the page is truncated inside a tag, HTMLParser would emit the partial tag as text.
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        while self._stack:
            self._pop()

    def _pop(self) -> str:
        tag, element, _, _ = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
            content = "\n".join([tag, *element.parts]).encode(errors="replace")
            element.digest = xxhash.xxh3_64_intdigest(content) - 2**63
            if element.parent and element.chars:
                element.parent.parts.append(str(element.digest))
                element.parent.chars += element.chars
                element.parent.has_title |= element.has_title
        self._stack.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].element
            element.parts.append(text)
            element.chars += len(text)
            self.page.blocks.append(Block(text, self._link_chars, element))
        self._pieces, self._link_chars = [], 0


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    if not attributes:
        return frozenset()
    attr_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(token.lower() for token in _NAME_PARTS.findall(attr_text))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
