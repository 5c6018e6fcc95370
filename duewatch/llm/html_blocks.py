"""Parse a web page into leaf blocks: runs of visible text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, based on the HTML standard's definitions and rendering rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps elements whose end tag may be omitted to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
# Elements that structure body text, as opposed to layout containers.
_TEXT_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody thead tr ul".split()
)
_MAX_CONTAINERS = 4

# Keywords that identify each page part in tags, classes, ids and ARIA roles.
PART_NAMES = {
    "article": "article articlebody entry post story",
    "main": "main content",
    "menu": "nav navbar navigation topnav subnav menu menubar breadcrumb breadcrumbs pagination",
    "header": "header masthead topbar banner hdr",
    "footer": "footer foot contentinfo colophon copyright legal ftr",
    "sidebar": "aside sidebar side complementary widget related recommended trending popular rail",
    "notice": "dialog alert cookie cookies consent gdpr notice popup modal disclaimer paywall",
    "advert": "ad ads advert advertisement advertising adsense promo sponsor sponsored",
    "form": "form button label fieldset search newsletter subscribe signup share sharing social",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
}
CONTENT_PARTS = frozenset({"article", "main"})

_PART_BY_NAME = {
    name: part for part, names in PART_NAMES.items() for name in names.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` or `tag-social` don't identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[\s_-])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its enclosing `tags`, page `parts` and `containers` (nearest first)."""

    tag: str = "html"
    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    block_tag: str = "html"
    containers: tuple[int, ...] = (0,)
    unseen: bool = False


@dataclass(slots=True)
class Block:
    """A block's text, its number of link characters and its enclosing element."""

    text: str
    linked: int
    element: Element = field(repr=False)


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return blocks in page order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments and hidden elements are skipped. Any string can be parsed: unclosed
    elements end with their parent, and unmatched end tags are ignored.
    """
    parser = _BlockParser()
    # Outside XML, a marked section is a comment. Some parser versions reject malformed ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._elements = 0
        self._pending: list[str] = []
        self._linked = 0
        self._around: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag(tag)
        elif tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            while self._ends(self._open[-1].block_tag, tag):
                self.handle_endtag(self._open[-1].block_tag)
        parent = self._open[-1]
        element = self._child(parent, tag, dict(attrs))
        if self._interrupts(element, parent):
            self.end_block()
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # Text after the closing body tag is still part of the body.
        if not self._open_tags[tag] or tag in ("body", "html"):
            return
        # `</a>` is the only inline end tag that also closes nested block elements.
        while (
            tag not in _INLINE_TAGS or tag == "a" or self._open[-1].tag in _INLINE_TAGS
        ):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if self._interrupts(element, self._open[-1]):
                self.end_block()
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pending.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0
            if self._around is None and not data.isspace():
                self._around = element

    def end_block(self) -> None:
        if self._around and (text := " ".join("".join(self._pending).split())):
            self.blocks.append(Block(text, min(self._linked, len(text)), self._around))
        self._pending, self._linked, self._around = [], 0, None

    @staticmethod
    def _ends(open_tag: str, tag: str) -> bool:
        return open_tag in ("p", "head") or tag in _IMPLICITLY_CLOSED_BY.get(
            open_tag, ()
        )

    @staticmethod
    def _interrupts(element: Element, parent: Element) -> bool:
        return not element.unseen and (
            element.tag not in _INLINE_TAGS or element.parts != parent.parts
        )

    def _child(
        self, parent: Element, tag: str, attributes: dict[str, str | None]
    ) -> Element:
        parts = _parts(tag, attributes)
        hidden = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(tag, attributes)
        containers = parent.containers
        if tag in _INLINE_TAGS:
            parts = (
                parent.parts | (parts - CONTENT_PARTS)
                if parts and tag != "a"
                else parent.parts
            )
            return Element(
                tag, parent.tags, parts, parent.block_tag, containers, hidden
            )
        self._elements += 1
        if tag not in _TEXT_TAGS:
            containers = (self._elements, *containers)[:_MAX_CONTAINERS]
        # Ancestors of the main element are only wrappers, so their parts are not inherited.
        inherited = (
            frozenset() if "main" in (tag, attributes.get("role")) else parent.parts
        )
        return Element(
            tag, parent.tags | {tag}, inherited | parts, tag, containers, hidden
        )


def _parts(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Infer page parts from a tag and its attributes, ignoring page-wide body/html attributes."""
    names = [tag]
    if attributes and tag not in ("body", "html"):
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        names += map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub(" ", attr_text)),
        )
    return {_PART_BY_NAME[name] for name in names if name in _PART_BY_NAME}


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    if not attributes or tag in ("body", "html"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
