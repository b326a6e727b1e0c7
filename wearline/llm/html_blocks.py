"""Segment an HTML page into text blocks, each annotated with context from its enclosing markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and tokens in a class, id or role, that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Modifier classes such as has-sidebar or tag-social describe the content and do not indicate boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"\b[0-9a-f]{6,}\b")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

OUTSIDE, IN_MAIN, IN_ARTICLE = range(3)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that spans the text blocks from `start` (inclusive) to `end` (exclusive).

    `box` is its nearest block-level ancestor. `furniture` flags boilerplate, and `unseen` flags invisible content.
    """

    tag: str
    box: "Element | None" = None
    region: int = OUTSIDE
    furniture: bool = False
    unseen: bool = False
    link: bool = False
    start: int = 0
    end: int | None = None

    def nearest_box(self) -> "Element":
        return self if self.tag in _BLOCK_TAGS or self.box is None else self.box

    def child(self, tag: str, attributes: dict[str, str | None]) -> "Element":
        in_link = self.link or (tag == "a" and "href" in attributes)
        child = Element(
            tag,
            self.nearest_box(),
            self.region,
            self.furniture,
            self.unseen or tag in _INVISIBLE_TAGS,
            in_link,
        )
        if tag == "main" or attributes.get("role") == "main":
            child.region, child.furniture = max(self.region, IN_MAIN), False
        elif tag == "article" or attributes.get("itemprop") == "articleBody":
            child.region = IN_ARTICLE
        elif tag in _BOILERPLATE_TAGS or (
            tag == "header" and self.region != IN_ARTICLE
        ):
            child.furniture = True
        if attributes and tag not in ("html", "body", "main"):
            # Ignore a heading's id, which is usually a slug of its text.
            name_attrs = (
                ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
            )
            if names := " ".join(filter(None, map(attributes.get, name_attrs))):
                names = _NAME_TOKEN_PATTERN.findall(
                    _GENERATED_NAME_PATTERN.sub(
                        "", _MODIFIER_CLASS_PATTERN.sub("", names)
                    )
                )
                child.furniture |= not _BOILERPLATE_NAMES.isdisjoint(
                    map(str.lower, names)
                )
            child.unseen |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        return child


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                unclosed_tag := self._open[-1].nearest_box().tag, ()
            ):
                self._close(unclosed_tag)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._open.append(self._open[-1].child(tag, dict(attrs)))
            self._open[-1].start = len(self.blocks)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen or (
            element.furniture and not element.nearest_box().furniture
        ):
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        if element.link:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse <![...> as a comment, as browsers do. The base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._link_chars, self._open[-1].nearest_box())
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open[-1].end = len(self.blocks)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed.

    Block-level tags and double line breaks end a block. Missing or misplaced end tags are tolerated.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    return parser.blocks
