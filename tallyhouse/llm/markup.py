"""Extract the visible text of a web page as blocks, each classified by its surrounding markup."""

import re
import zlib
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start a new block, have no end tag, or are never rendered as text, respectively.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are implicitly closed by the next start tag of the same type.
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, roles, class names and ids that indicate boilerplate. FRAME_KEYWORDS also appear on wrappers
# around a whole page, so an article nested inside one still counts as content.
ASIDE_KEYWORDS = frozenset(
    "aside comment comments complementary contentinfo dialog disqus footer nav navigation related "
    "replies".split()
)
FRAME_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies form "
    "header masthead menu navbar newsletter notice pagination popup promo share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Words that do not change the meaning of a class name or id: "site-footer" is still a footer,
# whereas "comments-open" is not a comment section and "share-price" is not a share widget.
NEUTRAL_KEYWORDS = frozenset(
    "area articles bar block bottom box buttons col column container content global icons inner "
    "item items left links list main page panel post posts primary right secondary section site "
    "slot stories thread top unit wrap wrapper".split()
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
TRUNCATED_MARKUP_PATTERN = re.compile(r"<!--|<[A-Za-z/!?][^>]*\Z")

# PLAIN_TAG matches text followed by a conventionally formatted tag that does not start raw text.
RAW_TEXT_TAGS_PATTERN = (
    "iframe|noembed|noframes|noscript|plaintext|script|style|textarea|title|xmp"
)
PLAIN_TAG = re.compile(
    r"([^<]*)<(?:/([a-z][a-z0-9]*)"
    rf'|(?!{RAW_TEXT_TAGS_PATTERN})([a-z][a-z0-9]*)((?: [a-z][a-z0-9-]*="[^"]{{0,256}}"){{0,16}}))>'
)
PLAIN_ATTRIBUTE_PATTERN = re.compile(r' ([^=]+)="([^"]*)"')


class Zone(IntEnum):
    """A block's page region, inferred from markup. ``FRAMED`` is an article inside a ``FRAME``."""

    HIDDEN = 0
    ASIDE = 1
    FRAME = 2
    UNMARKED = 3
    FRAMED = 4
    MAIN = 5
    ARTICLE = 6


class Block(NamedTuple):
    """A paragraph, heading, list item or cell. ``path`` is a checksum of its enclosing tags."""

    text: str
    path: int
    zone: Zone


class _Element(NamedTuple):
    tag: str
    path: int
    zone: Zone


def extract_text_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    If the page is truncated inside a tag or comment, the remainder is treated as markup, not text.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, Zone.UNMARKED)]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._owner = self._open[0]

    def parse_starttag(self, i: int) -> int:
        return self._read_plain(i) or super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        return self._read_plain(i) or super().parse_endtag(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._starts_element(tag):
            self._open.append(_build_element(tag, dict(attrs), self._open[-1]))

    def handle_endtag(self, tag: str) -> None:
        if self._pieces and tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.zone != Zone.HIDDEN:
            if element.zone != self._owner.zone:
                self.end_block()
            self._owner = element
            self._pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Discard truncated markup, which the base class would emit as text in quadratic time."""
        if not TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            super().close()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._owner.path, self._owner.zone))
        self._pieces.clear()

    def _read_plain(self, start: int) -> int | None:
        """Parse consecutive plain tags and their text. Return the end offset, or None if no match.

        This fast path covers most of a page with one regex match per tag, where the base class
        takes many steps.
        """
        if self.cdata_elem:
            return None
        html = self.rawdata
        match_tag = PLAIN_TAG.match
        end = start
        while tag_match := match_tag(html, end):
            text, end_tag, tag, attrs = tag_match.groups()
            end = tag_match.end()
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag)
            elif self._starts_element(tag):
                # An inline element's attributes only matter if they hide it. Omit them otherwise,
                # since high-cardinality link attributes would cause cache misses.
                needs_attrs = (
                    tag in BLOCK_TAGS or "hidden=" in attrs or "style=" in attrs
                )
                self._open.append(
                    _build_element_cached(
                        tag, attrs if needs_attrs else "", self._open[-1]
                    )
                )
        return end if end > start else None

    def _starts_element(self, tag: str) -> bool:
        """Apply a start tag's implicit closes. Unless it is void, count it as open and return True."""
        is_block = tag in BLOCK_TAGS
        if is_block and self._pieces:
            self.end_block()
        if tag in VOID_TAGS:
            return False
        if is_block and self._open_tags["p"]:
            self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._open_tags[tag] += 1
        return True

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _build_element(
    tag: str, attrs: dict[str, str | None], parent: _Element
) -> _Element:
    return _Element(
        tag, _path(tag, attrs, parent.path), _classify_zone(tag, attrs, parent.zone)
    )


@lru_cache(maxsize=4096)
def _build_element_cached(tag: str, attrs: str, parent: _Element) -> _Element:
    """Build an element from raw attributes. Cached because a site's pages share their structure."""
    parsed_attrs = {
        name: unescape(value) for name, value in PLAIN_ATTRIBUTE_PATTERN.findall(attrs)
    }
    return _build_element(tag, parsed_attrs, parent)


def _path(tag: str, attrs: dict[str, str | None], parent_path: int) -> int:
    """Extend a path checksum with a block's tag and first class word; later words vary by page."""
    if tag not in BLOCK_TAGS or tag in ("html", "body"):
        return parent_path
    segment = ".".join([tag, *NAME_WORD_PATTERN.findall(attrs.get("class") or "")[:1]])
    return zlib.crc32(segment.encode(), parent_path)


def _classify_zone(tag: str, attrs: dict[str, str | None], parent_zone: Zone) -> Zone:
    if (
        tag in INVISIBLE_TAGS
        or "hidden" in attrs
        or DISPLAY_NONE_PATTERN.search(attrs.get("style") or "")
    ):
        return Zone.HIDDEN
    if parent_zone <= Zone.ASIDE or tag not in BLOCK_TAGS or tag in ("html", "body"):
        return parent_zone

    semantic_roles = {tag, attrs.get("role"), attrs.get("itemprop")}
    # Ignore a heading's id, which is just an anchor generated from its text.
    attr_keywords = _extract_zone_keywords(attrs.get("class")) | _extract_zone_keywords(
        None if tag in HEADING_TAGS else attrs.get("id")
    )
    if semantic_roles & {"article", "articleBody"}:
        in_frame = parent_zone in (Zone.FRAME, Zone.FRAMED)
        return (
            Zone.ASIDE
            if attr_keywords & ASIDE_KEYWORDS
            else Zone.FRAMED if in_frame else Zone.ARTICLE
        )
    if "main" in semantic_roles:
        return max(parent_zone, Zone.MAIN)

    keywords = semantic_roles | attr_keywords
    if parent_zone >= Zone.FRAMED:
        keywords.discard("header")
    if keywords & ASIDE_KEYWORDS:
        return Zone.ASIDE
    return Zone.FRAME if keywords & FRAME_KEYWORDS else parent_zone


def _extract_zone_keywords(attr_value: str | None) -> set[str]:
    """Return the zone keywords of class names or ids that contain only zone and neutral keywords."""
    keywords = set()
    for name in (attr_value or "").split():
        words = {
            word.lower() for word in NAME_WORD_PATTERN.findall(name)
        } - NEUTRAL_KEYWORDS
        if not words - ASIDE_KEYWORDS - FRAME_KEYWORDS:
            keywords |= words
    return keywords
