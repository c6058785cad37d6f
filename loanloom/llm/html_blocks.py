"""Parse HTML into a sequence of text blocks, each with a bitmask encoding its DOM path."""

import re
import zlib
from collections import Counter
from functools import lru_cache, reduce
from html.parser import HTMLParser
from operator import and_
from typing import NamedTuple

# Inline elements. All other elements start and end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as page text.
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements implicitly closed by the next start tag of the same name, unless one of these containers opens in between.
SIBLING_CONTAINERS = {
    "li": ("ul", "ol"),
    "dt": ("dl",),
    "dd": ("dl",),
    "td": ("table",),
    "th": ("table",),
    "tr": ("table",),
}

# Semantic page regions, mapped to the tags, roles and class or id keywords that identify them.
LANDMARKS = {
    "article": "article articlebody story",
    "main": "content entry main post",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "header": "banner header masthead topbar",
    "footer": "contentinfo copyright footer legal",
    "sidebar": "aside complementary recommended related share sharing sidebar social widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond",
}
# Tags with a dedicated bit in the path vector. Other tags and class words are hashed into the remaining bits.
PATH_TAGS = "a blockquote div figure h1 h2 h3 li p pre section table".split()
_HASH_BUCKETS = 16

PATH_BITS = {name: 1 << index for index, name in enumerate([*LANDMARKS, *PATH_TAGS])}
PATH_WIDTH = len(PATH_BITS) + _HASH_BUCKETS
CONTENT_MASK = PATH_BITS["article"] | PATH_BITS["main"]
BOILERPLATE_MASK = sum(PATH_BITS[name] for name in LANDMARKS) - CONTENT_MASK

_WORD_TO_BIT = {
    word: PATH_BITS[name] for name, words in LANDMARKS.items() for word in words.split()
}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes with these words describe an element's context ("has-sidebar") or topic ("tag-search"), not its role.
_MODIFIERS = frozenset(
    "and category closed enabled has no open tag with without".split()
)
# Heading ids are ignored because they are anchors generated from the heading text.
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A text block. ``path`` is a bitmask of the ancestor element features shared by all of its text."""

    text: str
    path: int
    link_share: float


def parse_blocks(html: str | None) -> list[Block]:
    """Return the visible text blocks in document order.

    Character references are decoded and whitespace is collapsed. ``<br>`` ends a block.
    """
    parser = _BlockParser()
    # Avoid close(), which would reparse an unterminated tag or comment from every "<". Browsers discard it.
    parser.feed(f"{html or ''}<br>")
    parser.end_block()
    return _clear_wrapper_bits(parser.blocks)


def _clear_wrapper_bits(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate bits shared by all article blocks if the whole page is marked as boilerplate.

    Those bits come from a layout wrapper or an unclosed element. The comments bit is preserved.
    """
    if not all(block.path & BOILERPLATE_MASK for block in blocks):
        return blocks
    article_bit = PATH_BITS["article"]
    wrapper_bits = reduce(
        and_,
        [block.path for block in blocks if block.path & article_bit],
        BOILERPLATE_MASK & ~PATH_BITS["comments"],
    )
    return [
        (
            block._replace(path=block.path & ~wrapper_bits)
            if block.path & article_bit
            else block
        )
        for block in blocks
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        # Stack of open elements as (tag, path, hidden).
        self._open = [("", 0, False)]
        self._open_counts: Counter[str] = Counter()
        self._leaves: list[tuple[str, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            self._end_implied_by(tag)
        _, path, hidden = self._open[-1]
        path = path | _tag_bits(tag)
        hidden = hidden or tag in HIDDEN_TAGS
        for name, value in attrs if tag not in ("html", "body") else ():
            if (
                name in ("class", "role", "itemprop")
                or name == "id"
                and tag not in _HEADINGS
            ):
                path |= _name_bits(value or "")
            elif name == "hidden" or name == "style" and _INVISIBLE.search(value or ""):
                hidden = True
        # Some frameworks wrap the whole page in a form, and layout wrappers are often named after their sidebar.
        path &= ~(
            BOILERPLATE_MASK
            if tag == "main"
            else PATH_BITS["form"] if tag == "article" else 0
        )
        if tag not in INLINE_TAGS and not hidden:
            self.end_block()
        if tag not in VOID_TAGS:
            self._open.append((tag, path, hidden))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_counts[tag]:
            closed_tag, _, hidden = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag not in INLINE_TAGS and not hidden:
                self.end_block()
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        _, path, hidden = self._open[-1]
        if not hidden:
            self._leaves.append((data, path))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._leaves:
            return
        raw_text = "".join([data for data, _ in self._leaves])
        if text := " ".join(raw_text.split()):
            common_path, link_chars = -1, 0
            for data, path in self._leaves:
                common_path &= -1 if data.isspace() else path
                link_chars += len(data) if path & PATH_BITS["a"] else 0
            self.blocks.append(
                Block(text, common_path, min(link_chars / len(text), 1.0))
            )
        self._leaves = []

    def _end_implied_by(self, tag: str) -> None:
        if tag != "br":
            self.handle_endtag("p")
        if tag in SIBLING_CONTAINERS and self._open_counts[tag]:
            scope_tags = (tag, *SIBLING_CONTAINERS[tag])
            if (
                next(name for name, _, _ in reversed(self._open) if name in scope_tags)
                == tag
            ):
                self.handle_endtag(tag)


@lru_cache(maxsize=1024)
def _tag_bits(tag: str) -> int:
    return (
        0
        if tag in ("html", "body")
        else PATH_BITS[tag] if tag in PATH_TAGS else _name_bits(tag)
    )


@lru_cache(maxsize=4096)
def _name_bits(names: str) -> int:
    bits = 0
    for name in names.split():
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        for word in words if _MODIFIERS.isdisjoint(words) else ():
            bits |= (
                _WORD_TO_BIT.get(word)
                or 1 << len(PATH_BITS) + zlib.crc32(word.encode()) % _HASH_BUCKETS
            )
    return bits
