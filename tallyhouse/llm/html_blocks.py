"""Parse an HTML page into a sequence of visible text blocks, each with its path of ancestor elements."""

import re
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache, reduce
from html.parser import HTMLParser
from operator import and_
from typing import NamedTuple

# Tags grouped by how browsers render them: inline, hidden or void (no content).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps each start tag to the open elements it implicitly closes. Any block-level element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "option": {"option"}, "body": {"head"}}

_NAME_PATTERN = re.compile(r"[A-Z]?[a-z]{2,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")

# Invalid numeric character references that may be too long for Python to convert to an integer.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A block of visible text.

    `path` is a bitmask of known ancestor names. `climb` and `descent` count the levels up and then down the tree
    from the previous block.
    """

    text: str
    path: int
    linked_share: float
    climb: int
    descent: int


class _OpenElement(NamedTuple):
    tag: str
    path: int
    depth: int
    block_tag: str
    unseen: bool


def parse_blocks(
    html: str, name_masks: Mapping[str, int], seen_names: set[str] | None = None
) -> list[Block]:
    """Return text blocks in document order, with character references decoded and whitespace collapsed.

    An element's names are its tag and the dot-prefixed words in its class, id and role. `name_masks` maps tracked
    names to bitmasks, and every name encountered is added to `seen_names`. Malformed markup is parsed on a
    best-effort basis, and an unterminated tag or comment at the end of the page is dropped.
    """
    parser = _BlockParser(name_masks, seen_names)
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()

    # Ignore page-wide wrappers, such as a form or a `has-sidebar` class, since they do not distinguish blocks.
    paths = {block.path for block in parser.blocks}
    common_mask = reduce(and_, paths) if len(paths) > 1 else 0
    return [
        Block(text, path & ~common_mask, *features)
        for text, path, *features in parser.blocks
    ]


class _BlockParser(HTMLParser):
    def __init__(
        self, name_masks: Mapping[str, int], seen_names: set[str] | None
    ) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._bits = name_masks
        self._seen_names = seen_names
        self._stack = [_OpenElement("", 0, 0, "", False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._path = -1
        self._linked = 0
        self._last_depth = 0
        self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = dict(attrs) if tag not in ("html", "body") else {}
        hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
        )
        starts_block = tag not in _INLINE_TAGS and not hidden
        if starts_block:
            while (
                open_tag := self._stack[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        parent = self._stack[-1]
        if starts_block and not parent.unseen:
            self.end_block()
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return

        names = _names(
            tag, attr_map.get("class"), attr_map.get("id"), attr_map.get("role")
        )
        if self._seen_names is not None:
            self._seen_names.update(names)
        path = parent.path
        for name in names:
            path |= self._bits.get(name, 0)
        block_tag = parent.block_tag if tag in _INLINE_TAGS else tag
        self._stack.append(
            _OpenElement(
                tag,
                path,
                parent.depth + starts_block,
                block_tag,
                parent.unseen or hidden,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while tag not in _INLINE_TAGS or self._stack[-1].tag in _INLINE_TAGS:
            element = self._stack[-1]
            if element.tag not in _INLINE_TAGS and not element.unseen:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if element.tag == tag:
                break
        self._least_depth = min(self._least_depth, self._stack[-1].depth)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if data and not element.unseen:
            self._pieces.append(data)
            if not data.isspace():
                self._path &= element.path
                self._linked += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._pieces:
            return
        raw_text = "".join(self._pieces)
        depth = self._stack[-1].depth
        if text := " ".join(raw_text.split()):
            depth_deltas = (
                self._last_depth - self._least_depth,
                depth - self._least_depth,
            )
            self.blocks.append(
                Block(text, self._path, self._linked / len(raw_text), *depth_deltas)
            )
            self._last_depth = self._least_depth = depth
        self._pieces, self._path, self._linked = [], -1, 0


@lru_cache(maxsize=4096)
def _names(tag: str, *labels: str | None) -> tuple[str, ...]:
    return tag, *(
        f".{word.lower()}"
        for label in labels
        if label
        for word in _NAME_PATTERN.findall(label)
    )
