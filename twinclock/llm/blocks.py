"""Parse an HTML page into a sequence of text blocks, each linked to its element in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that contain running text, and elements that only group it within the surrounding flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p li dt dd pre address caption figcaption summary legend th".split()
)
GROUPING_TAGS = frozenset(
    "ul ol dl blockquote figure hgroup header details table thead tbody tfoot tr".split()
)
# Elements that divide a page into sections.
CONTAINER_TAGS = frozenset(
    "div section article main aside nav footer form fieldset menu dialog search center td".split()
)
# Void elements, and elements whose content is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg canvas object audio video select datalist button".split()
)
_RAW_TEXT_TAGS = tuple(
    "script style title textarea noscript noframes noembed iframe".split()
)
# The open elements that each start tag implicitly closes, since their end tags may be omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_BLOCK_LEVEL_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no|tag|category)[-_]\S*"
)
# Names such as "usercomments" and "adbox" add a location or layout affix to the element's role.
_NAME_AFFIX_PATTERN = re.compile(
    r"^(?:top|main|site|page|left|right|user|reader)(?!side$)"
    r"|(?:box|bar|area|wrap|wrapper|list|block|section|container|banner|notice)$"
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its block range and the ``names`` extracted from its attributes."""

    tag: str
    classes: str
    names: frozenset[str]
    parent: "Element | None"
    depth: int
    start: int
    end: int = 0
    hidden: bool = False

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.end <= self.end


@dataclass(slots=True)
class Block:
    """A text block with its link character count and tree distance from the previous block."""

    text: str
    linked: int
    owner: Element
    distance: int


class Page(NamedTuple):
    """A parsed page: visible blocks in document order, and elements in pre-order."""

    title: str
    blocks: list[Block]
    elements: list[Element]


@lru_cache(maxsize=4096)
def _with_affixes_stripped(part: str) -> tuple[str, str]:
    return part, _NAME_AFFIX_PATTERN.sub("", part) or part


def _extract_name_tokens(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    """Tokenize an element's class, id, role, item type, single-word label and custom tag name."""
    raw_names = [attributes.get(name) for name in ("class", "role", "itemprop")]
    # Skip a heading's id, which is just an anchor that repeats its text.
    raw_names += [tag not in HEADING_TAGS and attributes.get("id"), "-" in tag and tag]
    for name, value in attributes.items():
        if name == "data-ad" or name.startswith("data-ad-"):
            raw_names.append("ad")
        elif name in ("itemtype", "aria-label") and value and " " not in value:
            raw_names.append(value.rpartition("/")[2])
    parts = _NAME_PART_PATTERN.findall(
        _MODIFIER_CLASS_PATTERN.sub("", " ".join(filter(None, raw_names)))
    )
    return frozenset(
        name for part in parts for name in _with_affixes_stripped(part.lower())
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, indicator_names: frozenset[str]) -> None:
        super().__init__()
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("body", "", frozenset(), None, 0, 0)]
        self._telling, self._current, self._open = (
            indicator_names,
            self.elements[0],
            Counter(),
        )
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if not self._current.hidden and tag in ("br", "hr"):
                self._break_line(whole_block=tag == "hr" or self._after_break)
            return
        classes = ""
        names = frozenset()
        hidden = tag in _NON_TEXT_TAGS or tag in _RAW_TEXT_TAGS
        is_custom = "-" in tag
        if is_custom or (attrs and tag not in ("html", "body")):
            attributes = dict(attrs)
            if tag == "a":
                self._in_link = "href" in attributes
            if attributes.keys() != {"href"}:
                classes = attributes.get("class") or ""
                names = _extract_name_tokens(tag, attributes)
                hidden = hidden or _is_hidden(attributes)
        between_blocks = not self._pieces and self._current.tag not in PARAGRAPH_TAGS
        has_indicator = names & self._telling or (is_custom and "header" in names)
        if tag in _BLOCK_LEVEL_TAGS or (
            between_blocks and not hidden and has_indicator
        ):
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
        elif not hidden and not self._open[tag]:
            return
        parent = self._current
        self._current = Element(
            tag, classes, names, parent, parent.depth + 1, len(self.blocks)
        )
        self._current.hidden = hidden or parent.hidden
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_LEVEL_TAGS:
            self._in_link = False
        if self._open[tag]:
            while self._close().tag != tag:
                continue
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._current.tag == "title" and not self._current.parent.hidden:
            self.title += data
        if self._current.hidden or (not self._pieces and data.isspace()):
            return
        self._pieces.append(data)
        self._after_break = self._after_break and data.isspace()
        if self._in_link:
            self._linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._current.parent:
            self._close()
        self._end_block()
        self._current.end = len(self.blocks)

    def _break_line(self, whole_block: bool) -> None:
        self._after_break = True
        if whole_block:
            self._end_block()
        elif self._pieces:
            self._pieces.append(" ")

    def _close(self) -> Element:
        self._end_block()
        closed, self._current = self._current, self._current.parent
        closed.end = len(self.blocks)
        self._open[closed.tag] -= 1
        self._shallowest = min(self._shallowest, self._current.depth)
        return closed

    def _end_block(self) -> None:
        owner = self._current
        if not self._pieces or owner.hidden:
            return
        if text := " ".join("".join(self._pieces).split()):
            prev_depth = self.blocks[-1].owner.depth if self.blocks else 0
            distance = prev_depth + owner.depth - 2 * self._shallowest
            self.blocks.append(
                Block(text, min(self._linked, len(text)), owner, distance)
            )
            self._shallowest = owner.depth
        self._pieces, self._linked = [], 0


def parse_page(html: str, indicator_names: frozenset[str]) -> Page:
    """Parse an HTML page into text blocks.

    Character references are decoded and whitespace is collapsed to a single space. One line break
    counts as whitespace; two in a row end a block. Malformed markup is parsed on a best-effort
    basis. An inline element between blocks also forms a block if it matches ``indicator_names``.
    """
    # Drop a truncated tag at the end of the page so it is not parsed as text.
    truncated_tag = re.compile(r"<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    html = html[: truncated_tag.start()] if truncated_tag else html
    # Python refuses to parse very long integers. Eight digits already exceed the Unicode range.
    html = _LONG_CHAR_REF_PATTERN.sub(
        lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html
    )
    parser = _BlockParser(indicator_names)
    # Append an empty comment to close any unterminated one.
    parser.feed(f"{html}<!---->")
    parser.close()
    return Page(
        " ".join(unescape(parser.title).split()), parser.blocks, parser.elements
    )
