"""Parse HTML into a tree of block elements with visible text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"

# Elements nested beyond this depth are flattened into siblings, as in browsers.
MAX_DEPTH = 100

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags and class, id or role keywords that commonly indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
COMMENT_KEYWORDS = frozenset(
    "comment comments discussion replies reply responses".split()
)
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)

# Unterminated markup matches to the end of the input, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""
      <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>iframe|noframes|script|style|textarea|title)[\s/>].*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<ending>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ALPHANUMERIC_NAME_PATTERN = re.compile(r"\b[A-Za-z]++[0-9]\w*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Node:
    """A block element or text block. `names` holds the tokens from its class, id and role."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    @property
    def is_article(self) -> bool:
        """Whether the tag marks this node as main content."""
        return self.tag in ("article", "main")

    @property
    def looks_like_furniture(self) -> bool:
        """Whether the tag or name tokens indicate boilerplate, such as a menu, ad or comment."""
        return self.tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
            self.names
        )


def parse_page(html: str) -> Node:
    """Parse any string as HTML, tolerating missing and unmatched end tags."""
    builder = _TreeBuilder()
    offset = 0
    for match in _MARKUP_PATTERN.finditer(html):
        builder.add_text(html[offset : match.start()])
        offset = match.end()
        if match["ending"]:
            builder.end_tag(match["tag"].lower())
        elif match["tag"]:
            builder.start_tag(match["tag"].lower(), match["attributes"])
    builder.add_text(html[offset:])
    builder.end_text()
    return builder.blocks[0]


class _TreeBuilder:
    def __init__(self):
        self.blocks = [Node("body")]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._too_deep: Counter[str] = Counter()
        # Tag, nesting level and enclosing block depth of the element whose content is skipped.
        self._muted_tag = ""
        self._muted_nesting = 0
        self._muted_depth = 0

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        has_content = tag not in VOID_TAGS and not (
            tag == "svg" and raw_attrs.endswith("/")
        )
        if tag in BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_text()
        elif self._muted_nesting:
            self._muted_nesting += has_content and tag == self._muted_tag
        elif has_content and tag not in ("html", "body"):
            if (
                tag in INVISIBLE_TAGS
                or _is_hidden(attributes)
                or BOILERPLATE_KEYWORDS & _extract_name_tokens(attributes)
            ):
                self._muted_tag, self._muted_nesting, self._muted_depth = (
                    tag,
                    1,
                    len(self.blocks),
                )
            elif tag == "a":
                self._in_link = "href" in attributes

    def end_tag(self, tag: str) -> None:
        if self._muted_nesting and tag == self._muted_tag:
            self._muted_nesting -= 1
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self.end_text()
            if self._too_deep[tag]:
                self._too_deep[tag] -= 1
                return
            for depth in range(len(self.blocks) - 1, 0, -1):
                if self.blocks[depth].tag == tag:
                    self._close_from(depth)
                    break

    def add_text(self, data: str) -> None:
        if data and not self._muted_nesting:
            data = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", data))
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def end_text(self) -> None:
        """Flush the buffered text into a leaf node of the current block."""
        if self._pieces and not self._muted_nesting:
            if text := " ".join("".join(self._pieces).split()):
                leaf = Node(
                    TEXT_TAG, text=text, link_chars=min(self._link_chars, len(text))
                )
                self.blocks[-1].children.append(leaf)
            self._pieces, self._link_chars = [], 0

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_text()
        while self.blocks[-1].tag == "p" or self.blocks[
            -1
        ].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
            if self._muted_nesting and self._muted_tag in INVISIBLE_TAGS:
                break
            self._close_from(len(self.blocks) - 1)
        if len(self.blocks) > MAX_DEPTH:
            self._too_deep[tag] += 1
            return
        node = Node(
            tag,
            frozenset() if tag in HEADING_TAGS else _extract_name_tokens(attributes),
        )
        if not _is_hidden(attributes):
            self.blocks[-1].children.append(node)
        self.blocks.append(node)

    def _close_from(self, depth: int) -> None:
        """Close the block at `depth` and its descendants, including unclosed inline elements."""
        if self._muted_nesting and depth < self._muted_depth:
            self._muted_nesting = 0
            del self.blocks[self._muted_depth :]
            self.end_text()
        self._in_link = False
        del self.blocks[depth:]


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    text = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return frozenset(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(text)
            + _ALPHANUMERIC_NAME_PATTERN.findall(text),
        )
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
