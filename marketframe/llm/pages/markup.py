"""Parse possibly malformed HTML into a tree of block-level elements and text nodes."""

import html
import re
import zlib

from marketframe.llm.pages.wrapper import TEXT_LABEL, Node, Slot, collapse_repeats

ROOT_LABEL = "page"

# Element categories from the HTML standard: inline elements, void elements, elements whose content
# is not page text, and the open elements that each start tag implicitly closes.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr input link meta param track".split()
)
_SKIPPED_TAGS = "script|style|title|textarea|template|noscript|noframes|iframe|svg"
_AUTO_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_IMPLIED_TAGS = frozenset({"html", "head", "body"})

# As in browsers, elements nested beyond this depth are flattened. Their text is preserved.
_MAX_DEPTH = 64

# Every alternative can also terminate at end of input, so unclosed constructs are scanned once.
_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_TOKEN_RE = re.compile(
    r"((?:[^<]++|<(?![a-z/!?]))++)"
    r"|<!--.*?(?:-->|\Z)"
    rf"|<({_SKIPPED_TAGS})(?![^\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\2\b[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def parse_page(page_html: str, numbered: bool = False) -> tuple[Node, list[str]]:
    """Parse a page into its wrapper and its unescaped, whitespace-normalized text blocks.

    Inline markup is stripped and elements without text are dropped. If ``numbered`` is true,
    each slot also records the indices of its blocks.
    """
    builder = _TreeBuilder(numbered)
    for text, _, closing_slash, tag, attributes in _TOKEN_RE.findall(page_html):
        if text:
            builder.add_text(text)
        elif (tag := tag.lower()) == "a":
            builder.in_link = not closing_slash
        elif tag and tag not in _INLINE_TAGS:
            builder.end_block()
            if closing_slash:
                builder.close(tag)
            elif tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
                builder.open(tag, attributes)
    return builder.finish(), builder.blocks


class _TreeBuilder:
    """Builds a page's tree from a stack of open elements, each holding its completed children."""

    def __init__(self, numbered: bool) -> None:
        self.blocks: list[str] = []
        self.in_link = False
        self._numbered = numbered
        self._tags = [""]
        self._open = [Node(ROOT_LABEL, [])]
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        self._pieces.append(html.unescape(text))
        if self.in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            hashes = [zlib.crc32(text.encode())]
            block_fields = ([len(self.blocks)], hashes) if self._numbered else ()
            slot = Slot(1, len(text), self._link_chars, hashes, *block_fields)
            self._open[-1].children.append(Node(TEXT_LABEL, (), slot))
            self.blocks.append(text)
            self.in_link = False
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        while self._tags[-1] == "p" or self._tags[-1] in _AUTO_CLOSED_TAGS.get(tag, ()):
            self._close_last()
        if len(self._tags) <= _MAX_DEPTH:
            self._tags.append(tag)
            self._open.append(
                Node(_element_label(tag, attributes) if attributes else tag, [])
            )

    def close(self, tag: str) -> None:
        if tag in self._tags:
            while self._close_last() != tag:
                pass

    def finish(self) -> Node:
        self.end_block()
        while len(self._tags) > 1:
            self._close_last()
        return Node(ROOT_LABEL, collapse_repeats(self._open[0].children))

    def _close_last(self) -> str:
        node = self._open.pop()
        if node.children:
            self._open[-1].children.append(
                Node(node.label, collapse_repeats(node.children))
            )
        return self._tags.pop()


def _element_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and the words in its class, id and role attributes.

    Digits are ignored because they vary between pages.
    """
    words = set()
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(word.lower() for word in _NAME_WORD_RE.findall(value))
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE_RE.search(value):
            words.add("hidden")
    return ".".join([tag, *sorted(words)])
