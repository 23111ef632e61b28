"""Lenient parsing of possibly malformed HTML into a tree of block elements and their text."""

import html
import re
from itertools import filterfalse

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class and id tokens that split an element from the surrounding text, even if it is inline.
AD_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts hidden promo share sponsor sponsored".split()
)

_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe"
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_TOKEN = re.compile(
    rf"""([^<]++)
    | <!--.*?(?:-->|\Z)
    | <({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\2\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    | <[!?/][^>]*+>?
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like "tag-social" or "comments-open" describe metadata or state, not purpose.
_MODIFIER_CLASS = re.compile(
    r"(?:tag|category|has|with|without|no)[-_].*|.*[-_](?:open|closed)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags grouped by their role in the HTML content model.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_CONTROL_TAGS = frozenset("button input label math select svg".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
# As in browsers, elements beyond this depth are flattened into siblings. Their text is preserved.
_MAX_DEPTH = 100


class Node:
    """An element, a text block or, in a wrapper (page template), a group of siblings.

    ``label`` is the tag followed by the element's class, id and role tokens. Pages and wrappers
    share this type, since a page is a wrapper that matches only itself. ``parent`` always points
    into the node's original page, and ``merged_into`` points to the node it was aligned with.
    """

    optional = repeated = is_slot = False
    merged_into: "Node | None" = None
    text, link_chars, n_links = "", 0, 0

    def __init__(self, label: tuple[str, ...], parent: "Node | None" = None):
        self.label, self.parent = label, parent
        self.children: list[Node] = []


def parse_page(source: str) -> tuple[Node, list[Node]]:
    """Return the root and ordered text blocks, with entities decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    for text, _, closing_slash, tag, attributes, literal_lt in _TOKEN.findall(source):
        if text or literal_lt:
            builder.add_text(text or literal_lt)
        elif closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.end_block()
    return builder.root, builder.blocks


class _TreeBuilder:
    def __init__(self):
        self.root = Node(("html",))
        self.blocks: list[Node] = []
        self._open = [self.root]
        self._n_open: dict[str, int] = {}
        self._parts: list[str] = []
        self._link_chars = self._n_links = 0
        # Depth of the open-element stack when the current link started, or 0 outside a link.
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        self._parts.append(text := html.unescape(text))
        if self._link_depth:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            block = self._attach((TEXT,))
            block.text, block.link_chars = text, min(self._link_chars, len(text))
            block.n_links = self._n_links
            self.blocks.append(block)
        self._parts, self._link_chars, self._n_links = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag in _INLINE_TAGS:
            if self._is_insert(tag, attributes):
                self.end_block()
                self._push(tag, attributes)
            if tag == "a" and "href" in attributes.lower():
                self._link_depth, self._n_links = len(self._open), self._n_links + 1
        elif tag not in _DOCUMENT_TAGS:
            self.end_block()
            while (
                self._n_open.get("p")
                and self._open[-1].label[0] in _INLINE_TAGS
                and _is_implicitly_closed("p", tag)
            ):
                self._pop()
            while _is_implicitly_closed(self._open[-1].label[0], tag):
                self._pop()
            if _expects_end_tag(tag, attributes):
                self._push(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag not in _INLINE_TAGS or self._n_open.get(tag):
            self.end_block()
            while self._n_open.get(tag) and self._pop() != tag:
                pass

    def _is_insert(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element needs its own node.

        Elements matching ``AD_NAMES`` do, as do nested ones with the same tag, so end tags pair up.
        """
        return _expects_end_tag(tag, attributes) and bool(
            self._n_open.get(tag)
            or AD_NAMES.intersection(_extract_name_tokens(attributes))
        )

    def _push(self, tag: str, attributes: str) -> None:
        self._open.append(self._attach((tag, *_extract_name_tokens(attributes))))
        self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def _pop(self) -> str:
        tag = self._open.pop().label[0]
        self._n_open[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _attach(self, label: tuple[str, ...]) -> Node:
        parent = self._open[min(len(self._open), _MAX_DEPTH) - 1]
        parent.children.append(node := Node(label, parent))
        return node


def _expects_end_tag(tag: str, attributes: str) -> bool:
    """Return whether an end tag is expected. A slash ending an unquoted value is not self-closing."""
    if attributes.endswith("/"):
        last_token = attributes.split()[-1]
        if "=" not in last_token or last_token.endswith(('"/', "'/")):
            return False
    return tag not in _VOID_TAGS


def _is_implicitly_closed(current_tag: str, start_tag: str) -> bool:
    """Return whether ``start_tag`` implicitly closes the current element."""
    if current_tag == "p":
        return start_tag not in _CONTROL_TAGS
    if current_tag in HEADINGS:
        return start_tag == "p" or start_tag in HEADINGS
    return start_tag in _IMPLICITLY_CLOSED_BY.get(current_tag, ())


def _extract_name_tokens(attributes: str) -> list[str]:
    """Extract class, id, role and "hidden" tokens. Digits are dropped as they vary across pages."""
    tokens = []
    for name, *value_groups in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            filtered_value = " ".join(
                filterfalse(_MODIFIER_CLASS.fullmatch, value.split())
            )
            tokens += [token.lower() for token in _NAME_PART.findall(filtered_value)]
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            tokens.append("hidden")
    return tokens
