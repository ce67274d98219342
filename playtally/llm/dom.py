"""Parse HTML into a tree of block elements with the visible text at its leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

TEXT_TAG = "#text"

# Block elements: containers, list and table structures, and single blocks of text.
CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section td".split()
)
_LIST_TAGS = set("dl figure h1 hgroup ol table tbody tfoot thead tr ul".split())
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dt figcaption h2 h3 h4 h5 h6 legend li p pre summary th".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _LIST_TAGS | _PARAGRAPH_TAGS
# Labels of layout elements without a class, which match even when the elements are unrelated.
GENERIC_TAGS = {"div", "td"}
# Void elements, and elements whose tags carry no structural information.
_UNTRACKED_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Elements whose content is not part of the body text.
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disclaimer footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These are not valid code points, and the longest exceed Python's integer parsing limit.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")

# As in browsers, deeper elements are flattened into their ancestor. Their text is preserved.
_MAX_DEPTH = 100


class Node:
    """An element, or a text node whose ``blocks`` contain ``linked`` characters of link text.

    Two nodes align only if they have the same ``label``: the tag followed by its class tokens.
    """

    def __init__(
        self,
        tag: str,
        parent: "Node | None",
        label: str = "",
        is_boilerplate: bool = False,
    ):
        self.tag = tag
        self.parent = parent
        self.label = label or tag
        self.furniture = is_boilerplate
        self.children: list[Node] = []
        self.blocks: list[str] = []
        self.linked = 0
        if parent:
            parent.children.append(self)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, nearest first."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_page(html: str) -> Node:
    """Parse any string into a tree, recovering from unclosed and stray tags much like a browser."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    # If the page is truncated inside a tag or comment, discard the incomplete markup.
    if not builder.rawdata.startswith("<"):
        builder.close()
    builder.end_block()
    return builder.root


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self):
        super().__init__()
        self.root = Node("body", None)
        # Stack of open elements: (tag, node that receives its text, whether the text is hidden).
        self._open: list[tuple[str, Node, bool]] = [("", self.root, False)]
        self._flattened = Counter()
        self._pending: list[str] = []
        self._in_link, self._linked = False, 0

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr"):
            self.end_block()
        elif tag not in _UNTRACKED_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            if tag in _BLOCK_TAGS:
                self._start_block(tag, attributes)
            else:
                self._start_inline(tag, attributes)

    def handle_endtag(self, tag):
        if tag == "a" or tag in CONTAINER_TAGS or tag == "li":
            self._in_link = False
        if tag in _BLOCK_TAGS and tag not in _UNTRACKED_TAGS:
            self.end_block()
        if self._flattened[tag]:
            self._flattened[tag] -= 1
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                if self._open[depth - 1][1] is not self._open[-1][1]:
                    self.end_block()
                del self._open[depth:]
                return

    def handle_data(self, data):
        if not self._open[-1][2]:
            self._pending.append(data)
            if self._in_link:
                self._linked += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as the start of a comment, like a browser; the base class can raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            parent = self._open[-1][1]
            ends_with_text = parent.children and parent.children[-1].tag == TEXT_TAG
            text_node = (
                parent.children[-1] if ends_with_text else Node(TEXT_TAG, parent)
            )
            text_node.blocks.append(text)
            text_node.linked += min(self._linked, len(text))
        self._pending, self._linked = [], 0

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        if self._open[-1][0] not in _INVISIBLE_TAGS:
            self.end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._open.pop()
        if len(self._open) >= _MAX_DEPTH:
            self._flattened[tag] += 1
            return
        _, node, is_hidden = self._open[-1]
        is_hidden = is_hidden or _is_hidden(attributes)
        is_boilerplate = tag in _BOILERPLATE_TAGS or _is_boilerplate(tag, attributes)
        class_tokens = _NAME_TOKEN_PATTERN.findall(attributes.get("class", ""))
        if not is_hidden and (
            tag not in _PARAGRAPH_TAGS or class_tokens or is_boilerplate
        ):
            role = attributes.get("role")
            node_tag = role if role in ("article", "main") else tag
            node = Node(
                node_tag, node, " ".join([node_tag, *class_tokens[:3]]), is_boilerplate
            )
        self._open.append((tag, node, is_hidden))

    def _start_inline(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a":
            self._in_link = "href" in attributes
        parent_tag, node, is_hidden = self._open[-1]
        if is_hidden:
            hides_content = tag == parent_tag and len(self._open) < _MAX_DEPTH
        else:
            hides_content = tag in _INVISIBLE_TAGS or _is_hidden(attributes)
            hides_content = (
                hides_content
                or parent_tag != "pre"
                and _is_boilerplate(tag, attributes)
            )
        if hides_content:
            self._open.append((tag, node, True))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    # A heading's id usually repeats its text, so it does not indicate the element's role.
    attr_names = (
        ("class", "role", "id")
        if tag in CONTAINER_TAGS or tag == "ul"
        else ("class", "role")
    )
    attr_text = " ".join(attributes[name] for name in attr_names if name in attributes)
    return any(
        token.lower() in _BOILERPLATE_KEYWORDS
        for token in _NAME_TOKEN_PATTERN.findall(attr_text)
    )
