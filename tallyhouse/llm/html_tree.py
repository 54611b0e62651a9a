"""Single-pass, linear-time HTML parser that builds a flattened DOM tree and never fails on malformed markup."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

# Matches a comment, declaration or tag. Each may be truncated at the end of input, so no match is ever retried.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![a-zA-Z]))[^>]*+>?
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Keep at most eight digits: that already exceeds the Unicode range, and ``int`` rejects thousands of digits.
DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Element categories from the HTML standard.
DOCUMENT_TAGS = {"html", "head", "body"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dt figcaption hr legend p pre summary".split()
)
CONTAINER_TAGS = set(
    """article aside blockquote center dd details dialog div dl fieldset figure footer form header hgroup li main menu
    nav ol section table tbody td tfoot th thead tr ul""".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if they were opened more recently).
IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}


@dataclass
class Node:
    """An element, or a text node if ``tag`` is empty. Its subtree covers the node range ``[index, stop)``.

    Text nodes with the same ``block`` number have no block boundary or line break between them.
    """

    index: int
    stop: int
    parent: "Node | None"
    tag: str = ""
    markup: str = ""
    text: str = ""
    block: int = 0

    def attributes(self) -> dict[str, str]:
        """Return the element's attributes, keyed by lowercase name."""
        return {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE.findall(self.markup)
        }

    def holds(self, other: "Node") -> bool:
        """Return whether ``other`` is this node or one of its descendants."""
        return self.index <= other.index < self.stop

    def ancestors(self) -> Iterator["Node"]:
        """Yield this node's ancestors, from its parent up to the body."""
        node = self
        while node := node.parent:
            yield node

    def is_link(self) -> bool:
        """Return whether the element is a hyperlink. Named anchors without an ``href`` do not count."""
        return self.tag == "a" and "href" in self.markup.lower()


def parse(page: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Scripts, styles and comments are skipped."""
    builder, position = _TreeBuilder(), 0
    while match := MARKUP.search(page, position):
        builder.add_text(page[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in DOCUMENT_TAGS:
            continue
        if match["slash"]:
            builder.end(tag)
        elif tag in RAW_TEXT_ENDS and not match["attributes"].endswith("/"):
            position = RAW_TEXT_ENDS[tag].search(page, position).end()
        else:
            builder.start(tag, match["attributes"])
    builder.add_text(page[position:])
    builder.close_from(0)
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes, self.open, self.block = [], [], 0
        self.depths = defaultdict(list)
        self.block_depths = [0]
        self.start("body", "")

    def add_text(self, text: str) -> None:
        if text:
            self._add(
                text=html.unescape(DECIMAL_REFERENCE.sub(r"&#\1", text)),
                block=self.block,
            )

    def start(self, tag: str, markup: str) -> None:
        self.block += tag in BLOCK_TAGS or tag == "br"
        if tag in BLOCK_TAGS and (depth := self._innermost({"p"})):
            self.close_from(depth)
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and (
            depth := self._innermost(tags_to_close)
        ) > self._innermost(scope_tags):
            self.close_from(depth)
        node = self._add(tag=tag, markup=markup)
        is_self_closing = tag not in BLOCK_TAGS and tag != "a" and markup.endswith("/")
        if tag not in VOID_TAGS and not is_self_closing:
            self.depths[tag].append(len(self.open))
            if tag in BLOCK_TAGS:
                self.block_depths.append(len(self.open))
            self.open.append(node)

    def end(self, tag: str) -> None:
        self.block += tag in BLOCK_TAGS or tag == "br"
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        # Misnested formatting tags, as in <b><div></b>, must not close a block early.
        if depth and not (
            tag in ("b", "em", "font", "i", "strong", "u")
            and depth < self.block_depths[-1]
        ):
            self.close_from(depth)

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            node = self.open.pop()
            node.stop = len(self.nodes)
            self.depths[node.tag].pop()
            if node.tag in BLOCK_TAGS:
                self.block_depths.pop()

    def _add(self, **fields) -> Node:
        self.nodes.append(
            Node(
                len(self.nodes),
                len(self.nodes) + 1,
                self.open[-1] if self.open else None,
                **fields,
            )
        )
        return self.nodes[-1]

    def _innermost(self, tags) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )
