"""Heuristics for detecting page boilerplate and locating the start of the main content.

Text density cannot distinguish reader comments or cookie notices from prose. Such boilerplate is detected by the names
in its markup or, failing that, by its structure and position relative to the headline. Nothing is removed here: flagged
text is only weighted as link text. All length thresholds are relative to other text on the same page.
"""

import re
from collections import Counter
from collections.abc import Iterable
from enum import Enum, auto
from statistics import median

from tallyhouse.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Node,
)

# Tags, ARIA roles and class/id keywords that commonly mark boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Generic position and layout words, ignored so that "related-posts" is NAMED while "related-work" is only MENTIONED.
FILLER_WORDS = set(
    """area article articles bar block body bottom box buttons container content form global icons inline inner item
    left links list main outer page panel post posts primary reader right secondary section signup site slot stories
    text thread top unit user wrap wrapper""".split()
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
CONTENT_NAME = re.compile(r"""(?:class|id)=["']?(?:content|main)""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Minimum link density, by character count, for an element with multiple links to count as a menu.
MENU_LINK_SHARE = 0.7
# Blocks shorter than this fraction of the page's median block length are treated as labels, not prose.
PROSE_SHARE = 0.5
# Tags that hold the author name in a byline, and containers other than list items, quotations and table cells.
SIGNATURE_TAGS = {"a", "cite"}
SECTION_TAGS = {"article", "div", "section"}
THREAD_TITLE = re.compile(
    r"(?:\w++ )?(?:comments?|replies|(?<=\d )responses?)(?: ?\(\d++\)|:)?",
    re.IGNORECASE,
)


class BoilerplateHint(Enum):
    """The type of boilerplate signal found in an element's own markup."""

    DECLARED = auto()
    FORM = auto()
    NAMED = auto()
    MENTIONED = auto()


class Layout:
    """A page's boilerplate flags, possible boilerplate (``suspects``), ``headline`` and main content (``story``).

    The headline is the first highest-level heading that is neither a link nor boilerplate, provided prose follows it.
    The main content is the enclosing ``article``, or else the smallest container of the headline and that prose. Both
    may be None. ``suspects`` maps each node to the innermost enclosing element whose class or id mentions boilerplate.
    """

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.headline = None
        self.story = None
        self.is_furniture, self.suspects = _flag_boilerplate_by_markup(nodes)
        self._measure()
        self.remarks = {node.index for node in nodes if self._is_remark(node)}
        self.prose = self._prose()
        if not (opening := self._opening()):
            return
        self.headline, first_prose = opening
        common_ancestors = [
            node for node in self.headline.ancestors() if node.holds(first_prose)
        ]
        articles = [node for node in common_ancestors if node.tag == "article"]
        self.story = (
            articles
            or [
                node
                for node in common_ancestors
                if node.tag in CONTAINER_TAGS or not node.parent
            ]
        )[0]
        inferred_boilerplate = self._surroundings() | self._threads() | self._boxes()
        for node in nodes[1:]:
            self.is_furniture[node.index] |= (
                node.index in inferred_boilerplate
                or self.is_furniture[node.parent.index]
            )

    def _measure(self) -> None:
        """Compute text statistics per subtree and block, and each subtree's first text node, skipping boilerplate."""
        n_nodes = len(self.nodes)
        in_link, self.heading, self.first_text = (
            [False] * n_nodes,
            [None] * n_nodes,
            [None] * n_nodes,
        )
        self.chars, self.link_chars, self.links, self.headings, self.paragraphs = (
            [0] * n_nodes for _ in range(5)
        )
        self.block_chars, self.plain_texts = Counter(), []
        content_nodes = [
            node for node in self.nodes[1:] if not self.is_furniture[node.index]
        ]
        for node in content_nodes:
            idx, parent_idx = node.index, node.parent.index
            in_link[idx] = in_link[parent_idx] or node.is_link()
            self.heading[idx] = (
                node if node.tag in HEADING_TAGS else self.heading[parent_idx]
            )
            if length := len(node.text.strip()):
                self.chars[idx], self.link_chars[idx], self.first_text[idx] = (
                    length,
                    length * in_link[idx],
                    node,
                )
                self.block_chars[node.block] += length
                if not in_link[idx]:
                    self.plain_texts.append(node)
        for node in reversed(content_nodes):
            idx, parent_idx = node.index, node.parent.index
            self.chars[parent_idx] += self.chars[idx]
            self.link_chars[parent_idx] += self.link_chars[idx]
            self.links[parent_idx] += self.links[idx] + node.is_link()
            self.headings[parent_idx] += self.headings[idx] + (node.tag in HEADING_TAGS)
            self.paragraphs[parent_idx] += self.paragraphs[idx] + (node.tag == "p")
            self.first_text[parent_idx] = (
                self.first_text[idx] or self.first_text[parent_idx]
            )

    def _is_remark(self, node: Node) -> bool:
        """Return whether a container looks like a comment: a byline in its own element, followed by longer text."""
        byline = self.first_text[node.index]
        if node.tag not in CONTAINER_TAGS or not byline or self.headings[node.index]:
            return False
        has_own_element = (
            byline.parent is not node
            and byline.parent.tag not in PARAGRAPH_TAGS | {"li", "td", "th"}
        )
        grandparent = byline.parent.parent
        length = self.block_chars[byline.block]
        is_menu_entry = grandparent is not node and grandparent.tag == "li"
        is_emphasis = (
            grandparent.tag in PARAGRAPH_TAGS and 4 * self.chars[byline.index] < length
        )
        return (
            has_own_element
            and not is_menu_entry
            and not is_emphasis
            and 2 * length < self.chars[node.index]
        )

    def _prose(self) -> list[Node]:
        """Return the text nodes in blocks that are not headings, comments or short labels."""
        in_comment = [False] * len(self.nodes)
        for node in self.nodes[1:] if self.remarks else ():
            in_comment[node.index] = (
                node.index in self.remarks or in_comment[node.parent.index]
            )
        body_texts = [
            text
            for text in self.plain_texts
            if not self.heading[text.index] and not in_comment[text.index]
        ]
        min_chars = PROSE_SHARE * median(
            [self.block_chars[block] for block in {text.block for text in body_texts}]
            or [0]
        )
        return [
            text for text in body_texts if self.block_chars[text.block] >= min_chars
        ]

    def _opening(self) -> tuple[Node, Node] | None:
        """Return the headline and the first prose node after it, or None if most prose precedes it in multiple blocks."""
        headings = filter(None, (self.heading[text.index] for text in self.plain_texts))
        if not (
            headline := min(headings, key=lambda heading: heading.tag, default=None)
        ):
            return None
        prose_before = [text for text in self.prose if text.index < headline.index]
        prose_after = self.prose[len(prose_before) :]
        chars_before, chars_after = (
            sum(self.chars[text.index] for text in texts)
            for texts in (prose_before, prose_after)
        )
        # A non-h1 heading that follows prose in the same container is a subheading, not a headline.
        is_subheading = headline.tag != "h1" and any(
            map(headline.parent.holds, prose_before)
        )
        is_too_late = len({text.block for text in prose_before}) > 1 and (
            chars_before > chars_after or headline.tag != "h1"
        )
        return (
            (headline, prose_after[0])
            if prose_after and not is_too_late and not is_subheading
            else None
        )

    def _surroundings(self) -> set[int]:
        """Return indices of nodes before the main content, and after it if it is an ``article`` with an h1 headline."""
        preceding = {
            node.index
            for node in self.nodes[: self.story.index]
            if node.stop <= self.story.index
        }
        is_titled_article = self.story.tag == "article" and self.headline.tag == "h1"
        return preceding.union(
            range(self.story.stop, len(self.nodes)) if is_titled_article else ()
        )

    def _boxes(self) -> set[int]:
        """Find sidebars and footers: containers after the main content with less text and a menu or copyright sign."""
        marker_ancestors, containers = set(), set()
        for node in reversed(self.nodes[self.story.stop :]):
            idx = node.index
            is_menu = (
                self.links[idx] > 1
                and self.link_chars[idx] >= MENU_LINK_SHARE * self.chars[idx]
            )
            if is_menu or idx in marker_ancestors or "©" in node.text:
                marker_ancestors.add(node.parent.index)
                if (
                    node.tag in CONTAINER_TAGS
                    and self.chars[idx] - self.link_chars[idx]
                    < self.chars[self.story.index]
                ):
                    containers.add(idx)
        return containers

    def _threads(self) -> set[int]:
        """Find reader comments after the main content's last prose, and containers with only comments and headings.

        Interviews and logs have the same structure, so comments inside the main content need an author tag. A byline
        followed by the article body also matches, so a single multi-paragraph comment is treated as the body when the
        main content otherwise has only a lead paragraph.
        """
        main_prose = [text for text in self.prose if self.story.holds(text)]
        has_only_lead = main_prose[0].block == main_prose[-1].block
        covered_chars = Counter()
        comment_counts = Counter()
        author_counts = Counter()
        threads = set()
        for node in reversed(self.nodes[main_prose[-1].stop :]):
            idx, parent_idx = node.index, node.parent.index
            if node.tag in HEADING_TAGS:
                covered_chars[parent_idx] += self.chars[idx]
                starts_parent = (
                    parent_idx >= self.story.stop
                    and self.first_text[idx] is self.first_text[parent_idx]
                )
                if (
                    starts_parent
                    and self.chars[idx]
                    and THREAD_TITLE.fullmatch(self.first_text[idx].text.strip())
                ):
                    threads.add(parent_idx)
            if idx in self.remarks and covered_chars[idx] < self.chars[idx]:
                covered_chars[idx], comment_counts[idx] = (
                    self.chars[idx],
                    comment_counts[idx] or 1,
                )
                author_counts[idx] = (
                    node.tag in SECTION_TAGS
                    and self.first_text[idx].parent.tag in SIGNATURE_TAGS
                )
            if comment_counts[idx] and covered_chars[idx] == self.chars[idx]:
                is_body = (
                    has_only_lead
                    and comment_counts[idx] == 1
                    and self.paragraphs[idx] > 1
                )
                if not is_body and (author_counts[idx] or not self.story.holds(node)):
                    threads.add(idx)
                for counts in (covered_chars, comment_counts, author_counts):
                    counts[parent_idx] += counts[idx]
        return threads


def _flag_boilerplate_by_markup(
    nodes: list[Node],
) -> tuple[list[bool], list[Node | None]]:
    """Return each node's own or inherited boilerplate flag, and its innermost enclosing possible boilerplate element."""
    hints = _get_boilerplate_hints(nodes)
    wrappers = _find_content_wrappers(nodes, hints)
    paragraph_ancestors = _self_and_ancestor_ids(
        node for node in nodes if node.tag in PARAGRAPH_TAGS or node.tag == "table"
    )
    is_boilerplate = [False] * len(nodes)
    candidates = [None] * len(nodes)
    for node in nodes[1:]:
        idx, parent_idx = node.index, node.parent.index
        hint = None if idx in wrappers else hints[idx]
        is_candidate = hint is BoilerplateHint.MENTIONED and idx in paragraph_ancestors
        is_boilerplate[idx] = (
            is_boilerplate[parent_idx] or bool(hint) and not is_candidate
        )
        candidates[idx] = node if is_candidate else candidates[parent_idx]
    return is_boilerplate, candidates


def _find_content_wrappers(
    nodes: list[Node], hints: list[BoilerplateHint | None]
) -> set[int]:
    """Return indices of elements that wrap the main content, regardless of their boilerplate hints.

    An element qualifies if it contains ``main`` or an ``article`` with an h1. It also qualifies if no article body
    precedes it, no h1 follows it, and it has more text than both the preceding text and all unhinted text. A NAMED
    element must also contain an h1, an h2, or a class or id matching ``CONTENT_NAME``.
    """
    h1_ancestors = _self_and_ancestor_ids(node for node in nodes if node.tag == "h1")
    wrappers = _self_and_ancestor_ids(
        node
        for node in nodes
        if node.tag == "main" or node.tag == "article" and node.index in h1_ancestors
    )
    is_hinted = [False] * len(nodes)
    chars_before = [0, 0]
    unhinted_chars = 0
    heading = None
    body_start = len(nodes)
    for node in nodes[1:]:
        length = len(node.text.strip()) * (not node.parent.is_link())
        chars_before.append(chars_before[-1] + length)
        is_hinted[node.index] = is_hinted[node.parent.index] or bool(hints[node.index])
        if not is_hinted[node.index]:
            unhinted_chars = unhinted_chars + length
            heading = node if node.tag in HEADING_TAGS else heading
            if length and heading and not heading.holds(node):
                body_start = min(body_start, node.index)
    content_ancestors = _self_and_ancestor_ids(
        node
        for node in nodes
        if node.tag in ("h1", "h2") or CONTENT_NAME.search(node.markup)
    )
    last_h1_idx = max(
        (
            node.index
            for node in nodes
            if node.tag == "h1" and not is_hinted[node.index]
        ),
        default=0,
    )
    for node, hint in zip(nodes[last_h1_idx:body_start], hints[last_h1_idx:]):
        may_wrap = (
            hint in (BoilerplateHint.FORM, BoilerplateHint.MENTIONED)
            or hint is BoilerplateHint.NAMED
            and node.index in content_ancestors
        )
        if may_wrap and chars_before[node.stop] - chars_before[node.index] > max(
            chars_before[node.index], unhinted_chars
        ):
            wrappers.add(node.index)
    return wrappers


def _self_and_ancestor_ids(nodes: Iterable[Node]) -> set[int]:
    """Return the indices of the given nodes and all their ancestors."""
    indices = set()
    for node in nodes:
        while node and node.index not in indices:
            indices.add(node.index)
            node = node.parent
    return indices


def _get_boilerplate_hints(nodes: list[Node]) -> list[BoilerplateHint | None]:
    hints = [None] * len(nodes)
    in_content = [False] * len(nodes)
    for node in nodes[1:]:
        if node.tag:
            in_content[node.index] = in_content[node.parent.index] or node.tag in (
                "article",
                "main",
                "section",
            )
            hints[node.index] = _get_node_hint(node, in_content[node.index])
    return hints


def _get_node_hint(node: Node, in_content: bool) -> BoilerplateHint | None:
    attributes = node.attributes() if node.markup else {}
    is_hidden = "hidden" in attributes or HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    is_declared = (
        node.tag in BOILERPLATE_TAGS
        or attributes.get("role", "").lower() in BOILERPLATE_ROLES
    )
    if is_hidden or is_declared or node.tag == "header" and not in_content:
        return BoilerplateHint.DECLARED
    if node.tag == "form":
        return BoilerplateHint.FORM
    # Skip inline elements, whose classes and ids describe words in a sentence, and headings, whose ids repeat their text.
    if node.tag not in BLOCK_TAGS or node.tag in HEADING_TAGS:
        return None
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    tokenized_names = [
        {part.lower() for part in NAME_PART.findall(name)} for name in names
    ]
    allow_header = in_content or any(
        words & {"article", "entry", "post"} for words in tokenized_names
    )
    keywords = (
        BOILERPLATE_WORDS
        if allow_header or not names
        else BOILERPLATE_WORDS | {"header"}
    )
    qualifiers = [words - keywords for words in tokenized_names if words & keywords]
    if not qualifiers:
        return None
    return (
        BoilerplateHint.NAMED
        if any(words <= FILLER_WORDS for words in qualifiers)
        else BoilerplateHint.MENTIONED
    )
