"""Extract the main text of web pages using composite text density.

Prose has many characters per tag and little link text. Each node is scored on that basis, and the element with the
highest sum of child densities is taken as the main content. The minimum density on the path from that element to the
body is the threshold for the rest: outside the element, only nodes that meet it can be additional content; inside,
link lists below it are treated as menus. See F. Sun, D. Song and L. Liao, *DOM based content extraction via text
density*, SIGIR 2011.

Comments, notices and other boilerplate flagged by ``page_layout`` count as link text, which pushes their density below
the threshold.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Node,
    parse,
)
from tallyhouse.llm.page_layout import MENU_LINK_SHARE, Layout

# Additional content needs at least this fraction of the top density sum, and paragraphs if the top element has them.
PART_SHARE = 0.25
# Down-weights density sums inside an element whose name partly matches a boilerplate keyword.
SUSPECT_WEIGHT = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``, without a shuffle.

    Character references are decoded, blocks are joined in document order, and breaks and whitespace are collapsed to
    single spaces. Null, empty and boilerplate-only pages produce an empty string. Pages are never truncated, and
    malformed markup is parsed on a best-effort basis. Duplicate rows are kept, an existing ``text`` column is
    overwritten, and empty input returns an empty DataFrame.
    """
    return pages.withColumn("text", map_texts(lambda: main_text, "string", "html"))


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    parts, prev_block = [], None
    for node in _Page(parse(html)).article_text():
        parts += ("" if node.block == prev_block else " "), node.text
        prev_block = node.block
    return " ".join("".join(parts).split())


def composite_text_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute a subtree's characters per tag, penalized for link text and link tags.

    Returns 0 if there is no text. Other zero counts are clamped to 1.
    """
    if not chars:
        return 0.0
    plain_chars, link_chars, tags, link_tags = (
        max(n, 1) for n in (chars - link_chars, link_chars, tags, link_tags)
    )
    base = math.log(chars / plain_chars * link_chars + page_link_ratio * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


class _Page:
    def __init__(self, nodes: list[Node]):
        self.nodes, self.layout = nodes, Layout(nodes)
        self.chars, self.link_chars, tags, self.link_tags = (
            [0] * len(nodes) for _ in range(4)
        )
        for node in nodes[:0:-1]:
            index = node.index
            parent_index = node.parent.index
            is_link = node.is_link() or self.layout.is_furniture[index]
            self.chars[index] += len(" ".join(node.text.split()))
            if is_link:
                self.link_chars[index] = self.chars[index]
            self.chars[parent_index] += self.chars[index]
            self.link_chars[parent_index] += self.link_chars[index]
            if node.tag:
                tags[parent_index] += tags[index] + 1
                self.link_tags[parent_index] += self.link_tags[index] + is_link

        link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        counts = zip(self.chars, self.link_chars, tags, self.link_tags)
        self.density = [
            composite_text_density(*node_counts, link_ratio) for node_counts in counts
        ]
        self.density_sum = [0.0] * len(nodes)
        for node in nodes[1:]:
            weight = SUSPECT_WEIGHT if self.layout.suspects[node.parent.index] else 1
            self.density_sum[node.parent.index] += weight * self.density[node.index]

    def article_text(self) -> Iterator[Node]:
        """Yield the selected subtrees' text nodes in document order, or nothing if the page has only link text."""
        if self.link_chars[0] == self.chars[0]:
            return
        densest = self._densest_inside()
        path = [densest[0], *densest[0].ancestors()]
        threshold = min(self.density[node.index] for node in path)
        position = 0
        # An <article> element enclosing the densest subtree defines the content boundaries.
        for part in [node for node in path if node.tag == "article"][
            -1:
        ] or self._parts(densest, threshold):
            position = max(position, part.index)
            while position < part.stop:
                node = self.nodes[position]
                is_dropped = self.density[position] < threshold and self._is_clutter(
                    node
                )
                if node.text and not is_dropped:
                    yield node
                position = node.stop if is_dropped else position + 1

    def _densest_inside(self) -> list[Node | None]:
        """Find the container with the highest density sum in each node's subtree. Ties go to the first descendant."""
        densest = [
            node if node.tag in CONTAINER_TAGS or not node.parent else None
            for node in self.nodes
        ]
        for node in self.nodes[:0:-1]:
            candidate = densest[node.index]
            best = densest[node.parent.index]
            if candidate and (
                not best
                or self.density_sum[candidate.index] >= self.density_sum[best.index]
            ):
                densest[node.parent.index] = candidate
        return densest

    def _parts(self, densest: list[Node | None], threshold: float) -> list[Node]:
        """Select the densest subtree, its headings and lead, and the densest in each branch meeting the threshold."""
        best = densest[0]
        parts = self._story_parts(densest[0], threshold)
        position = 0
        paragraph_parents = {
            node.parent.index for node in self.nodes if node.tag in PARAGRAPH_TAGS
        }

        def is_content(node: Node) -> bool:
            suspected_boilerplate = self.layout.suspects[node.index]
            has_similar_structure = (
                node.index in paragraph_parents or best.index not in paragraph_parents
            )
            is_large = (
                self.density_sum[node.index]
                >= PART_SHARE * self.density_sum[best.index]
            )
            return (
                has_similar_structure
                and is_large
                and (not suspected_boilerplate or suspected_boilerplate.holds(best))
            )

        while position < len(self.nodes):
            node, candidate, is_dense = (
                self.nodes[position],
                densest[position],
                self.density[position] >= threshold,
            )
            if is_dense and candidate and is_content(candidate):
                parts.append(candidate)
            elif node.parent is best.parent and node.index < best.index:
                if (
                    node.tag in HEADING_TAGS
                    and not self.link_chars[position]
                    or node.tag in PARAGRAPH_TAGS
                    and is_dense
                ):
                    parts.append(node)
            position = position + 1 if is_dense else node.stop
        return sorted(parts, key=lambda part: part.index)

    def _story_parts(self, best: Node, threshold: float) -> list[Node]:
        """Select content from the story container, if it contains or directly precedes the densest subtree.

        An enclosing container is truncated after the last child that continues the article.
        """
        headline = self.layout.headline
        story = self.layout.story
        if not story or not story.holds(best):
            is_lead = (
                story
                and story.parent is best.parent
                and not any(self.chars[story.stop : best.index])
            )
            return [story] if is_lead else []
        children = [
            node
            for node in self.nodes[headline.stop : story.stop]
            if node.parent is story
        ]
        children = [node for node in children if not self._is_links(node)]
        prose_indices = [text_node.index for text_node in self.layout.prose]

        def continues_article(node: Node) -> bool:
            has_prose = bisect_left(prose_indices, node.index) < bisect_left(
                prose_indices, node.stop
            )
            return (
                has_prose
                and self.density[node.index] >= threshold
                or node.tag == best.tag == "section"
            )

        stop = max(
            (node.stop for node in children if continues_article(node)), default=0
        )
        return [headline, *(node for node in children if node.index < stop)]

    def _is_links(self, node: Node) -> bool:
        return (
            node.tag in CONTAINER_TAGS
            and self.link_chars[node.index] >= MENU_LINK_SHARE * self.chars[node.index]
        )

    def _is_clutter(self, node: Node) -> bool:
        """Return whether a node's low density is due to links or boilerplate rather than a table or short line."""
        index = node.index
        is_banner = node.tag == "div" and self.link_chars[index] == self.chars[index]
        return (
            self.layout.is_furniture[index]
            or (self.link_tags[index] > 1 or is_banner)
            and self._is_links(node)
        )
