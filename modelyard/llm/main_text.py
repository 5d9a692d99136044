"""Main text extraction by composite text density (Sun, Song and Liao, "DOM Based Content Extraction", 2011).

Content has many characters per tag and few links, and each node gets a density score that reflects this. The container
with the largest sum of child densities is the article's main container. The minimum density on the path from the body
to that container is the threshold: sibling blocks must meet it to be included, and link lists and trailing groups of
blocks must meet it to be retained.

Markup hints never remove content before it is measured. They break near ties between candidate containers, prevent a
long comment thread from outranking the article it follows, and raise the threshold for blocks marked as boilerplate.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column

from modelyard.functions.columns import ColumnLike
from modelyard.llm.columns import text_or_empty
from modelyard.llm.html_hints import (
    FURNITURE_TAG,
    HEADER,
    HEADING_TAGS,
    HIDDEN,
    PLAIN,
    parse_attributes,
    hint_of,
)
from modelyard.llm.html_tree import BLOCK_TAGS, Element, parse
from modelyard.llm.tasks import sliced_udf

CONTAINER_TAGS = frozenset(
    ["article", "body", "center", "div", "form", "main", "section", "td"]
)
GROUP_TAGS = frozenset(["div", "ol", "section", "ul"])
# Article elements that naturally have low text density.
DISPLAY_TAGS = frozenset(["blockquote", "dl", "figure", "ol", "pre", "table", "ul"])
# The page region an element belongs to according to the markup, in ascending content priority.
IN_FURNITURE, UNDECLARED, IN_MAIN, IN_ARTICLE = range(4)
# Density sums count as a near tie if they differ by less than the density of a plain paragraph of this length.
PARAGRAPH_CHARS = 400
MAX_BYLINE_CHARS = 60
# A subtree is significant if its density sum is at least this fraction of the top candidate's.
MIN_PART_SHARE = 0.1
MAX_CACHED_TAGS = 4_096


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_share: float
) -> float:
    """Compute characters per tag, boosted for non-link text, penalised for links and scaled by the page link ratio."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    non_link_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    links = max(links, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_share * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / links, base)


class Node(Element):
    """A DOM element annotated with counts and densities of its visible text.

    Attributes:
        lines: Number of blocks in the subtree that have their own text.
        first_text: The element that directly contains the first text.
        standing: Content priority of the node's page region, according to the markup.
    """

    chars = loose_chars = tags = link_chars = links = lines = signed_chars = (
        signed_children
    ) = 0
    density = density_sum = 0.0
    hint, standing = PLAIN, UNDECLARED
    has_line = has_title = has_display = opens_with_heading = False
    first_text: "Node | None" = None

    def count(self) -> None:
        """Aggregate the counts for this subtree. The children must already have been counted."""
        for child in self.children:
            if isinstance(child, str):
                self.loose_chars += (size := len(child.strip()))
                self.first_text = self.first_text or (self if size else None)
            elif child.hint != HIDDEN:
                self._include(child)
        self.chars += self.loose_chars
        self.link_chars = self.chars if self.tag == "a" else self.link_chars
        self.has_line |= self.loose_chars > 0
        self.lines += self.has_line and self.tag in BLOCK_TAGS
        self.has_title |= self.tag == "h1"
        self.has_display |= self.tag in DISPLAY_TAGS
        self.opens_with_heading |= self.tag in HEADING_TAGS

    def _include(self, child: "Node") -> None:
        if child.chars and not self.first_text:
            self.first_text, self.opens_with_heading = (
                child.first_text,
                child.opens_with_heading,
            )
        self.chars, self.link_chars = (
            self.chars + child.chars,
            self.link_chars + child.link_chars,
        )
        self.tags, self.links = self.tags + child.tags + 1, self.links + child.links + (
            child.tag == "a"
        )
        self.lines += child.lines
        self.has_line |= child.has_line and child.tag not in BLOCK_TAGS
        self.has_title, self.has_display = (
            self.has_title or child.has_title,
            self.has_display or child.has_display,
        )
        if child.is_signed:
            self.signed_chars, self.signed_children = (
                self.signed_chars + child.chars,
                self.signed_children + 1,
            )

    @property
    def is_signed(self) -> bool:
        """Whether the node looks like a user comment: a short, marked-up byline followed by text."""
        byline = self.first_text
        if (
            self.lines < 2
            or self.opens_with_heading
            or self.has_title
            or byline.chars > MAX_BYLINE_CHARS
        ):
            return False
        return (
            byline.tag == "a"
            if self.tag == "li"
            else self.tag in CONTAINER_TAGS and byline.tag not in BLOCK_TAGS
        )

    @property
    def is_thread(self) -> bool:
        """Whether the node looks like a comment thread: no title, and most text in multiple comment-like children."""
        return (
            self.signed_children > 1
            and self.signed_chars > 0.9 * self.chars
            and not self.has_title
        )

    def path(self) -> list["Node"]:
        """Return the node and its ancestors up to the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


def _content_priority(node: Node) -> int:
    if node.tag == "article" and node.has_title:
        return IN_ARTICLE
    if node.tag == "main":
        return IN_MAIN
    is_content_header = node.hint == HEADER and (
        node.parent.standing >= IN_MAIN or node.parent.tag == "article"
    )
    return (
        node.parent.standing
        if (node.hint == PLAIN or is_content_header) and not node.is_thread
        else IN_FURNITURE
    )


def measure(
    html: str, hints: Callable[[str, str], int] = hint_of
) -> tuple[list[Node], float]:
    """Return a page's visible nodes with their densities, in document order, and the density of a plain paragraph."""
    body, *descendants = parse(html, Node)
    for node in descendants:
        node.hint = (
            HIDDEN if node.parent.hint == HIDDEN else hints(node.tag, node.attributes)
        )
    nodes = [body, *(node for node in descendants if node.hint != HIDDEN)]
    for node in reversed(nodes):
        node.count()
    link_share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.links, link_share
        )
        node.density_sum = (
            composite_density(node.loose_chars, 1, 0, 0, link_share)
            if node.loose_chars
            else 0.0
        )
        if node.parent:
            node.parent.density_sum += node.density
            node.standing = _content_priority(node)
    return nodes, composite_density(PARAGRAPH_CHARS, 1, 0, 0, link_share)


def _find_main_container(nodes: list[Node], paragraph_density: float) -> Node:
    """Return the innermost container with the largest density sum, unless the markup favours a close candidate."""
    containers = [node for node in reversed(nodes) if node.tag in CONTAINER_TAGS]
    densest = max(containers, key=lambda node: node.density_sum)
    densest_path = set(densest.path())

    def is_candidate(node: Node) -> bool:
        if node in densest_path:
            return densest.density_sum < paragraph_density
        is_significant = node.density_sum >= max(
            paragraph_density, MIN_PART_SHARE * densest.density_sum
        )
        is_preferred = node.standing > densest.standing and (
            node.number < densest.number or node.standing >= IN_MAIN
        )
        return (
            is_significant and is_preferred
        ) or node.density_sum + paragraph_density > densest.density_sum

    def markup_score(node: Node) -> tuple[int, bool]:
        return (
            node.standing,
            node.has_title and node.opens_with_heading and node.lines > 1,
        )

    candidates = [
        node
        for node in containers
        if markup_score(node) > markup_score(densest) and is_candidate(node)
    ]
    return max(
        candidates, key=lambda node: (node.standing, node.density_sum), default=densest
    )


class _Article:
    """Selects article blocks using a page's main container (``heart``) and the density thresholds derived from it."""

    def __init__(self, nodes: list[Node], paragraph_density: float):
        self.heart = _find_main_container(nodes, paragraph_density)
        self.path = set(self.heart.path())
        self.threshold = min(node.density for node in self.path)
        self.prose = max(
            [
                self.heart.density,
                *(
                    child.density
                    for child in self.heart.children
                    if isinstance(child, Node)
                ),
            ]
        )
        self.furniture_threshold = max(self.prose, paragraph_density)

    def _is_doubted(self, node: Node) -> bool:
        """Return whether the markup suggests that a block is boilerplate rather than main content."""
        if node is self.heart:
            return False
        reference_node = self.heart if node.parent in self.path else node.parent
        return (
            node.standing < reference_node.standing
            or node.is_thread
            or node.hint not in (PLAIN, HEADER)
        )

    def _is_left_out(self, node: Node) -> bool:
        if self._is_doubted(node):
            return (
                node.hint in (HIDDEN, FURNITURE_TAG)
                or node.density < self.furniture_threshold
            )
        is_list = node.tag in GROUP_TAGS or (node.tag in BLOCK_TAGS and node.links > 1)
        return (
            is_list
            and 2 * node.link_chars > node.chars
            and node.density <= self.threshold
        )

    def _joins(self, sibling: Node, part: Node) -> bool:
        """Return whether a sibling of ``part`` belongs in the article as a heading, paragraph or additional part."""
        if sibling.tag in HEADING_TAGS or (
            sibling.has_title and not part.has_title and sibling.number < part.number
        ):
            return True
        if sibling.tag not in CONTAINER_TAGS or self._is_doubted(sibling):
            return sibling.density >= self.threshold
        signatures = {
            (node.tag, parse_attributes(node.attributes).get("class"))
            for node in (sibling, part)
        }
        is_part = sibling.lines > 1 or (
            sibling.tags > 0
            and (len(signatures) == 1 or 2 * sibling.density >= self.prose)
        )
        is_dense = sibling.density >= self.threshold or not sibling.links
        return (
            is_part
            and is_dense
            and sibling.density_sum >= MIN_PART_SHARE * self.heart.density_sum
        )

    def _parts(self) -> list[Node]:
        """Return the main container and its qualifying siblings, in document order.

        Inside an article element, the siblings of its ancestors are also considered.
        """
        parts = [self.heart]
        for part in self.heart.path()[:-1]:
            siblings = [
                child
                for child in part.parent.children
                if isinstance(child, Node) and child.chars and child is not part
            ]
            parts += [sibling for sibling in siblings if self._joins(sibling, part)]
            if siblings and not (
                part.parent.parent and part.parent.parent.standing == IN_ARTICLE
            ):
                break
        return sorted(parts, key=lambda node: node.number)

    def _is_appendix(self, node: Node) -> bool:
        """Return whether a block that follows the article text is trailing boilerplate, such as a comment."""
        if node is self.heart or self._is_doubted(node) or self._is_left_out(node):
            return node is not self.heart
        if node.is_signed and (
            node.first_text.tag == "a" or node.parent.signed_children > 1
        ):
            return 2 * node.density < self.prose
        is_flat_section = node.opens_with_heading and node.tags < 2 * node.lines
        is_group = (
            node.tag in CONTAINER_TAGS
            and node.lines > 1
            and not (node.has_display or is_flat_section)
        )
        return is_group and node.density < self.threshold

    def _appendices(self, parts: list[Node]) -> set[Node]:
        """Scan backwards from the end to collect trailing boilerplate blocks and their headings."""
        stack, trailing_nodes = list(parts), set()
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                if node.strip():
                    break
            elif node.chars and (
                self._is_appendix(node)
                or (trailing_nodes and node.tag in HEADING_TAGS - {"h1"})
            ):
                trailing_nodes.add(node)
            elif node.chars:
                stack += node.children
        return trailing_nodes

    def blocks(self) -> Iterator[str]:
        """Yield the raw text of each block in the article."""
        parts = self._parts()
        stack = [None, *reversed(parts)]
        trailing_nodes = self._appendices(parts)
        fragments = []
        while stack:
            node = stack.pop()
            if node is None:
                yield "".join(fragments)
                fragments = []
            elif isinstance(node, str):
                fragments.append(node)
            else:
                children = (
                    ()
                    if node in trailing_nodes or self._is_left_out(node)
                    else reversed(node.children)
                )
                stack += [None, *children, None] if node.tag in BLOCK_TAGS else children


def article_of(html: str, hints: Callable[[str, str], int] = hint_of) -> str:
    """Extract the main text of a single page. See ``main_text``."""
    return "\n".join(
        filter(
            None,
            (
                " ".join(block.split())
                for block in _Article(*measure(html, hints)).blocks()
            ),
        )
    )


def _extract_articles(pages: pa.Array) -> pa.Array:
    hints = lru_cache(MAX_CACHED_TAGS)(hint_of)
    return pa.array(
        [article_of(html, hints) for html in pages.to_pylist()], pa.string()
    )


def main_text(html: ColumnLike) -> Column:
    """Extract a page's article text, one block per line, with character references decoded and whitespace normalised.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts, hidden elements and user comments are
    removed. A line break ends a block. Malformed or truncated HTML is parsed on a best-effort basis, plain text is
    treated as the article, and a null page or one without an article returns an empty string. Ties for the main
    container go to the last, innermost subtree. Rows are processed independently, so there is no shuffle and empty
    input gives empty output. Each page is parsed in full, in time and memory linear in its length.
    """
    return sliced_udf(_extract_articles, "string")(text_or_empty(html))
