"""Extract the main text of web pages by composite text density.

Articles have many characters per tag and few links, while boilerplate has the opposite. Each
element gets a density score that captures this. The element with the highest sum of child
densities is the article, and the minimum density on the path from it to the body is the threshold
that other parts of the page must meet. See Sun, Song and Liao, "DOM based content extraction via
text density" (SIGIR 2011).

Tags and names affect the result only through the densities: text in suspected boilerplate (see
:mod:`~tunemart.llm.page_tree`) is counted fully or partly as link text.
"""

import math
from collections import Counter
from collections.abc import Callable, Container

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tunemart.llm.documents import as_bytes
from tunemart.llm.page_tree import HEADING_TAGS, PROSE_TAGS, Node, parse_page

# Minimum fraction of the article's density sum for a separate part of the page to count as content.
# For a similar sibling block of paragraphs, the fraction applies to the article's density instead.
_MIN_PART_SHARE = 0.5
_TABLE_PARTS = ("tbody", "td", "tfoot", "th", "thead", "tr")


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content, replacing any existing one.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Null, empty and boilerplate-only pages yield an empty string. Each page
    is parsed independently and in full, even if it is long, deeply nested, malformed or duplicated.
    """

    @arrow_udf("string")
    def extract_text_udf(documents: pa.Array) -> pa.Array:
        decoded = (html.decode(errors="replace") for html in as_bytes(documents))
        return pa.array(map(_extract_page_text, decoded), pa.string())

    return pages.withColumn(
        "text", extract_text_udf(coalesce(html_column, lit("")).cast("binary"))
    )


def _extract_page_text(html: str) -> str:
    nodes = parse_page(html)
    _count_links(nodes)
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        if node.chars:
            node.density = _composite_density(node, page_link_ratio)
            if node.parent:
                node.parent.density_sum += node.density

    content = _select_content(nodes)
    texts = (node.text if node in content else " " for node in nodes)
    return " ".join("".join(texts).split())


def _count_links(nodes: list[Node]) -> None:
    """Sum tags, links and link text bottom-up, counting boilerplate scores as fractional links."""
    boilerplate_scores = {nodes[0]: 0.0}
    link_nodes = set()
    for node in nodes[1:]:
        boilerplate_scores[node] = max(node.doubt, boilerplate_scores[node.parent])
        if node.tag == "a" or node.parent in link_nodes:
            link_nodes.add(node)
    for node in reversed(nodes[1:]):
        if not node.tag:
            node.link_chars = node.chars * (
                node in link_nodes or boilerplate_scores[node]
            )
        is_tag = bool(node.tag and not node.is_unseen)
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + is_tag
        node.parent.links += node.links + is_tag * (
            node.tag == "a" or boilerplate_scores[node]
        )


def _composite_density(node: Node, page_link_ratio: float) -> float:
    n_tags = max(node.tags, 1)
    inverse_link_ratio = (
        (node.chars + 1) / (node.link_chars + 1) * n_tags / max(node.links, 1)
    )
    link_penalty = (
        node.chars / max(node.chars - node.link_chars, 1) * max(node.link_chars, 1)
    )
    base = math.log(link_penalty + page_link_ratio * node.chars + math.e)
    return node.chars / n_tags * math.log(inverse_link_ratio, base)


def _select_content(nodes: list[Node]) -> set[Node]:
    """Return the nodes that make up the article."""
    densest = max(
        (node for node in nodes if node.is_container), key=lambda node: node.density_sum
    )
    if densest.link_chars >= densest.chars:
        return set()
    path = dict.fromkeys(densest.path_up())
    threshold = min(node.density for node in path)
    leading_headings = _find_leading_headings(nodes)
    root = _expand_to_headline(densest, leading_headings)
    has_headline = leading_headings.get(root) in ("h1", "h2") or root.has_landmark
    min_density_sum = _MIN_PART_SHARE * densest.density_sum

    def is_content(node: Node) -> bool:
        """Apply the threshold only to suspected boilerplate and link-heavy blocks in the article."""
        is_block = node.is_container and not (
            node.tag in _TABLE_PARTS or node.parent.tag in PROSE_TAGS
        )
        is_link_heavy = 2 * node.link_chars > node.chars and not node.has_landmark
        return node.density >= threshold or not (
            node.doubt or is_block and is_link_heavy
        )

    def is_continuation(node: Node) -> bool:
        if node.tag == "h1":
            return not has_headline
        has_paragraphs = any(child.tag == "p" for child in node.children)
        is_dense_prose = (
            has_paragraphs and node.density >= _MIN_PART_SHARE * densest.density
        )
        is_similar = (node.tag, node.names) == (root.tag, root.names) and (
            node.names or is_dense_prose
        )
        if node.parent is root.parent and (node.tag in PROSE_TAGS or is_similar):
            return True
        return (
            node.is_container
            and node.density_sum >= min_density_sum
            and node not in path
        )

    def is_dense(node: Node) -> bool:
        return not node.doubt and (node.density >= threshold or node.has_landmark)

    dense_nodes = _filter_subtrees(nodes, path, is_dense)
    roots = {
        root,
        *filter(is_continuation, dense_nodes),
        *_find_unwrapped_parts(nodes, dense_nodes, path, min_density_sum),
    }
    return set(_filter_subtrees(nodes, roots, is_content))


def _find_leading_headings(nodes: list[Node]) -> dict[Node, str]:
    """Map each node whose non-boilerplate text starts with a heading to that heading's tag."""
    leading_headings: dict[Node, str] = {}
    for node in reversed(nodes):
        non_boilerplate = (child for child in node.children if not child.doubt)
        candidates = (
            child
            for child in non_boilerplate
            if child.link_chars < child.chars or child in leading_headings
        )
        if heading := (
            node.tag
            if node.tag in HEADING_TAGS
            else leading_headings.get(next(candidates, None))
        ):
            leading_headings[node] = heading
    return leading_headings


def _expand_to_headline(densest: Node, leading_headings: dict[Node, str]) -> Node:
    """Expand the densest element to the whole article if it is only the body or a section.

    Use the enclosing ``article`` element, or else the nearest ancestor that starts with a
    higher-level heading and has no navigation menu before the densest element.
    """
    for node in densest.path_up():
        if node.tag == "article":
            return node
    heading_level = leading_headings.get(densest, "h7")
    current = densest
    while (parent := current.parent) and parent.parent:
        preceding_siblings = parent.children[: parent.children.index(current)]
        if any(
            node.links > 2 and 2 * node.link_chars > node.chars
            for node in preceding_siblings
        ):
            break
        if leading_headings.get(parent, heading_level) < heading_level:
            return parent
        current = parent
    return densest


def _find_unwrapped_parts(
    nodes: list[Node],
    dense_nodes: list[Node],
    path: Container[Node],
    min_density_sum: float,
) -> list[Node]:
    """Return content nodes that are direct children of a path element, with no own container.

    Each element's prose blocks are scored as one group, and its inline text as another.
    """

    def is_unwrapped(node: Node) -> bool:
        is_path_child = node.parent in path and node not in path and not node.doubt
        return is_path_child and not node.is_container and node.tag != "h1"

    def group_key(node: Node) -> tuple[Node, bool]:
        return node.parent, node.tag in PROSE_TAGS

    density_sums: Counter[tuple[Node, bool]] = Counter()
    for node in filter(is_unwrapped, dense_nodes):
        density_sums[group_key(node)] += node.density
    return [
        node
        for node in filter(is_unwrapped, nodes)
        if density_sums[group_key(node)] >= min_density_sum
    ]


def _filter_subtrees(
    nodes: list[Node], roots: Container[Node], predicate: Callable[[Node], bool]
) -> list[Node]:
    """Return the roots and their descendants, pruning subtrees at nodes that fail ``predicate``."""
    reachable: dict[Node, None] = {}
    for node in nodes:
        if node in roots or (node.parent in reachable and predicate(node)):
            reachable[node] = None
    return list(reachable)
