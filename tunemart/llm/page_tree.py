"""Parse a web page into a node tree and score each node as boilerplate based on its markup.

The boilerplate score, ``doubt``, ranges from 0 to 1. No nodes are removed based on it here:
:mod:`~tunemart.llm.html_extraction` counts that fraction of a node's text as link text when
computing densities.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories: void elements, elements whose text is ignored, inline elements, prose blocks,
# elements peripheral to an article, and likely boilerplate that may still wrap an article.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set("blockquote caption dd dt figcaption li p pre".split())
_PERIPHERAL_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_TAGS = _PERIPHERAL_TAGS | {"form", "header"}

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th"), "a": ("a",)}

# Keywords in a class, id or role. Ambiguous words indicate boilerplate only alone or with layout
# words ("related-posts", but not "related-work"). Qualifiers indicate a state or topic instead.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alertdialog breadcrumb breadcrumbs "
    "contentinfo footer masthead nav navbar newsletter pagination popup promo sidebar sponsor "
    "sponsored subscribe toolbar widget".split()
)
_AMBIGUOUS_WORDS = (
    "alert banner comment complementary consent cookie dialog header menu modal navigation notice "
    "related replies reply share social"
).split()
_LAYOUT_WORDS = (
    "area article bar block body bottom box button container content form icon inner item left "
    "link list main media page panel post primary reader right section site stories text thread "
    "top user wrapper wrap"
).split()
_QUALIFIER_WORDS = set("category has is no tag topic with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_NAME_PATTERN = re.compile(
    "(?:(?:{0})s?)*+(?:{1})s?(?:(?:{0}|{1})s?)*+".format(
        "|".join(_LAYOUT_WORDS), "|".join(_AMBIGUOUS_WORDS)
    )
)
_COMMENTS_PATTERN = r"(?:comments?|replies|responses?|thoughts? on .*|kommentare?|comm?enta\w+|commenti)"
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"(\d+ |one |no |leave a )?(?:readers?'? )?(?:{_COMMENTS_PATTERN}|reply)( \(?\d+\)?| (?:on|to) .*)?:?"
)
_AUTHOR_PATTERN = re.compile(r"[^\s?]+(?: [^\s?]+){0,2}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Scores for a node that is named like boilerplate but appears to wrap the article, and for
# non-prose text before the headline. Regular boilerplate and comments score 1.
_WRAPPER_DOUBT, _NOTICE_DOUBT = 0.2, 0.95


@dataclass(eq=False, slots=True)
class Node:
    """An HTML element, or a text node if ``text`` is set. Counts include all descendants."""

    tag: str
    parent: "Node | None"
    text: str = ""
    names: str = ""
    children: list["Node"] = field(default_factory=list)
    doubt: float = 0.0
    is_comment: bool = False
    is_unseen: bool = False
    has_landmark: bool = False
    has_prose: bool = False
    chars: int = 0
    link_chars: float = 0.0
    tags: int = 0
    links: float = 0.0
    density: float = 0.0
    density_sum: float = 0.0

    def path_up(self) -> Iterator["Node"]:
        """Yield this node and its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent

    @property
    def is_block(self) -> bool:
        return bool(self.tag) and self.tag not in _INLINE_TAGS

    @property
    def is_container(self) -> bool:
        return self.is_block and self.tag not in PROSE_TAGS


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, body first. ``children`` omits nodes without text."""
    builder = _TreeBuilder()
    # Python's parser rejects unknown marked sections, whereas browsers skip them as comments.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.has_landmark |= node.has_landmark
        node.parent.has_prose |= node.has_prose or node.tag in PROSE_TAGS
    for node in nodes[1:]:
        if node.chars:
            node.parent.children.append(node)
    _flag_comments(nodes)
    _unflag_content_wrappers(nodes)
    _flag_notices(nodes)
    return nodes


class _TreeBuilder(HTMLParser):
    """Collects nodes in document order, implicitly closing elements as a browser would."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._current = self.nodes[0]
        self._open: Counter[str] = Counter()
        self._at_block_edge = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._at_block_edge = True
            if tag not in _VOID_TAGS and (
                self._current.tag == "p" or not self._current.is_unseen
            ):
                self.handle_endtag("p")
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._current.tag)
        if tag not in _VOID_TAGS:
            self._current = self._element(
                tag, {name: value or "" for name, value in attrs}
            )
            self.nodes.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._at_block_edge |= tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            text = f" {data}" if self._at_block_edge else data
            self.nodes.append(Node("", self._current, text, chars=len(data.strip())))
            self._at_block_edge = self._at_block_edge and data.isspace()

    def _element(self, tag: str, attributes: dict[str, str]) -> Node:
        node = Node(tag, self._current, has_landmark=tag in ("h1", "main"))
        node.is_unseen = tag in _NON_TEXT_TAGS or self._current.is_unseen
        boilerplate_hints = [tag] if tag in _BOILERPLATE_TAGS else []
        if attributes:
            node.names = attributes.get("class", "")
            names = (
                f"{node.names} {attributes.get('id', '')} {attributes.get('role', '')}"
            )
            boilerplate_hints += [
                x.lower()
                for x in names.split()
                if node.is_block and _is_boilerplate_name(x)
            ]
            has_hidden_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            node.is_unseen |= "hidden" in attributes or bool(has_hidden_style)
        if boilerplate_hints:
            in_content_section = any(
                self._open[ancestor] for ancestor in ("article", "main", "section")
            )
            node.doubt = float(
                not (
                    in_content_section
                    and all("header" in name for name in boilerplate_hints)
                )
            )
            node.is_comment = any(
                "comment" in name or "repl" in name for name in boilerplate_hints
            )
        return node


def _is_boilerplate_name(name: str) -> bool:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    has_keyword = _BOILERPLATE_WORDS.intersection(
        words
    ) or _BOILERPLATE_NAME_PATTERN.fullmatch("".join(words))
    return bool(has_keyword) and _QUALIFIER_WORDS.isdisjoint(words)


def _flag_comments(nodes: list[Node]) -> None:
    """Flag user comments by structure: a comments heading, nested articles or author bylines."""
    byline_styles: dict[Node, str] = {}
    for node in reversed(nodes):
        if node.children:
            first_child = node.children[0]
            if node.tag in ("a", "b", "cite", "strong") and _AUTHOR_PATTERN.fullmatch(
                first_child.text.strip()
            ):
                byline_styles[node] = "link" if node.tag == "a" else "bold"
            elif node.tag == "p" and byline_styles.get(first_child) == "bold":
                byline_styles[node] = "paragraph"
            elif first_child in byline_styles and (
                node.tag not in PROSE_TAGS or node.tag == "li"
            ):
                byline_styles[node] = byline_styles[first_child]

    n_paragraphs, article_nodes = 0, set()
    for node in nodes:
        n_paragraphs += node.tag == "p"
        if node.parent in article_nodes or _is_prose_with_heading(node):
            article_nodes.add(node)
        if node.children and node.is_container:
            comments = _find_comments_under_heading(node)
            if node in article_nodes and any(
                x.tag == "article" for x in (node, node.parent or node)
            ):
                comments += [child for child in node.children if child.tag == "article"]
            if n_paragraphs or node.has_prose:
                follows_article = n_paragraphs > 1 and node not in article_nodes
                comments += _find_comments_by_author(
                    node, byline_styles, follows_article
                )
            for comment in comments:
                comment.doubt, comment.is_comment = 1.0, True


def _is_prose_with_heading(node: Node) -> bool:
    tags = {child.tag for child in node.children}
    return "p" in tags and not tags.isdisjoint(("h1", "h2", "header"))


def _find_comments_under_heading(parent: Node) -> list[Node]:
    """Return the children from a heading such as "3 Comments" onward.

    The heading is ignored if another of the same or a higher level follows it.
    """
    top_heading_tag = "h7"
    for index, child in reversed(list(enumerate(parent.children))):
        if child.tag in HEADING_TAGS and child.tag < top_heading_tag:
            top_heading_tag = child.tag
            fragments = (
                inner.text
                for part in child.children
                for inner in (part, *part.children)
            )
            title = " ".join("".join(fragments).lower().split())
            match = _COMMENTS_HEADING_PATTERN.fullmatch(title)
            has_count = match and (match[1] or title.rstrip("):")[-1].isdigit())
            ends_with_comments = match and title.rstrip(":").endswith("comments")
            if child.tag != "h1" and (has_count or ends_with_comments):
                return parent.children[index:]
    return []


def _find_comments_by_author(
    parent: Node, byline_styles: dict[Node, str], follows_article: bool
) -> list[Node]:
    """Return the trailing children if they form a thread of blocks that start with an author name.

    Article paragraphs and plain list items can also start with bold text, so they only count as
    comments when they follow the article.
    """
    candidates = []
    for child in reversed(parent.children):
        is_standalone_block = (
            child.tag in ("article", "div", "section") or child.has_prose
        )
        is_ambiguous = (
            byline_styles.get(child) == "paragraph" or not is_standalone_block
        )
        if (
            child in byline_styles
            and child.is_block
            and (follows_article or not is_ambiguous)
        ):
            candidates.append(child)
        elif not child.doubt:
            break
    is_thread = not any(
        child.has_landmark or _is_prose_with_heading(child) for child in candidates
    )
    return (
        candidates
        if is_thread and len({child.tag for child in candidates}) < len(candidates)
        else []
    )


def _unflag_content_wrappers(nodes: list[Node]) -> None:
    """Lower the boilerplate score of flagged nodes that may hold the article.

    Regardless of its name, a node with more prose than all unflagged content may be the article.
    """
    unflagged_chars: Counter[Node] = Counter()
    for node in reversed(nodes[1:]):
        if not node.doubt and node.tag != "a":
            unflagged_chars[node.parent] += (
                unflagged_chars[node] if node.tag else node.chars
            )
    total_unflagged = unflagged_chars[nodes[0]]
    content_chars = Counter[Node]()
    for node in reversed(nodes[1:]):
        if (
            node.doubt
            and node.has_landmark
            and 2 * content_chars[node] > nodes[0].chars
        ):
            node.doubt = 0.0
        elif (
            node.tag == "header"
            and node.parent.parent
            and _is_prose_with_heading(node.parent)
        ):
            node.doubt = 0.0
        elif node.doubt and node.has_prose and content_chars[node] > total_unflagged:
            is_always_boilerplate = node.is_comment or node.tag in _PERIPHERAL_TAGS
            node.doubt = node.doubt if is_always_boilerplate else _WRAPPER_DOUBT
        if node.doubt < 1 and node.tag != "a":
            content_chars[node.parent] += (
                content_chars[node] if node.tag else node.chars
            )


def _flag_notices(nodes: list[Node]) -> None:
    """Flag non-prose blocks before the headline of a paragraph-based article as notices."""
    non_prose_blocks = []
    for node in nodes[1:]:
        if node.has_landmark and _is_prose_with_heading(node):
            for block in non_prose_blocks:
                block.doubt = max(block.doubt, _NOTICE_DOUBT)
            return
        if node.is_container and not node.has_prose:
            non_prose_blocks.append(node)
