"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Each task parses its pages into DOM trees, computes every node's link-adjusted characters per tag, and selects the
subtree whose children have the highest total density. No shuffle is required.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Density sum multipliers: a penalty inside suspected boilerplate, and a boost inside <article> or <main>.
_HINT_PENALTY_FACTOR = 0.25
_ARTICLE_BOOST_FACTOR = 2.0

# HTML tags grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = frozenset("dl ol table ul".split())
_ENTRY_TAGS = frozenset("article div li ol ul".split())
_LINE_BREAK_TAGS = frozenset(
    "address blockquote br caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li p"
    " pre summary tbody tfoot th thead tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _LIST_TAGS | _LINE_BREAK_TAGS | _BOILERPLATE_TAGS
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROOT_TAGS = frozenset(["html", "head", "body"])

# Rules for omitted end tags: start tag -> (open tags it closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs footer masthead modal nav navbar newsletter"
    " pager pagination popup promo sidebar signup sponsored subscribe".split()
)
# These are also common words, so they only count as the last keyword: "cookie-notice" matches, "related-work" doesn't.
_BOILERPLATE_NOUNS = frozenset(
    "advertising consent cookie cookies copyright menu navigation notice related share sharing social sponsor".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies reply".split())
# Ambiguous keywords that can indicate either user comments or a section of the article.
_DISCUSSION_WORDS = frozenset(
    "conversation discussion feedback reactions responses thread".split()
)
# Layout suffixes only describe the container type. Modifier prefixes describe a property, as in "has-sidebar".
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form icons inner item items left link"
    " links list panel posts right section slot stories text top unit widget wrap wrapper".split()
)
_MODIFIER_WORDS = frozenset(
    "cat category has is layout no show tag topic type with without".split()
)
_LEGAL_NOTICE_PATTERN = re.compile(
    "\N{COPYRIGHT SIGN}|all rights reserved", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


# HTML parsing


class _BlockLabel(Enum):
    """Classification of a block based on its tag, role, class or id.

    ``FURNITURE`` is boilerplate, and ``TALK`` is a discussion block that may or may not hold user comments.
    ``HINT`` is a weak signal, such as a boilerplate keyword inside a longer name.
    """

    NONE = auto()
    HINT = auto()
    TALK = auto()
    FURNITURE = auto()
    COMMENTS = auto()


def _extract_name_keywords(name: str) -> list[str]:
    """Return the keywords in a class name or id that describe the element's purpose."""
    tokens = [
        token
        for token in map(str.lower, _NAME_TOKEN_PATTERN.findall(name))
        if token not in _LAYOUT_WORDS
    ]
    return tokens if _MODIFIER_WORDS.isdisjoint(tokens[:-1]) else []


def _classify_block(
    tag: str, attributes: dict[str, str], in_article: bool
) -> _BlockLabel:
    """Classify a block by its tag, role, class and id.

    Heading, paragraph and multi-keyword section ids are ignored because they are usually generated from the text.
    """
    names = attributes["class"].split()
    if tag not in _LINE_BREAK_TAGS and (
        tag != "section" or len(_extract_name_keywords(attributes["id"])) == 1
    ):
        names.append(attributes["id"])
    words = {word for name in names for word in _extract_name_keywords(name)}
    nouns = {
        tag,
        *(word for name in names for word in _extract_name_keywords(name)[-1:]),
    }
    if nouns & _COMMENT_WORDS:
        return _BlockLabel.COMMENTS
    tag_matches = (
        not (in_article or words & _ARTICLE_WORDS)
        if "header" in nouns
        else tag in _BOILERPLATE_TAGS
    )
    if (
        tag_matches
        or attributes["role"] in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
        or nouns & _BOILERPLATE_NOUNS
    ):
        return _BlockLabel.FURNITURE
    if nouns & _DISCUSSION_WORDS:
        return (
            _BlockLabel.TALK
            if in_article or "section" in (tag, *names)
            else _BlockLabel.COMMENTS
        )
    return (
        _BlockLabel.HINT
        if words & _BOILERPLATE_NOUNS or words & _COMMENT_WORDS
        else _BlockLabel.NONE
    )


@dataclass(slots=True, eq=False)
class _Node:
    """An element, or a text node if ``tag`` is None. Its subtree is the slice ``start:end`` of the page's node list."""

    tag: str | None
    parent: "_Node | None" = field(repr=False)
    start: int
    end: int
    text: str = ""
    in_link: bool = False
    mark: _BlockLabel = _BlockLabel.NONE


class _TreeBuilder(HTMLParser):
    """Build a DOM tree from ``HTMLParser`` events, implicitly closing unclosed elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("body", None, 0, 1)]
        # Stack of open elements. Hidden elements and their descendants are pushed without a node.
        self._open: list[tuple[str, _Node | None]] = [("body", self.nodes[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of the tags, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node = self._open.pop()
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self._block_depths.pop()
            if node:
                node.end = len(self.nodes)

    def _close_implied(self, tag: str) -> None:
        if (
            tag in _BLOCK_TAGS
            and self._depths["p"]
            and self._depth_of("p") > self._depth_of(*_INVISIBLE_TAGS)
        ):
            self.close_from(self._depth_of("p"))
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES[tag]
            if self._depth_of(*tags_to_close) > self._depth_of(*scope_tags):
                self.close_from(self._depth_of(*tags_to_close))

    def _add(self, tag: str | None, **node_fields) -> _Node:
        parent, start = self._open[-1][1], len(self.nodes)
        self.nodes.append(_Node(tag, parent, start, start + 1, **node_fields))
        self.nodes[-1].in_link |= parent.in_link
        return self.nodes[-1]

    def handle_starttag(self, tag, attrs):
        if tag in _ROOT_TAGS:
            return
        self._close_implied(tag)
        attributes = defaultdict(str, ((name, value or "") for name, value in attrs))
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        node = None
        if self._open[-1][1] and not is_hidden:
            node = self._add(tag, in_link=tag == "a" and "href" in attributes)
            # In HTML, a nested <article> holds related content, such as a user comment.
            if tag == "article" and self._depths["article"]:
                node.mark = _BlockLabel.FURNITURE
            elif tag in _BOILERPLATE_TAGS or (attrs and tag in _BLOCK_TAGS):
                node.mark = _classify_block(
                    tag, attributes, in_article=self._depth_of(*_ARTICLE_TAGS) > 0
                )
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            if tag in _BLOCK_TAGS:
                self._block_depths.append(len(self._open))
            self._open.append((tag, node))

    def handle_endtag(self, tag):
        depth = self._depth_of(tag)
        # A misnested inline end tag must not close blocks that were opened inside that element.
        if depth and (
            tag in _BLOCK_TAGS
            or tag in _INVISIBLE_TAGS
            or depth > self._block_depths[-1]
        ):
            self.close_from(depth)

    def handle_data(self, data):
        if self._open[-1][1]:
            self._add(None, text=data)

    def parse_marked_section(self, i, report=1):
        # Treat "<![...>" as a comment, as browsers do; the base class raises on unknown marked sections.
        return self.parse_bogus_comment(i)


def _parse_html(html: str) -> list[_Node]:
    """Return a page's visible nodes in document order, body first. Accepts any input and any nesting depth."""
    builder = _TreeBuilder()
    # Replace oversized numeric character references: they are invalid, and int() rejects thousands of digits.
    builder.feed(
        re.sub(
            "&#[0-9]{100,};?",
            "\N{REPLACEMENT CHARACTER}",
            html.removeprefix("\N{BYTE ORDER MARK}"),
        )
    )
    builder.close()
    builder.close_from(1)
    builder.nodes[0].end = len(builder.nodes)
    return builder.nodes


# Density scoring and article selection


@dataclass(slots=True)
class _SubtreeStats:
    """Aggregated counts and density scores for a subtree."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    paragraphs: int = 0
    headings: int = 0
    line_breaks: int = 0
    opens_with_link: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    weight: float = 1.0
    is_declared: bool = False

    @property
    def is_mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars


def _compute_subtree_stats(nodes: list[_Node]) -> list[_SubtreeStats]:
    subtree_stats = [_SubtreeStats() for _ in nodes]
    for node in reversed(nodes[1:]):
        stats = subtree_stats[node.start]
        parent_stats = subtree_stats[node.parent.start]
        if node.tag is None:
            stats.chars = len(node.text.strip())
            stats.link_chars = stats.chars * node.in_link
            stats.opens_with_link = node.in_link
        if stats.chars:
            stats.paragraphs += node.tag == "p"
            stats.headings += node.tag in _HEADING_TAGS
            parent_stats.opens_with_link = stats.opens_with_link
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.tags += stats.tags + (node.tag is not None)
        parent_stats.link_tags += stats.link_tags + (node.tag == "a" and node.in_link)
        parent_stats.paragraphs += stats.paragraphs
        parent_stats.headings += stats.headings
        parent_stats.line_breaks += stats.line_breaks + (node.tag == "br")
    return subtree_stats


def _composite_density(stats: _SubtreeStats, body: _SubtreeStats) -> float:
    """Return characters per tag, weighted by how much rarer links are in the subtree than in the whole page."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    link_tags = max(stats.link_tags, 1)
    link_chars = max(stats.link_chars, 1)
    link_penalty = (
        stats.chars / max(stats.chars - stats.link_chars, 1) * link_chars
        + body.link_chars / body.chars * stats.chars
    )
    return (
        stats.chars
        / tags
        * math.log(
            stats.chars / link_chars * tags / link_tags, math.log(link_penalty + math.e)
        )
    )


class _ScoredPage:
    """A parsed page with each node's density, sum of child densities and label-based weight."""

    def __init__(self, html: str):
        self._nodes = _parse_html(html)
        self._tallies = _compute_subtree_stats(self._nodes)
        self._headline_at = next(
            (node.start for node in self._nodes if node.tag == "h1"), -1
        )
        for stats in self._tallies:
            stats.density = _composite_density(stats, self._tallies[0])
        for node in self._nodes[1:]:
            stats = self._of(node)
            parent_stats = self._of(node.parent)
            if node.tag in _CONTAINER_TAGS or node.tag in _LIST_TAGS:
                node.mark = self._mark_by_shape(node)
            weight = self._weight_of(node)
            parent_stats.density_sum += weight * stats.density
            stats.weight, stats.is_declared = (
                min(weight, parent_stats.weight),
                parent_stats.is_declared or node.tag in _ARTICLE_TAGS,
            )

    def _of(self, node: _Node) -> _SubtreeStats:
        return self._tallies[node.start]

    def _walk(
        self, root: _Node, should_skip: Callable[[_Node], bool]
    ) -> Iterator[_Node]:
        """Yield the subtree in document order, pruning descendants of ``root`` that match ``should_skip``."""
        index = root.start
        while index < root.end:
            node = self._nodes[index]
            if node is not root and should_skip(node):
                index = node.end
            else:
                yield node
                index += 1

    def _holds_headline(self, node: _Node) -> bool:
        return node.start <= self._headline_at < node.end

    def _children(self, parent: _Node) -> Iterator[_Node]:
        index = parent.start + 1
        while index < parent.end:
            yield self._nodes[index]
            index = self._nodes[index].end

    def _mark_by_shape(self, container: _Node) -> _BlockLabel:
        """Refine a container's label based on its structure.

        An article section is a heading plus text. Comments are repeated entries that each start with an author link.
        """
        if container.mark not in (_BlockLabel.NONE, _BlockLabel.TALK):
            return container.mark
        children = [
            child for child in self._children(container) if self._of(child).chars
        ]
        if container.mark is _BlockLabel.TALK:
            n_entries = sum(
                self._of(child).paragraphs or 1
                for child in children
                if child.tag in _ENTRY_TAGS
            )
            return (
                _BlockLabel.HINT
                if self._of(container).headings and n_entries < 2
                else _BlockLabel.COMMENTS
            )
        entry_counts = Counter(
            child.tag
            for child in children
            if child.tag in _ENTRY_TAGS
            and self._of(child).opens_with_link
            and self._of(child).paragraphs
        )
        return (
            _BlockLabel.HINT
            if max(entry_counts.values(), default=0) >= max(len(children) - 1, 3)
            else _BlockLabel.NONE
        )

    def _weight_of(self, node: _Node) -> float:
        """Return the density weight for a node's label.

        Boilerplate with several text blocks, or a comment block containing the headline, may still wrap the article,
        so it is penalized rather than zeroed.
        """
        stats = self._of(node)
        if node.mark is _BlockLabel.FURNITURE:
            return _HINT_PENALTY_FACTOR * (
                stats.paragraphs + stats.headings + stats.line_breaks > 1
            )
        if node.mark is _BlockLabel.COMMENTS:
            return _HINT_PENALTY_FACTOR * self._holds_headline(node)
        return 1.0 if node.mark is _BlockLabel.NONE else _HINT_PENALTY_FACTOR

    def _score(self, node: _Node) -> float:
        stats = self._of(node)
        return (
            stats.density_sum
            * stats.weight
            * (_ARTICLE_BOOST_FACTOR if stats.is_declared else 1.0)
        )

    def best_path(self) -> list[_Node]:
        """Return the container with the highest weighted density sum (the first on ties), then its ancestors."""
        path = [
            max(
                (node for node in self._nodes if node.tag in _CONTAINER_TAGS),
                key=self._score,
            )
        ]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path

    def _whole_article(self, path: list[_Node]) -> _Node:
        """Return the article root, since the top-scoring subtree may be only one section.

        Prefer the nearest <article> or <main>. Otherwise, move up past sections and into parents that directly
        contain paragraphs or headings.
        """
        if semantic_root := next(
            (node for node in path if node.tag in _ARTICLE_TAGS), None
        ):
            return semantic_root
        for node, parent in pairwise(path):
            has_direct_text = any(
                child.tag == "p" or child.tag in _HEADING_TAGS
                for child in self._children(parent)
            )
            if node.tag != "section" and not (has_direct_text and parent.parent):
                return node
        return path[-1]

    def _parts(self, path: list[_Node], threshold: float) -> list[_Node]:
        """Return the article and the unlabeled siblings along its path that meet the threshold, in document order."""
        article = self._whole_article(path)

        def is_article_part(node: _Node) -> bool:
            stats = self._of(node)
            if article.tag in _ARTICLE_TAGS:
                is_similar = node.tag == article.tag and not stats.opens_with_link
            else:
                is_similar = node.tag in _BLOCK_TAGS and (
                    stats.paragraphs or not self._of(article).paragraphs
                )
            if (
                not is_similar
                or node.mark is not _BlockLabel.NONE
                or stats.density < threshold
            ):
                return False
            texts = (
                descendant.text for descendant in self._nodes[node.start : node.end]
            )
            return stats.paragraphs > 1 or not any(
                map(_LEGAL_NOTICE_PATTERN.search, texts)
            )

        siblings = (
            child
            for path_node, parent in pairwise(path[path.index(article) :])
            for child in self._children(parent)
            if child is not path_node
        )
        return sorted(
            [article, *filter(is_article_part, siblings)], key=lambda node: node.start
        )

    def _headline_before(
        self, first_part: _Node, is_noise: Callable[[_Node], bool]
    ) -> list[_Node]:
        """Return the nearest preceding <h1>, if any, when the article has no headline of its own."""
        block_tags = [
            node.tag
            for node in self._walk(first_part, is_noise)
            if node.tag in _LINE_BREAK_TAGS
        ]
        if "h1" in block_tags or (
            first_part.tag in _ARTICLE_TAGS
            and _HEADING_TAGS.intersection(block_tags[:1])
        ):
            return []
        headlines = [
            node
            for node in self._walk(self._nodes[0], is_noise)
            if node.tag == "h1" and node.end <= first_part.start
        ]
        return [node for node in headlines[-1:] if not self._of(node).is_mostly_links]

    def _blocks(self, part: _Node, is_noise: Callable[[_Node], bool]) -> Iterator[str]:
        content_nodes = set(self._walk(part, is_noise))
        nodes = self._nodes[part.start : part.end]
        boundaries = {
            index
            for node in nodes
            if node.tag in _BLOCK_TAGS
            for index in (node.start, node.end)
        }
        texts = []
        for node in nodes:
            if node.start in boundaries:
                yield "".join(texts)
                texts.clear()
            if node in content_nodes:
                texts.append(node.text)
        yield "".join(texts)

    def main_text(self) -> str:
        path = self.best_path()
        threshold = min(self._of(node).density for node in path)
        path_nodes = set(path)

        def is_noise(node: _Node) -> bool:
            is_article_header = (
                node.tag == "header" and node.parent is path[0] and len(path) > 1
            )
            if node in path_nodes or (is_article_header and self._holds_headline(node)):
                return False
            stats = self._of(node)
            is_container = node.tag in _CONTAINER_TAGS or node.tag in _LIST_TAGS
            is_low_density_link_block = (
                is_container and stats.is_mostly_links and stats.density < threshold
            )
            return is_low_density_link_block or node.mark in (
                _BlockLabel.FURNITURE,
                _BlockLabel.COMMENTS,
            )

        parts = self._parts(path, threshold)
        parts = self._headline_before(parts[0], is_noise) + parts
        blocks = (block for part in parts for block in self._blocks(part, is_noise))
        return "\n".join(" ".join(words) for words in map(str.split, blocks) if words)


def main_text(html: str) -> str:
    """Extract a page's article text, one line per block, with character references decoded and whitespace collapsed.

    Each node is scored by composite text density, and each container by the sum of its children's densities. The
    top-scoring container is the article or one of its sections. The minimum density on its path to the body is the
    threshold: siblings along that path that meet it are included, and link-heavy containers below it are dropped.

    Density alone can't distinguish an article from prose in ads or comments. Blocks labeled as such by their tag,
    role, class or id are therefore down-weighted, and dropped unless they contain the top-scoring subtree. Inline
    elements are never labeled.
    """
    return _ScoredPage(html).main_text()


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array(
            [main_text(html.as_py()) for html in batch["text"]], batch["text"].type
        )
        yield batch.drop_columns("text").append_column("text", texts)


def extract_main_text(
    pages_df: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url`` and the page's ``main_text`` as ``text`` for each row, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Long or malformed pages are parsed in full. Ties
    in density sum go to the first container. Ids and URLs pass through unchanged, including nulls and duplicates.
    Invalid UTF-8 bytes in a page become replacement characters. Other columns are ignored, and empty input produces
    empty output.
    """
    html = F.make_valid_utf8(F.coalesce(html_col, F.lit("")))
    html_df = pages_df.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("text")
    )
    return html_df.mapInArrow(_extract_text_batches, html_df.schema)


def html_extraction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each page's main text and compute its length in characters."""
    pages_df = spark.read.parquet(f"{input_dir}/pages.parquet")
    texts_df = extract_main_text(pages_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    if output_dir is None:
        return texts_df
    texts_df.write.parquet(f"{output_dir}/main_texts")
    return spark.read.parquet(f"{output_dir}/main_texts")
