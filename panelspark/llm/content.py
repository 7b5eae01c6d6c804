"""Extract a page's main content using the slot statistics of its host's template.

The container whose slot has the most article-unique text is the core of the article. Ads and
comments also vary, so elements marked as boilerplate are skipped unless they wrap the headline or
the statistics show that they hold the host's main text. Around the core, blocks repeated in other
articles are classified as template. Only text length and frequency are used, not the text itself.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

from panelspark.llm.dom import (
    FLOW_TAGS,
    HEADING_TAGS,
    LANDMARK_TAGS,
    LINK,
    LINK_DENSITY_THRESHOLD,
    TEXT,
    Part,
)
from panelspark.llm.furniture import (
    COMMENT_HEADING,
    COMMENTS,
    HEADER,
    HINTED,
    NAMED,
    NAMED_BY_ID,
    UNMARKED,
)

OCCURRENCE_SCALE = 10**8
CONSTANT_TEXT_MIN_RATIO = 0.9
MIN_PROSE_CHARS = 40
# Score multipliers for being in a landmark element, following the headline, and adjoining it.
DECLARED_BONUS = 4
HEADLINE_BONUS = 4
ADJOINING_BONUS = 1.5
# A slot marked as boilerplate must outscore the best candidate by this factor to become the core.
OVERRIDE_SCORE_RATIO = 4
# A sibling container of paragraphs continues the core if it has this fraction of the core's score.
CONTINUATION_SCORE_RATIO = 0.3
# Maximum length of a field after the body text, as a fraction of the longest body block.
FIELD_LENGTH_RATIO = 0.75
# A heading such as `Comments` is part of the layout if it is in this fraction of a host's articles.
COMMENT_HEADING_MIN_RATIO = 0.25


class SlotStats(NamedTuple):
    """Slot totals over a host's distinct articles. `n_own` counts article-unique characters.

    Each article contributes a weight of `OCCURRENCE_SCALE` to the slot, split between unique
    (`own`) and `repeated` text. A repeated text is weighted as if it appeared in two articles, so
    that no single text dominates. The root slot holds the totals for the whole host.
    """

    n_articles: int
    n_blocks: int
    n_chars: int
    n_own: int
    own: int = OCCURRENCE_SCALE
    repeated: int = 0


class TextBlock(NamedTuple):
    """A text block, with the number of the host's articles that have it in a matching location."""

    place: int
    part: int
    size: int
    n_articles: int


class _Node:
    """A node in the page tree, with character counts for its subtree."""

    def __init__(self, number: int, part: Part, parent: Self | None, slot: SlotStats):
        self.number = number
        self.parent = parent
        self.slot = slot
        self.tag, self.mark, self.names = part.label
        self.children = []
        self.blocks = []
        self.fences = frozenset()
        self.holder = parent.holder if self.tag in FLOW_TAGS else self
        self.article = self if self.tag == "article" else parent and parent.article
        self.is_declared = self.tag in LANDMARK_TAGS or bool(
            parent and parent.is_declared
        )
        self.is_heading = bool(parent) and parent.tag in HEADING_TAGS
        self.n_chars = self.n_linked = self.n_repeated = self.n_prose = (
            self.richness
        ) = 0

    @property
    def is_links(self) -> bool:
        is_container = self.tag not in FLOW_TAGS or self.tag in ("ul", "ol")
        return is_container and self.n_linked > LINK_DENSITY_THRESHOLD * self.n_chars

    @property
    def is_prose(self) -> bool:
        return self.richness > 0 and self.children[0].tag == "p"

    def walk(self) -> Iterator[Self]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def lineage(self) -> Iterator[Self]:
        node = self
        while node is not None:
            yield node
            node = node.parent

    def outermost(self) -> Self:
        """Return the outermost enclosing header or single-child wrapper, or else this node."""
        node = self
        while node.parent and (
            len(node.parent.children) == 1 or node.parent.mark == HEADER
        ):
            node = node.parent
        return node


def select_content_blocks(
    parts: Sequence[Part], slots: Sequence[SlotStats], blocks: Sequence[TextBlock]
) -> tuple[list[int], int]:
    """Return the article's block positions in page order and its count of template blocks."""
    nodes = _build_scored_nodes(parts, slots, blocks)
    main = next((node for node in nodes if node.tag == "main"), nodes[0])
    wrappers = set(main.lineage())
    _propagate_boilerplate_marks(nodes, wrappers)
    if headline := _find_headline(nodes):
        wrappers.update(_find_headline_wrappers(headline, nodes[0]))
        _propagate_boilerplate_marks(nodes, wrappers)
    scope = (headline and headline.article) or main
    if (core := _find_core_node(scope, headline, nodes)) is None:
        return [], 0
    _propagate_boilerplate_marks(
        nodes, wrappers.union(node for node in core.lineage() if node.mark != HEADER)
    )

    article = _Article(core, _find_article_extent(core, scope, headline))
    positions = article.places()
    if headline and _is_valid_headline(headline):
        positions.update(
            block.place
            for block in headline.blocks
            if not _is_constant(block, headline)
        )
    return sorted(positions), len(article.template - positions)


def _build_scored_nodes(
    parts: Sequence[Part], slots: Sequence[SlotStats], blocks: Sequence[TextBlock]
) -> list[_Node]:
    """Build the tree. `richness` is unique text per slot occurrence, discounted for repeats."""
    nodes = []
    for index, (part, slot) in enumerate(zip(parts, slots)):
        nodes.append(
            node := _Node(index, part, nodes[part.parent] if index else None, slot)
        )
        if node.parent:
            node.parent.children.append(node)
        if node.mark == NAMED_BY_ID:
            # An id found in only one of several articles is an anchor, not part of the layout.
            node.mark = (
                HINTED if slot.n_articles < min(2, slots[0].n_articles) else COMMENTS
            )
    for block in blocks:
        nodes[block.part].blocks.append(block)
    _mark_comment_sections(nodes)
    for node in reversed(nodes[1:]):
        if node.blocks:
            _score_leaf(node)
        parent = node.parent
        parent.n_chars += node.n_chars
        parent.n_linked += node.n_linked
        parent.n_repeated += node.n_repeated
        parent.n_prose += node.n_prose
    return nodes


def _mark_comment_sections(nodes: Sequence[_Node]) -> None:
    """Mark each comment heading and the elements after it in its container as comments.

    A heading is treated as an article subheading if few articles have it or body text follows it.
    """
    n_articles = nodes[0].slot.n_articles
    headings = {}
    min_articles = max(min(2, n_articles), COMMENT_HEADING_MIN_RATIO * n_articles)
    for node in nodes:
        if node.mark == COMMENT_HEADING:
            node.mark = UNMARKED
            if node.slot.n_articles >= min_articles and node.parent.tag != "h1":
                headings[node.holder] = node
    for container, heading in headings.items():
        paragraphs = (child for child in container.children if child.tag in ("p", TEXT))
        text_nodes = (
            leaf
            for para in paragraphs
            for leaf in (para, *para.children)
            if leaf.blocks
        )
        if all(leaf.blocks[-1].place < heading.blocks[0].place for leaf in text_nodes):
            for node in (heading, *container.children):
                if node.number >= heading.number:
                    node.mark = COMMENTS


def _score_leaf(leaf: _Node) -> None:
    leaf.n_chars = sum(block.size for block in leaf.blocks)
    leaf.n_repeated = sum(block.size for block in leaf.blocks if block.n_articles > 1)
    if not leaf.slot.n_articles:
        leaf.slot = SlotStats(
            1, len(leaf.blocks), leaf.n_chars, leaf.n_chars - leaf.n_repeated
        )
    if leaf.tag == LINK:
        leaf.n_linked = leaf.n_chars
    elif not leaf.is_heading:
        leaf.n_prose = leaf.n_chars - leaf.n_repeated
        rarity = (
            sum(block.size / block.n_articles**2 for block in leaf.blocks)
            / leaf.n_chars
        )
        n_occurrences = max((leaf.slot.own + leaf.slot.repeated) / OCCURRENCE_SCALE, 1)
        leaf.holder.richness += rarity * leaf.slot.n_own / n_occurrences


def _propagate_boilerplate_marks(nodes: Sequence[_Node], wrappers: set[_Node]) -> None:
    """Set each node's `fences` to its own and inherited boilerplate marks, exempting `wrappers`."""
    for node in nodes[1:]:
        is_exempt = node.mark in (UNMARKED, HINTED) or node in wrappers
        node.fences = (
            node.parent.fences if is_exempt else node.parent.fences | {node.mark}
        )


def _is_constant(block: TextBlock, reference_node: _Node) -> bool:
    return block.n_articles >= max(
        2, CONSTANT_TEXT_MIN_RATIO * reference_node.slot.n_articles
    )


def _find_headline(nodes: Sequence[_Node]) -> _Node | None:
    """Return the best `h1` text node, skipping site names (constant text outside an `article`)."""
    headlines = [
        node
        for node in nodes
        if node.blocks and node.parent.tag == "h1"
        if node.article or not all(_is_constant(block, node) for block in node.blocks)
    ]
    return max(
        headlines,
        key=lambda node: (_is_valid_headline(node), node.is_declared),
        default=None,
    )


def _is_valid_headline(headline: _Node) -> bool:
    """Reject headlines in boilerplate. A header is allowed in a landmark or if the slot varies."""
    may_be_in_header = headline.is_declared or headline.slot.n_articles > 1
    return headline.fences <= ({HEADER} if may_be_in_header else set())


def _find_headline_wrappers(headline: _Node, root: _Node) -> Iterator[_Node]:
    """Return the headline's ancestors that also contain its `article` or enough body text."""
    if headline.article:
        return headline.article.lineage()
    min_chars = MIN_PROSE_CHARS if headline.slot.n_articles > 1 else root.n_prose / 2
    return (
        node
        for node in headline.lineage()
        if node.n_prose > min_chars and node.mark != HEADER
    )


def _find_core_node(
    scope: _Node, headline: _Node | None, nodes: Sequence[_Node]
) -> _Node | None:
    title = (
        headline.parent.outermost()
        if headline and _is_valid_headline(headline)
        else None
    )
    section = title and (title.parent or title)
    following = (
        {node for node in section.walk() if node.number > title.number}
        if title
        else set()
    )

    def score_candidate(node: _Node) -> float:
        follows_title = node is section or node in following
        is_adjacent = follows_title and section in (node, node.parent)
        # Long notices are harder to detect with few articles, so a headline over prose weighs more.
        weight = 1 + (node.richness > 2 * MIN_PROSE_CHARS) / nodes[0].slot.n_articles
        position_bonus = (
            HEADLINE_BONUS ** (follows_title * weight) * ADJOINING_BONUS**is_adjacent
        )
        return node.richness * DECLARED_BONUS**node.is_declared * position_bonus

    candidates = [node for node in scope.walk() if node.richness]
    best = max(
        (node for node in candidates if not node.fences),
        key=score_candidate,
        default=None,
    )
    richest = max(candidates, key=lambda node: node.richness, default=None)
    if richest and richest.fences and _overrides_boilerplate_mark(richest, best, nodes):
        return richest
    if best or not title:
        return best
    # Only the headline varies. The same `article` may have been published under several headlines.
    text_nodes = [
        node
        for node in scope.walk()
        if node.article and node.tag == TEXT and not node.fences
    ]
    return max(text_nodes, key=lambda node: node.n_chars, default=headline).holder


def _overrides_boilerplate_mark(
    candidate: _Node, best: _Node | None, nodes: Sequence[_Node]
) -> bool:
    """Return whether a slot holds the host's main text despite being marked as boilerplate."""
    host_stats = nodes[0].slot
    has_landmark = any(node.is_declared for node in nodes)
    return (
        candidate.fences <= ({NAMED} if best else {NAMED, COMMENTS})
        and candidate.is_declared == has_landmark
        and candidate.slot.n_articles > 1
        and 2 * candidate.richness > host_stats.n_own / host_stats.n_articles
        and (best is None or candidate.richness > OVERRIDE_SCORE_RATIO * best.richness)
    )


def _find_article_extent(
    core: _Node, scope: _Node, headline: _Node | None
) -> list[_Node]:
    """Return the article's landmark element, or else the core and the siblings that continue it."""
    if scope.tag == "article" or core.article:
        return [scope.article or core.article]
    node = core.outermost()
    if node.parent is None or not core.richness:
        return [core]
    title = headline and headline.parent.outermost()
    title_index = title.number if title and title.parent is node.parent else None
    if title_index is not None and node.parent.tag == "main":
        return [node.parent]

    in_wrapper = node.parent.parent is not None
    is_text_only = in_wrapper and all(child.blocks for child in node.children)
    is_lead = all(
        leaf.slot.n_blocks == leaf.slot.n_articles
        for leaf in core.walk()
        if leaf.blocks
    )

    def is_continuation(sibling: _Node) -> bool:
        has_enough_prose = (
            sibling.is_prose
            and sibling.richness >= CONTINUATION_SCORE_RATIO * core.richness
        )
        follows_title = title_index is not None and title_index < sibling.number
        if sibling.tag in FLOW_TAGS or sibling.tag == "table":
            is_intro = follows_title or (
                title_index is None and sibling.tag in HEADING_TAGS
            )
            return in_wrapper or (is_intro and sibling.number < node.number)
        if (sibling.tag, sibling.names) == (
            node.tag,
            node.names,
        ) and sibling.tag != "td":
            return (
                bool(node.names)
                or node.tag == "section"
                or is_text_only
                or has_enough_prose
            )
        if follows_title and sibling.number < node.number:
            return sibling.is_prose
        return follows_title and in_wrapper and is_lead and has_enough_prose

    return [
        child
        for child in node.parent.children
        if child is node or is_continuation(child)
    ]


class _Article:
    """Classifies the text blocks in an article's extent as content or `template`.

    `running` is the body text: the core's leaf with the most unique text. Blocks count as shared
    only if more frequent than its rarest block, so an article with several headlines stays intact.
    """

    def __init__(self, core: _Node, extent: Sequence[_Node]):
        self.core = core
        self.extent = extent
        self.template = set()
        self.body = {*extent, *core.lineage()}
        core_nodes = (node for node in core.walk() if node.holder is core)
        text_nodes = [
            node for node in core_nodes if node.tag == TEXT and not node.is_heading
        ]
        self.running = max(
            text_nodes, key=lambda node: (node.slot.n_own, node.n_chars), default=core
        )
        self.n_copies = min(
            (block.n_articles for block in self.running.blocks), default=1
        )
        body_blocks = [
            block for block in self.running.blocks if not self._is_everywhere(block)
        ]
        self.start = min((block.place for block in body_blocks), default=0)
        self.end = max((block.place for block in body_blocks), default=0)
        self.longest = max((block.size for block in body_blocks), default=0)

    def places(self) -> set[int]:
        content_positions, subheadings = set(), []
        for leaf, is_table_data in self._leaves():
            is_boxed = not is_table_data and self._is_boxed(leaf)
            is_template_slot = is_boxed and (
                self._rotates(leaf) or self._is_closing_field(leaf)
            )
            allow_repeats = is_table_data or bool(
                leaf.article and leaf.parent.tag == "h1"
            )
            is_separate = is_boxed or (
                self._is_beside_core(leaf) and self._rotates(leaf)
            )
            for block in leaf.blocks:
                is_repeated = self._is_everywhere(block) or (
                    is_separate and self._is_shared(block)
                )
                is_template = is_template_slot or (is_repeated and not allow_repeats)
                (self.template if is_template else content_positions).add(block.place)
                if is_template and leaf.is_heading and leaf.parent.tag != "h1":
                    subheadings.append(block.place)
        content_positions -= self.template
        # Keep a subheading that directly precedes content, even if every article has it.
        return content_positions | {
            pos for pos in subheadings if pos + 1 in content_positions
        }

    def _leaves(self) -> Iterator[tuple[_Node, bool]]:
        """Yield non-boilerplate `(leaf, is_table_data)` and add repeated widgets to `template`."""
        wrappers = set(self.core.lineage())
        stack = [(node, False) for node in self.extent]
        while stack:
            node, is_table_data = stack.pop()
            if node.fences - {HEADER}:
                continue
            if node.blocks:
                if not node.fences or self._is_header_text(node):
                    yield node, is_table_data
                continue
            if node not in wrappers and not is_table_data:
                subtree_blocks = (
                    block for descendant in node.walk() for block in descendant.blocks
                )
                if self._is_navigation(node):
                    continue
                if node.tag == "table":
                    is_table_data = not all(map(self._is_everywhere, subtree_blocks))
                elif (
                    node.mark == HINTED or node.is_links
                ) and 2 * node.n_repeated > node.n_chars:
                    # A flow node represents all matching elements, so check each block separately.
                    template_blocks = (
                        filter(self._is_shared, subtree_blocks)
                        if node.tag in FLOW_TAGS
                        else subtree_blocks
                    )
                    self.template.update(block.place for block in template_blocks)
            stack += [(child, is_table_data) for child in node.children]

    def _is_header_text(self, leaf: _Node) -> bool:
        """Return whether a leaf is a heading or lead, not a byline, in the article's own header."""
        is_lead = (
            leaf.tag == TEXT
            and leaf.slot.n_chars >= MIN_PROSE_CHARS * leaf.slot.n_blocks
        )
        in_article_header = leaf.is_declared or self.extent[0].parent is not None
        return in_article_header and (leaf.is_heading or is_lead)

    def _is_navigation(self, node: _Node) -> bool:
        """Detect link lists hinted as boilerplate or not tied to the adjacent text by markup."""
        if not node.is_links or node.mark == HINTED or node.article:
            return node.is_links and node.mark == HINTED
        position = next(
            block.place for descendant in node.walk() for block in descendant.blocks
        )
        return position < self.start or (
            position > self.end and self.extent[0].parent is None
        )

    def _is_boxed(self, leaf: _Node) -> bool:
        """Return whether a leaf is separated from the body text by its own `div` or CSS class."""
        container = leaf.holder
        if (
            container.tag == "div"
            and container not in self.body
            and not self._is_beside_core(leaf)
        ):
            return True
        body_names = self.running.parent.names if self.running.blocks else ""
        return leaf.parent.tag == "p" and leaf.parent.names not in ("", body_names)

    def _is_beside_core(self, leaf: _Node) -> bool:
        """Return whether a leaf's container is a sibling of the core with the same `names`."""
        container, core = leaf.holder, self.core
        return container is not core and (container.parent, container.names) == (
            core.parent,
            core.names,
        )

    def _is_shared(self, block: TextBlock) -> bool:
        return block.n_articles > self.n_copies

    def _is_everywhere(self, block: TextBlock) -> bool:
        return self._is_shared(block) and _is_constant(block, self.running)

    def _rotates(self, leaf: _Node) -> bool:
        return self.n_copies == 1 and leaf.slot.own < leaf.slot.repeated

    def _is_closing_field(self, leaf: _Node) -> bool:
        """Detect a single short block after the body on nearly all pages, outside any landmark."""
        slot = leaf.slot
        min_articles = max(2, CONSTANT_TEXT_MIN_RATIO * self.running.slot.n_articles)
        return (
            not leaf.is_declared
            and leaf.blocks[0].place > self.end
            and slot.n_blocks == slot.n_articles >= min_articles
            and slot.n_chars < FIELD_LENGTH_RATIO * self.longest * slot.n_blocks
        )
