"""Wrapper induction: infer a site's template from its pages and extract their main content.

Each page is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched nodes are
inserted into it, as in partial tree alignment (Zhai and Liu, WWW 2005). Text that appears in a slot
on nearly every page is treated as template text. The main content is the variable text of the
subtree that contains most of it, plus that of any sibling prose.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, takewhile

import numpy as np

from offerlens.llm.html_tree import COMMENT_KEYWORDS, HEADING_TAGS, TEXT_TAG, Node

# Template text must be on this many pages, half of all pages, and this share of its slot's pages.
MIN_TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.9

# Article paragraphs are more likely to repeat by chance, so they require more pages.
MIN_PAGES_WITHIN_PROSE = 8

# Pages with at most this share of new text are duplicates and don't count as template evidence.
DUPLICATE_NOVELTY_THRESHOLD = 0.1

# A child is dominant when it holds more than this share of its parent's variable text.
DOMINANT_SHARE = 0.6

# A slot is treated as a menu when its link density reaches this threshold.
MENU_LINK_SHARE = 0.7

# Tags used for page layout rather than for structuring prose.
LAYOUT_TAGS = frozenset("article center div form main section table td tr".split())


@dataclass(eq=False, slots=True)
class Slot:
    """A node in a site's layout tree, shared by consecutive same-shape siblings like paragraphs."""

    tag: str
    names: frozenset[str]
    children: list["Slot"]
    shape: int
    # The text blocks in this slot, as (page index, node) pairs.
    leaves: list[tuple[int, Node]] = field(default_factory=list)

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


def extract_main_blocks(pages: Sequence[Node]) -> list[list[str]]:
    """Return the main text blocks of each page of a site, in order. Prunes the trees in place."""
    for page in pages:
        _remove_boilerplate(page, _text_length(page), in_article=False)
    distinct_pages = _find_distinct_pages(pages)
    wrapper = Slot("body", frozenset(), [], 0)
    for page_index, page in enumerate(pages):
        _merge_layout(wrapper, _build_slot_tree(page, page_index), {})
    variable_leaves = _find_variable_leaves(wrapper, distinct_pages)
    return [
        [leaf.text for leaf in _iter_content_blocks(page, variable_leaves)]
        for page in pages
    ]


def tree_match_size(left: Slot, right: Slot, cache: dict[tuple[int, int], int]) -> int:
    """Return the most node pairs that preserve ancestry and order (simple tree matching)."""
    if left.tag != right.tag or (
        left.names != right.names and not left.names & right.names
    ):
        return 0
    cache_key = left.shape, right.shape
    if cache_key not in cache:
        pairs = _match_children(left.children, right.children, cache)
        cache[cache_key] = 1 + sum(tree_match_size(*pair, cache) for pair in pairs)
    return cache[cache_key]


def _match_children(
    left: list[Slot], right: list[Slot], cache: dict[tuple[int, int], int]
) -> list[tuple[Slot, Slot]]:
    """Return the order-preserving child pairs that maximize the total `tree_match_size`.

    Same-shape slots are always an optimal match, so the common prefix and suffix need no search.
    """
    prefix = _match_common_prefix(left, right)
    left = left[len(prefix) :]
    right = right[len(prefix) :]
    suffix = _match_common_prefix(left[::-1], right[::-1])
    left = left[: len(left) - len(suffix)]
    right = right[: len(right) - len(suffix)]
    middle = _find_best_alignment(left, right, cache) if left and right else []
    return [*prefix, *middle, *reversed(suffix)]


def _match_common_prefix(
    left: list[Slot], right: list[Slot]
) -> list[tuple[Slot, Slot]]:
    return list(
        takewhile(lambda pair: pair[0].shape == pair[1].shape, zip(left, right))
    )


def _find_best_alignment(
    left: list[Slot], right: list[Slot], cache: dict[tuple[int, int], int]
) -> list[tuple[Slot, Slot]]:
    """Align two slot lists by dynamic programming, with left slots as rows and right as columns.

    The traceback recomputes rows for each half of the table, so only a few are in memory at once.
    """
    match_sizes = _make_match_scorer(right, cache)
    pairs = []

    def compute_row(next_row: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        row = next_row.copy()
        np.maximum(next_row[:-1], next_row[1:] + sizes, out=row[:-1])
        return np.maximum.accumulate(row[::-1])[::-1]

    def trace_back(slots: list[Slot], next_row: np.ndarray, j: int) -> int:
        if mid := len(slots) // 2:
            mid_row = reduce(
                compute_row, map(match_sizes, reversed(slots[mid:])), next_row
            )
            return trace_back(
                slots[mid:], next_row, trace_back(slots[:mid], mid_row, j)
            )
        sizes = match_sizes(slots[0])
        row = compute_row(next_row, sizes)
        while row[j]:
            if sizes[j] and row[j] == next_row[j + 1] + sizes[j]:
                pairs.append((slots[0], right[j]))
                return j + 1
            if row[j] == next_row[j]:
                break
            j += 1
        return j

    trace_back(left, np.zeros(len(right) + 1, np.int32), 0)
    return pairs


def _make_match_scorer(
    targets: list[Slot], cache: dict[tuple[int, int], int]
) -> Callable[[Slot], np.ndarray]:
    """Build a function that returns a slot's `tree_match_size` against each of `targets`.

    Only slots that share a tag and a name are compared, once per group with the same child shapes.
    """
    indices_by_signature = defaultdict(list)
    for index, target in enumerate(targets):
        child_shapes = tuple(child.shape for child in target.children)
        for name in target.names or [""]:
            indices_by_signature[target.tag, name, child_shapes].append(index)
    candidates = defaultdict(list)
    for (tag, name, _), indices in indices_by_signature.items():
        candidates[tag, name].append((targets[indices[0]], np.array(indices)))

    def match_sizes(slot: Slot) -> np.ndarray:
        sizes = np.zeros(len(targets), np.int32)
        for name in slot.names or [""]:
            for target, indices in candidates[slot.tag, name]:
                sizes[indices] = tree_match_size(slot, target, cache)
        return sizes

    return match_sizes


def _hash_shape(tag: str, names: frozenset[str], children: list[Slot]) -> int:
    return hash((tag, names, *(child.shape for child in children)))


def _build_slot_tree(node: Node, page_index: int) -> Slot:
    """Build a page's layout tree, merging consecutive same-shape siblings into one slot."""
    children = []
    for _, group in groupby(
        (_build_slot_tree(child, page_index) for child in node.children),
        lambda s: s.shape,
    ):
        children.append(first := next(group))
        for sibling in group:
            for target, source in zip(first.walk(), sibling.walk()):
                target.leaves += source.leaves
    shape = _hash_shape(node.tag, node.names, children)
    return Slot(
        node.tag,
        node.names,
        children,
        shape,
        [(page_index, node)] if node.tag == TEXT_TAG else [],
    )


def _merge_layout(
    wrapper: Slot, layout: Slot, cache: dict[tuple[int, int], int]
) -> None:
    """Merge a page's layout into the wrapper. New slots go before their next matched sibling."""
    wrapper.leaves += layout.leaves
    matches = {
        new: old
        for old, new in _match_children(wrapper.children, layout.children, cache)
    }
    insert_before, unmatched = {}, []
    for child in layout.children:
        if child in matches:
            _merge_layout(matches[child], child, cache)
            insert_before[matches[child]], unmatched = unmatched, []
        else:
            unmatched.append(child)
    merged = (
        slot for old in wrapper.children for slot in (*insert_before.get(old, ()), old)
    )
    wrapper.children = [*merged, *unmatched]
    wrapper.shape = _hash_shape(wrapper.tag, wrapper.names, wrapper.children)


def _find_variable_leaves(wrapper: Slot, distinct_pages: set[int]) -> dict[Node, float]:
    """Map each non-template, non-menu text block to the mean non-link text length in its slot."""
    variable_leaves = {}
    for parent in wrapper.walk():
        for slot in parent.children:
            template_texts = _find_template_texts(slot, parent, distinct_pages)
            leaves = [
                leaf for _, leaf in slot.leaves if leaf.text not in template_texts
            ]
            total_chars = sum(len(leaf.text) for leaf in leaves)
            link_chars = sum(leaf.link_chars for leaf in leaves)
            if leaves and (
                link_chars < MENU_LINK_SHARE * total_chars or parent.tag in HEADING_TAGS
            ):
                variable_leaves.update(
                    dict.fromkeys(leaves, (total_chars - link_chars) / len(leaves))
                )
    return variable_leaves


def _find_template_texts(
    slot: Slot, parent: Slot, distinct_pages: set[int]
) -> set[str]:
    occurrences = {
        (page, leaf.text) for page, leaf in slot.leaves if page in distinct_pages
    }
    n_pages = len({page for page, _ in occurrences})
    page_counts = Counter(text for _, text in occurrences)
    in_prose = parent.tag == "p" and 1 in page_counts.values()
    min_pages = MIN_PAGES_WITHIN_PROSE if in_prose else MIN_TEMPLATE_PAGES
    min_pages = max(min_pages, len(distinct_pages) / 2, TEMPLATE_SHARE * n_pages)
    return {text for text, count in page_counts.items() if count >= min_pages}


def _find_distinct_pages(pages: Sequence[Node]) -> set[int]:
    """Return the indices of the pages that are not near-duplicates of earlier ones."""
    seen: set[str] = set()
    distinct_pages = set()
    for page_index, page in enumerate(pages):
        texts = {node.text for node in page.walk()}
        if sum(map(len, texts - seen)) > DUPLICATE_NOVELTY_THRESHOLD * sum(
            map(len, texts)
        ):
            distinct_pages.add(page_index)
        seen |= texts
    return distinct_pages


def _text_length(node: Node) -> int:
    return sum(len(descendant.text) for descendant in node.walk())


def _remove_boilerplate(node: Node, page_length: int, in_article: bool) -> None:
    """Remove boilerplate based on markup, since ads and comments vary by page just like content."""
    node.children = [
        c for c in node.children if not _is_boilerplate(c, page_length, in_article)
    ]
    for child in node.children:
        _remove_boilerplate(child, page_length, in_article or child.tag == "article")


def _is_boilerplate(node: Node, page_length: int, in_article: bool) -> bool:
    if not node.looks_like_furniture:
        return False
    subtree_tags = {descendant.tag for descendant in node.walk()}
    if node.tag == "header" or "header" in node.names:
        if in_article and subtree_tags & HEADING_TAGS:
            return False
    # A form or a class like "with-sidebar" may wrap the whole page.
    looks_like_article = "h1" in subtree_tags or (
        node.is_article and not node.names & COMMENT_KEYWORDS
    )
    wraps_article = (
        looks_like_article
        and "p" in subtree_tags
        and 2 * _text_length(node) > page_length
    )
    return not ("main" in subtree_tags or wraps_article)


def _iter_content_blocks(
    page: Node, variable_leaves: dict[Node, float]
) -> Iterator[Node]:
    """Iterate over the variable text blocks of the main content and any preceding headline."""
    weights: dict[Node, float] = {}
    for node in reversed(list(page.walk())):
        weights[node] = variable_leaves.get(node, 0) + sum(
            weights[child] for child in node.children
        )

    articles = [node for node in weights if node.is_article and weights[node]]
    main_nodes = _find_main_nodes(max(articles, key=weights.get, default=page), weights)

    headline = []
    if all(node.tag != "h1" for root in main_nodes for node in root.walk()):
        for node in page.walk():
            if node is main_nodes[0]:
                break
            if node.tag == "h1" and weights[node]:
                headline = [node]
    content_nodes = {node for root in headline + main_nodes for node in root.walk()}
    return (
        node
        for node in page.walk()
        if node in content_nodes and node in variable_leaves
    )


def _find_main_nodes(node: Node, weights: dict[Node, float]) -> list[Node]:
    """Narrow a node down to its dominant subtree, any sibling prose and the nodes between them."""
    if node.tag == "article" or not (dominant := _find_dominant_child(node, weights)):
        return [node]
    if dominant.is_article:
        return _find_main_nodes(dominant, weights)
    indices = [
        i
        for i, child in enumerate(node.children)
        if child is dominant or _is_prose(child, weights)
    ]
    return (
        node.children[indices[0] : indices[-1] + 1]
        if len(indices) > 1
        else _find_main_nodes(dominant, weights)
    )


def _is_prose(node: Node, weights: dict[Node, float]) -> bool:
    """Return whether a node is or contains variable prose, e.g. paragraphs, subheadings or lists.

    Bare text in a container doesn't count, nor do repeated same-class containers such as comments.
    """
    if not weights[node] or node.tag in ("h1", TEXT_TAG):
        return False
    if node.tag not in LAYOUT_TAGS:
        return True
    containers = [
        c
        for c in node.children
        if c.names and c.tag in LAYOUT_TAGS and c.tag != "section"
    ]
    container_counts = Counter(
        (container.tag, container.names) for container in containers
    )
    return any(
        container_counts[c.tag, c.names] < 2 and _is_prose(c, weights)
        for c in node.children
    )


def _find_dominant_child(node: Node, weights: dict[Node, float]) -> Node | None:
    """Return the child holding the main content, or None if absent or one of a repeated series.

    Prefer the child with both the headline and the longest run of prose, so that many short
    comments cannot outweigh it. Fall back to a child with most of the text and no sibling prose.
    """

    def max_prose_weight(root: Node) -> float:
        runs = (
            [c for c in parent.children if c.tag not in LAYOUT_TAGS]
            for parent in root.walk()
        )
        return max(sum(map(weights.get, run)) for run in runs)

    children = [child for child in node.children if weights[child]]
    containers = [child for child in children if child.tag in LAYOUT_TAGS]
    if not containers:
        return None
    best = max(containers, key=max_prose_weight)
    has_headline = any(
        descendant.tag == "h1" and weights[descendant] for descendant in best.walk()
    )
    if not has_headline or max_prose_weight(best) < max_prose_weight(node):
        best = max(containers, key=weights.get)
        has_sibling_prose = any(
            child.tag not in LAYOUT_TAGS | {"h1", TEXT_TAG} for child in children
        )
        if weights[best] <= DOMINANT_SHARE * weights[node] or (
            has_sibling_prose and not best.is_article
        ):
            return None
    similar = [c for c in containers if (c.tag, c.names) == (best.tag, best.names)]
    is_repeated = len(similar) > 1 and (best.names or best.tag == "section")
    return None if is_repeated and not best.is_article else best
