"""Align a page's DOM tree with its host's model page using simple tree matching (Yang, 1991).

Every page is aligned with the same model, so pages are processed independently and tasks assign
corresponding nodes the same slot without coordination. An unmatched node is identified by its
parent's slot and its own markup instead, which aligns it with equivalent nodes on other pages.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import lru_cache, reduce
from itertools import accumulate, product

import numpy as np
from xxhash import xxh3_64_intdigest

from panelspark.llm.dom import FLOW_TAGS, Part

# Larger dynamic programming tables are processed in halves to avoid memory quadratic in the width.
CELLS_AT_ONCE = 1 << 20

# Matching classes and ids outweigh any structural similarity.
_NAME_MATCH_WEIGHT = 1 << 32


def align(page: Sequence[Part], model: Sequence[Part], root_slot: int) -> list[int]:
    """Return a 63-bit slot id for each node of the page."""
    matcher = TreeMatcher()
    (page_tree, page_shapes), (model_tree, model_shapes) = matcher.add(
        page
    ), matcher.add(model)

    def score_pair(a: tuple[int, str], b: tuple[int, str]) -> int:
        weight = matcher.weight(a[0], b[0])
        return weight and weight + (a[1] == b[1]) * (_NAME_MATCH_WEIGHT if a[1] else 1)

    slots, matches = [root_slot] * len(page), {0: 0}
    for node, children in enumerate(page_tree):
        candidates = model_tree[matches[node]] if node in matches else []
        if children and candidates:
            a = [(page_shapes[child], page[child].names) for child in children]
            b = [(model_shapes[child], model[child].names) for child in candidates]
            matches.update(
                (children[i], candidates[j])
                for i, j in match_children(a, b, score_pair)
            )
        label_counts = Counter()
        for child in children:
            if (slot_key := matches.get(child)) is None:
                label_counts[page[child].label] += 1
                slot_key = page[child].label, label_counts[page[child].label]
            slots[child] = xxh3_64_intdigest(repr(slot_key).encode(), slots[node]) >> 1
    return slots


class TreeMatcher:
    """Computes subtree matching weights, memoized by shape. Identical subtrees share a shape id."""

    def __init__(self):
        self._numbers: dict[tuple, int] = {}
        self._shapes: list[tuple[tuple, tuple[int, ...]]] = []
        self._weights: dict[tuple[int, int], int] = {}

    def add(self, parts: Sequence[Part]) -> tuple[list[list[int]], list[int]]:
        """Register a tree and return the children and shape id of each node.

        Containers keep their order. Flow elements are sorted, as their order depends on the text.
        """
        children = [[] for _ in parts]
        shapes = [0] * len(parts)
        for node in reversed(range(len(parts))):
            part, child_nodes = parts[node], children[node]
            child_nodes.sort(
                key=lambda i: (parts[i].label if parts[i].tag in FLOW_TAGS else (), i)
            )
            kind = part.label if part.tag in FLOW_TAGS else (part.tag, part.mark)
            shapes[node] = self._number(
                kind, tuple(shapes[child] for child in child_nodes)
            )
            if node:
                children[part.parent].append(node)
        return children, shapes

    def weight(self, a: int, b: int) -> int:
        """Return the size of the maximum matching of two shapes, preserving ancestry and order."""
        if self._shapes[a][0] != self._shapes[b][0]:
            return 0
        weights, stack = self._weights, [(a, b)]
        while stack:
            if stack[-1] in weights:
                stack.pop()
                continue
            left, right = (self._shapes[shape][1] for shape in stack[-1])
            _, unmatched_left, unmatched_right = _match_common_ends(left, right)
            missing = [
                (x, y)
                for x, y in product(
                    set(left[unmatched_left]), set(right[unmatched_right])
                )
                if (x, y) not in weights and self._shapes[x][0] == self._shapes[y][0]
            ]
            if missing:
                stack += missing
            else:
                pairs = match_children(left, right, lambda *pair: weights.get(pair, 0))
                weights[stack.pop()] = 1 + sum(
                    weights[left[i], right[j]] for i, j in pairs
                )
        return weights[a, b]

    def _number(self, kind: tuple, children: tuple[int, ...]) -> int:
        shape_id = self._numbers.setdefault((kind, children), len(self._shapes))
        if shape_id == len(self._shapes):
            self._shapes.append((kind, children))
            self._weights[shape_id, shape_id] = 1 + sum(
                self._weights[child, child] for child in children
            )
        return shape_id


def match_children(
    left: Sequence, right: Sequence, weight_fn: Callable
) -> list[tuple[int, int]]:
    """Return the index pairs of the maximum-weight, order-preserving matching."""
    pairs, unmatched_left, unmatched_right = _match_common_ends(left, right)
    if not left[unmatched_left] or not right[unmatched_right]:
        return pairs
    distinct = {}
    right_codes = np.array(
        [distinct.setdefault(item, len(distinct)) for item in right[unmatched_right]]
    )
    max_rows = max(1, CELLS_AT_ONCE // len(right_codes))

    @lru_cache(max_rows)
    def get_weights(item) -> np.ndarray:
        return np.array([weight_fn(item, other) for other in distinct], np.int64)[
            right_codes
        ]

    def compute_row(prev_row: np.ndarray, item) -> np.ndarray:
        row = prev_row.copy()
        np.maximum(
            prev_row[1:],
            prev_row[:-1] + get_weights(item)[: len(prev_row) - 1],
            out=row[1:],
        )
        return np.maximum.accumulate(row)

    def backtrack(top_row: np.ndarray, start: int, stop: int) -> int:
        """Backtrack from the bottom-right cell towards `top_row` and return the column reached."""
        if stop - start > max_rows:
            middle = (start + stop) // 2
            j = backtrack(
                reduce(compute_row, left[start:middle], top_row), middle, stop
            )
            return backtrack(top_row[: j + 1], start, middle)
        table = list(accumulate(left[start:stop], compute_row, initial=top_row))
        i, j = stop - start, len(top_row) - 1
        while i and table[i][j]:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((start + i, unmatched_right.start + j))
        return j

    backtrack(
        np.zeros(len(right_codes) + 1, np.int64),
        unmatched_left.start,
        unmatched_left.stop,
    )
    get_weights.cache_clear()
    return pairs


def _match_common_ends(
    left: Sequence, right: Sequence
) -> tuple[list[tuple[int, int]], slice, slice]:
    """Match the common prefix and suffix, returning the pairs and each side's unmatched slice.

    Matching these greedily never reduces the total weight.
    """
    start, n, m, pairs = 0, len(left), len(right), []
    while start < n and start < m and left[start] == right[start]:
        pairs.append((start, start))
        start += 1
    while start < n and start < m and left[n - 1] == right[m - 1]:
        n, m = n - 1, m - 1
        pairs.append((n, m))
    return pairs, slice(start, n), slice(start, m)
