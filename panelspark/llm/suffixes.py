"""Merge a sequence's suffix classes in order of decreasing longest common prefix (LCP)."""

from bisect import bisect
from collections.abc import Iterator
from operator import itemgetter

import numpy as np

POSITIONS_PER_BLOCK = 1024

_first = itemgetter(0)


def build_lcp_edges(symbols: np.ndarray, min_lcp: int) -> list[tuple[int, int, int]]:
    """Return `(lcp, i, j)` for adjacent suffix array entries with `lcp >= min_lcp`, longest first.

    The last symbol must be a unique sentinel. Sequences may be concatenated if each has its own.
    """
    depth = 1 << (min_lcp.bit_length() - 1)
    suffixes = _sort_repeated_suffixes(symbols, depth)
    by_position = np.argsort(suffixes[1:])
    symbol_view = memoryview(symbols)
    edges = []
    lcp = 0
    # Kasai et al. (2001): the LCP decreases by at most one from one position to the next.
    for i, j in zip(
        suffixes[1:][by_position].tolist(), suffixes[:-1][by_position].tolist()
    ):
        lcp = lcp - 1 if lcp > depth else 0
        while symbol_view[i + lcp] == symbol_view[j + lcp]:
            lcp += 1
        if lcp >= min_lcp:
            edges.append((lcp, i, j))
    return sorted(edges, key=_first, reverse=True)


def iter_new_neighbors(
    edges: list[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Merge classes along the edges, yielding `(lcp, i, j)` when `i < j` become adjacent in one.

    The two positions come from different classes, so `lcp` is the exact LCP of their suffixes.
    Union by size ensures that each position moves at most O(log n) times.
    """
    classes: dict[int, _SortedPositionSet] = {}
    for lcp, i, j in edges:
        larger, smaller = classes.get(i), classes.get(j)
        if larger is None or (smaller is not None and smaller.size > larger.size):
            larger, smaller, i, j = smaller, larger, j, i
        if larger is None:
            larger = classes[i] = _SortedPositionSet(i)
        # Defer yielding a position's successor, since the next insert may fall between them.
        previous = pending_successor = None
        for position in smaller or (j,):
            predecessor, successor = larger.add(position)
            classes[position] = larger
            if predecessor != previous:
                if previous is not None:
                    yield lcp, previous, pending_successor
                yield lcp, predecessor, position
            previous, pending_successor = position, successor
        if pending_successor is not None:
            yield lcp, previous, pending_successor


class _SortedPositionSet:
    """A sorted set, stored in blocks so that inserting into a large set shifts few elements."""

    __slots__ = ("_blocks", "size")

    def __init__(self, position: int):
        self._blocks, self.size = [[position]], 1

    def __iter__(self) -> Iterator[int]:
        return (position for block in self._blocks for position in block)

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Insert a position and return its predecessor and successor."""
        blocks = self._blocks
        block_idx = bisect(blocks, position, 1, key=_first) - 1
        block = blocks[block_idx]
        insert_idx = bisect(block, position)
        predecessor = block[insert_idx - 1] if insert_idx else None
        if insert_idx < len(block):
            successor = block[insert_idx]
        else:
            successor = (
                blocks[block_idx + 1][0] if block_idx + 1 < len(blocks) else None
            )
        block.insert(insert_idx, position)
        self.size += 1
        if len(block) == 2 * POSITIONS_PER_BLOCK:
            blocks[block_idx : block_idx + 1] = (
                block[:POSITIONS_PER_BLOCK],
                block[POSITIONS_PER_BLOCK:],
            )
        return predecessor, successor


def _sort_repeated_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions whose first `depth` symbols occur more than once, in suffix order.

    `depth` must be a power of 2. Each prefix doubling pass sorts only the suffixes that are still
    tied, which are few in natural-language text.
    """
    rank = np.zeros(len(symbols), np.int64)
    tied = _refine_ranks(rank, np.arange(len(symbols)), symbols)
    prefix_length = 1
    repeated = tied[:0]
    while len(tied):
        if prefix_length == depth:
            repeated = tied
        tied = _refine_ranks(
            rank, tied, rank[tied] * len(rank) + rank[tied + prefix_length]
        )
        prefix_length *= 2
    return repeated[np.argsort(rank[repeated])]


def _refine_ranks(rank: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in `rank` in place using order-preserving `keys`; return positions still tied."""
    order = np.argsort(keys)
    tied, keys = tied[order], keys[order]
    old_rank = rank[tied]
    is_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    rank[tied] = (
        old_rank
        + _get_group_start_indices(is_start[:-1])
        - _get_group_start_indices(np.diff(old_rank, prepend=-1) != 0)
    )
    return tied[~(is_start[:-1] & is_start[1:])]


def _get_group_start_indices(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)
