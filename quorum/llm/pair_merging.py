"""Byte-pair merging with a heap of pairs and a linked list of symbols."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

#: Entries a per-worker cache of pieces may hold before it starts anew.
CACHE_ENTRIES = 400_000


def merge_pairs(size: int, rank: Callable[[int, int, int], int | None]) -> tuple[int, list[int]]:
    """Merge the adjacent pair of lowest rank (then leftmost) until none has a rank.

    The symbols are the positions 0 to ``size`` - 1 at first. ``rank(a, b, c)`` ranks
    the pair of symbols [a, b) and [b, c). Returns the number of merges, and for each
    position where the next symbol starts (-1 inside a symbol).
    """
    after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
    heap = [(r, a, a + 1, a + 2) for a in range(size - 1) if (r := rank(a, a + 1, a + 2)) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, a, b, c = heappop(heap)
        if after[a] != b or after[b] != c:
            continue  # one of the two has been merged since
        after[a], after[b] = c, -1
        merges += 1
        if c < size:
            before[c] = a
            if (r := rank(a, c, after[c])) is not None:
                heappush(heap, (r, a, c, after[c]))
        if a and (r := rank(before[a], a, c)) is not None:
            heappush(heap, (r, before[a], a, c))
    return merges, after


def count_merges(symbols: list[int], ranks: dict[int, int], made: list[int], base: int) -> int:
    """How many merges the symbols go through; the same rule, for symbols that have numbers.

    ``ranks`` has the rank of the pair x, y under x * ``base`` + y, and ``made`` the symbol
    that the merge of each rank gives. ``symbols`` is used up.
    """
    size, rank_of = len(symbols), ranks.get
    after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
    rank = [rank_of(x * base + y, -1) for x, y in pairwise(symbols)]  # of each symbol with the next
    rank.append(-1)
    heap = [r * size + a for a, r in enumerate(rank) if r >= 0]
    heapify(heap)
    merges = 0
    while heap:
        r, a = divmod(heappop(heap), size)
        if rank[a] != r:
            continue  # one of the two has been merged since
        b = after[a]
        c = after[a] = after[b]
        rank[a] = rank[b] = -1
        new = symbols[a] = made[r]
        merges += 1
        if c < size:
            before[c] = a
            rank[a] = n = rank_of(new * base + symbols[c], -1)
            if n >= 0:
                heappush(heap, n * size + a)
        if a:
            p = before[a]
            rank[p] = n = rank_of(symbols[p] * base + new, -1)
            if n >= 0:
                heappush(heap, n * size + p)
    return merges
