"""Hierarchical index over 64-bit codes in Gray order, for searches by Hamming distance.

Codes sorted by Gray rank differ from their neighbours in few bits.  Every node
of the index stands for a run of them: a mask of the bits that all its codes
share, and their common pattern.  A search walks down from the top and drops a
whole node as soon as the differences on its shared bits exceed the limit.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
# Pairs of a code and a node that are compared at once.
BLOCK = 1 << 20
QUERIES = 1 << 14
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(pattern, mask) per node, from single codes up to at most FANOUT nodes."""
    levels = [(codes, np.full(len(codes), ONES))]
    while len(levels[-1][0]) > FANOUT:
        pattern, mask = levels[-1]
        starts = np.arange(0, len(pattern), FANOUT)
        first = np.repeat(pattern[starts], FANOUT)[: len(pattern)]
        shared = ~np.bitwise_or.reduceat((pattern ^ first) | ~mask, starts)
        levels.append((pattern[starts] & shared, shared))
    return levels


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a[i]`` with ``b[i]``; a label is the smallest position of its group."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels = further
    return labels


def near_groups(codes: np.ndarray, limit: int, fixed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``codes`` in Gray order, and for each the position of its group's first code.

    Codes link at ``limit`` or fewer differing bits, where bits of the mask
    ``fixed`` must agree.  Nodes whose codes are all in the group of the code
    searched for are skipped too, so dense groups cost no comparison of all pairs.
    """
    codes = np.unique(codes)
    codes = codes[np.argsort(gray_rank(codes), kind="stable")]
    n, fixed = len(codes), np.uint64(fixed)
    levels = _levels(codes)
    labels = np.arange(n)

    def near(x: np.ndarray) -> np.ndarray:
        return (np.bitwise_count(x) <= limit) & ((x & fixed) == 0)

    for step in range(1, min(FANOUT, n)):  # neighbours first: most members of a dense group meet here
        close = np.flatnonzero(near(codes[step:] ^ codes[:-step]))
        labels = join_labels(labels, close, close + step)
    for begin in range(0, n, QUERIES):
        ranges = [(labels, labels)]
        for pattern, _ in levels[1:]:
            starts = np.arange(0, len(ranges[-1][0]), FANOUT)
            ranges.append((np.minimum.reduceat(ranges[-1][0], starts), np.maximum.reduceat(ranges[-1][1], starts)))
        top = len(levels) - 1
        queries, nodes = np.arange(begin, min(begin + QUERIES, n)), np.arange(len(levels[top][0]))
        work = [(top, np.repeat(queries, len(nodes)), np.tile(nodes, len(queries)))]
        links = [(np.empty(0, int), np.empty(0, int))]
        while work:
            level, q, node = work.pop()
            if len(q) > BLOCK:
                work += [(level, q[i : i + BLOCK], node[i : i + BLOCK]) for i in range(0, len(q), BLOCK)]
                continue
            pattern, mask = levels[level]
            low, high = ranges[level]
            keep = near((codes[q] ^ pattern[node]) & mask[node]) & ~((low[node] == labels[q]) & (high[node] == labels[q]))
            keep &= (node + 1) * FANOUT**level > q  # each pair once
            q, node = q[keep], node[keep]
            if level == 0:
                links.append((q, node))
            elif len(q):
                child = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                q = np.repeat(q, FANOUT)
                real = child < len(levels[level - 1][0])
                work.append((level - 1, q[real], child[real]))
        labels = join_labels(labels, np.concatenate([x for x, _ in links]), np.concatenate([y for _, y in links]))
    return codes, labels
