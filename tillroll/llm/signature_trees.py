"""Signature trees: find all similar pairs of sets by descending two trees at once.

A leaf holds one set, hashed into a bitmap.  A node above holds the bits of all
its leaves and the range of their sizes.  Each token that two sets share sets a
bit in both bitmaps, so the common bits of two nodes, plus the tokens that share a
bit with another one, bound the overlap of any pair below them.  Where the bound
is too low for the wanted similarity, no pair below is looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 2048
FANOUT = 8
PAIRS_AT_ONCE = 1 << 16


@dataclass
class Level:
    """The nodes of one level: bitmaps, least and largest size, most tokens beyond the first on a bit."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    spare: np.ndarray


def build_tree(sets: list[np.ndarray]) -> list[Level]:
    """Levels from the leaves, in the order given, up to one root."""
    sizes = np.array([len(s) for s in sets])
    bits = np.zeros((len(sets), BITS), dtype=bool)
    bits[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % np.uint64(BITS)).astype(np.int64)] = True
    levels = [Level(np.packbits(bits, axis=1).view(np.uint64), sizes, sizes, sizes - bits.sum(axis=1))]
    while len(levels[-1].low) > 1:
        below = levels[-1]
        cuts = np.arange(0, len(below.low), FANOUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bits, cuts), np.minimum.reduceat(below.low, cuts),
                            np.maximum.reduceat(below.high, cuts), np.maximum.reduceat(below.spare, cuts)))
    return levels


def possible(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of nodes below which two sets may share ``percent`` of their union."""
    near = (100 * level.high[a] >= percent * level.low[b]) & (100 * level.high[b] >= percent * level.low[a])
    common = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(common + np.minimum(level.spare[a], level.spare[b]),
                         np.minimum(level.high[a], level.high[b]))
    # overlap >= percent / (100 + percent) of both sizes together, which are at least the smallest
    total = level.low[a] + level.low[b]
    return near & ((100 + percent) * overlap >= percent * total)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union."""
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def link_sets(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """The component of each set, as the number of its first member.

    ``groups`` is sorted; sets in different ones are not compared.  Pairs that are linked already,
    through others, are not compared again, so copies cost little.
    """
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    if len(sets) < 2:
        return parent
    levels = build_tree(sets)
    spans, last = [groups], [groups]  # the least and greatest group below each node
    for level in levels[1:]:
        cuts = np.arange(0, len(spans[-1]), FANOUT)
        spans.append(spans[-1][cuts])
        last.append(np.maximum.reduceat(last[-1], cuts))
    top = len(levels) - 1
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(depth, a[half:], b[half:]), (depth, a[:half], b[:half])]
            continue
        keep = (spans[depth][a] <= last[depth][b]) & (spans[depth][b] <= last[depth][a])
        if depth == 0:
            keep &= a < b
            a, b = a[keep], b[keep]
            heads = np.array([root(i) for i in range(len(sets))]) if len(a) > len(sets) else None
            if heads is not None:
                apart = heads[a] != heads[b]
                a, b = a[apart], b[apart]
            ok = possible(levels[0], a, b, percent)
            for i, j in zip(a[ok].tolist(), b[ok].tolist()):
                x, y = root(i), root(j)
                if x != y and linked(sets[i], sets[j], percent):
                    parent[max(x, y)] = min(x, y)
            continue
        a, b = a[keep], b[keep]
        ok = possible(levels[depth], a, b, percent)
        a, b = a[ok], b[ok]
        step = np.arange(FANOUT)
        left = np.repeat((a[:, None] * FANOUT + step), FANOUT, axis=1).ravel()
        right = np.tile(b[:, None] * FANOUT + step, (1, FANOUT)).ravel()
        width = len(levels[depth - 1].low)
        inside = (left < width) & (right < width) & (left <= right)
        stack.append((depth - 1, left[inside], right[inside]))
    return np.array([root(i) for i in range(len(sets))])
