"""Maximal repeats of a set of byte strings, from an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

END = 0xFF  # closes each string; never part of UTF-8 text


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes of ``data`` sorted by their first ``depth`` bytes, and the ranks at 8, 16, 32 ... bytes."""
    n = len(data)
    padded = np.concatenate([data, np.full(8, END, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:n + k]
    ranks, length = [], 8
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        ranks.append((length, rank))
        if length >= depth or rank[order[-1]] == n - 1:
            return order, ranks
        after = np.zeros(n, np.int64)
        after[:max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + after
        length *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, ranks: list[tuple[int, np.ndarray]], left: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it, within their strings."""
    n = len(data)
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(b), np.int64)
    inside = lambda x: np.minimum(x, n - 1)
    for length, rank in reversed(ranks):
        x, y = a + shared, b + shared
        shared += length * ((rank[inside(x)] == rank[inside(y)]) & (x < n) & (y < n))
    for _ in range(7):
        x, y = a + shared, b + shared
        shared += (data[inside(x)] == data[inside(y)]) & (x < n) & (y < n)
    return np.concatenate([[0], np.minimum(shared, np.minimum(left[a], left[b]))])


def maximal_repeats(strings: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every maximal repeat of at least ``least`` bytes, with all its occurrences.

    Yields its length, and the string number and offset of each occurrence. Intervals of
    suffixes with a common prefix are found by one scan with a stack; such a prefix is a
    maximal repeat if its occurrences differ in the byte before them (the start of a string
    differs from everything).
    """
    if not strings:
        return
    sizes = np.array([len(s) + 1 for s in strings])
    data = np.frombuffer(bytes([END]).join(strings) + bytes([END]), np.uint8)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(strings)), sizes)
    left = (starts + sizes - 1)[owner] - np.arange(len(data))  # bytes up to the end of the string
    order, ranks = suffix_order(data, int(sizes.max()))
    shared = common_prefixes(data, order, ranks, left)
    before = np.where(np.arange(len(data)) == starts[owner], -1 - owner, np.concatenate([[0], data[:-1]]).astype(np.int64))[order]
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])  # equal at both ends: one byte throughout

    stack: list[tuple[int, int]] = []  # prefix length and first place of each open interval
    previous = -1
    for at in np.flatnonzero(shared >= least).tolist() + [len(order) + 1]:
        heights = [(at, int(shared[at]))] if at < len(order) else []
        if at != previous + 1:
            heights.insert(0, (previous + 1, 0))  # a gap closes all intervals
        for place, height in heights:
            first = place - 1
            while stack and stack[-1][0] > height:
                length, first = stack.pop()
                if changes[first] != changes[place - 1]:
                    found = order[first:place]
                    yield length, owner[found], found - starts[owner[found]]
            if height and (not stack or stack[-1][0] < height):
                stack.append((height, first))
        previous = at
