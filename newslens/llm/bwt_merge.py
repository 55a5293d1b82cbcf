"""Merging Burrows-Wheeler transforms by refining how their suffixes interleave.

A transform lists, for the sorted suffixes of a shard, the symbol before each. To
merge two, start with any interleaving and sort it stably by those symbols, again and
again. After h rounds all suffixes lie in the order of their first h symbols, and a
border between two neighbours that appears in round h says that h - 1 symbols are
common. Neither shard's suffixes are sorted again. Here a symbol stands for ``step``
bytes, so one round covers ``step`` bytes of depth.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from newslens.llm import scan


@dataclass
class Transform:
    """Positions of the sorted suffixes, and the symbol before each."""

    order: np.ndarray
    before: np.ndarray


def ring_hashes(data: np.ndarray, step: int) -> np.ndarray:
    """A hash for each position of the ``step`` bytes that begin there, going on from the end to the start."""
    return scan.SpanHash(np.concatenate([data, np.resize(data, step - 1)])).windows(step)


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Stable sorting permutation of non-negative numbers, by 16 bits at a time."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    high = keys >> 16
    if high.any():
        order = order[stable_order(high[order])]
    return order


def transform(values: np.ndarray, start: int, end: int, step: int, rounds: int) -> Transform:
    """Sort the suffixes of one shard to a depth of ``rounds`` symbols, by doubling."""
    n = end - start
    rank, width = values[start:end], 1
    order = stable_order(rank)
    while width < rounds:
        after = rank[(np.arange(n) + width * step) % n]
        order = stable_order(after)
        order = order[stable_order(rank[order])]
        first, second = rank[order], after[order]
        new = np.zeros(n, dtype=np.int64)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(new)
        width *= 2
    return Transform(order + start, values[start + (order - step) % n])


def merge(a: Transform, b: Transform, rounds: int) -> tuple[Transform, np.ndarray]:
    """The common transform, and group numbers of suffixes whose first ``rounds`` symbols are equal."""
    n = len(a.order) + len(b.order)
    from_b = np.zeros(n, dtype=bool)
    from_b[len(a.order) :] = True
    group = np.zeros(n, dtype=np.int32)
    before = np.empty(n, dtype=np.int64)
    for _ in range(rounds):
        before[~from_b], before[from_b] = a.before, b.before
        order = stable_order(before)
        from_b, group, symbol = from_b[order], group[order], before[order]
        border = np.zeros(n, dtype=np.int32)
        border[1:] = (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(border, dtype=np.int32)
    positions = np.empty(n, dtype=np.int64)
    positions[~from_b], positions[from_b] = a.order, b.order
    before[~from_b], before[from_b] = a.before, b.before
    return Transform(positions, before), group


def equal_prefixes(data: np.ndarray, shards: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes and group numbers, equal where the first ``length`` bytes are.

    ``shards`` are the bounds of the shards, 0 and the end included. A suffix near its
    shard's end goes on at the shard's start.
    """
    step = max(d for d in range(1, 17) if length % d == 0)
    rounds = length // step
    # A symbol that spans two shards would differ from the ring's, so each shard has its own.
    hashes = np.concatenate([ring_hashes(data[a:b], step) for a, b in zip(shards, shards[1:], strict=False)])
    values = np.unique(hashes, return_inverse=True)[1]
    queue = [transform(values, a, b, step, rounds) for a, b in zip(shards, shards[1:], strict=False)]
    empty = Transform(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    if len(queue) == 1:
        queue.append(empty)
    while True:
        merged, group = merge(queue.pop(0), queue.pop(0), rounds)
        if not queue:
            return merged.order, group
        queue.append(merged)
