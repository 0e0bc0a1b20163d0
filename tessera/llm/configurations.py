"""Packing of item lengths into bins by the configuration linear program.

A configuration is a multiset of lengths that fits into one bin; the program covers the demand for
each length with as few configurations as possible.  Its size depends on the capacity only, never
on the number of items: the input is a histogram of lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ETA = 2.0
PER_PRICING = 64


@dataclass(frozen=True)
class Configuration:
    """Lengths of one bin, longest first, and the number of bins filled so."""

    lengths: tuple[int, ...]
    bins: float


def _best_fill(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: for each capacity the highest total price and the length to take first (0: none)."""
    offered = np.flatnonzero(prices > 0)
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    value = prices[offered]
    for c in range(int(offered[0]) if len(offered) else capacity + 1, capacity + 1):
        fits = np.searchsorted(offered, c, "right")
        total = value[:fits] + best[c - offered[:fits]]
        i = int(total.argmax())
        best[c], take[c] = total[i], offered[i]
    return best, take


def solve_relaxation(demand: np.ndarray) -> list[Configuration]:
    """A fractional cover of ``demand[length]`` by configurations, by multiplicative weights.

    A length's price is its share of the bin times exp(ETA * uncovered share of its demand), so that
    lengths lagging behind draw the next configurations.  Each configuration is used until one of its
    lengths is covered, which bounds their number by the capacity.
    """
    capacity = len(demand) - 1
    demand = demand.astype(float)
    open_ = demand.copy()
    size = np.arange(capacity + 1) / capacity
    found = []
    while (open_ > 0).any():
        lag = np.divide(open_, demand, out=np.zeros_like(open_), where=demand > 0)
        prices = np.where(open_ > 0, size * np.exp(ETA * (lag - lag.max())), 0)
        best, take = _best_fill(prices, capacity)
        forced = np.flatnonzero(open_ > 0)
        value = prices[forced] + best[capacity - forced]
        good = forced[value >= value.max() * (1 - 1e-3)]
        for first in good[np.argsort(-lag[good] * good, kind="stable")][:PER_PRICING]:
            lengths, room = [int(first)], capacity - int(first)
            while take[room]:
                lengths.append(int(take[room]))
                room -= lengths[-1]
            kinds, times = np.unique(lengths, return_counts=True)
            bins = float((open_[kinds] / times).min())
            if bins <= 0:
                continue
            open_[kinds] -= bins * times
            open_[kinds[open_[kinds] < 1e-9 * demand[kinds]]] = 0
            found.append(Configuration(tuple(sorted(lengths, reverse=True)), bins))
    return found


def best_fit(demand: np.ndarray) -> list[Configuration]:
    """Pack single items, longest first, each into the fullest bin with room for it."""
    capacity = len(demand) - 1
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = np.zeros(capacity + 1, np.int64)
    for length in range(capacity, 0, -1):
        for _ in range(int(demand[length])):
            at = length + int(np.argmax(rooms[length:] > 0))
            if rooms[at]:
                content = by_room[at].pop()
                rooms[at] -= 1
            else:
                at, content = capacity, []
            content.append(length)
            by_room[at - length].append(content)
            rooms[at - length] += 1
    return [Configuration(tuple(c), 1) for contents in by_room for c in contents]


def pack_histogram(demand: np.ndarray) -> list[Configuration]:
    """Whole numbers of bins that hold exactly ``demand[length]`` items of each length.

    The fractional solution is rounded down; what that leaves over, less than one bin for each
    configuration, is solved again while rounding still fills bins, and the rest is packed by best fit.
    """
    left, packed = demand.astype(np.int64).copy(), []
    left[0] = 0
    while left.any():
        whole = [Configuration(c.lengths, int(c.bins + 1e-9)) for c in solve_relaxation(left) if c.bins + 1e-9 >= 1]
        for c in whole:
            np.subtract.at(left, list(c.lengths), int(c.bins))
        packed += whole
        if sum(c.bins for c in whole) < len(left):
            break
    return packed + best_fit(left)
