"""Cutting-stock patterns by column generation.

Given how many pieces of each width there are, find how often to use which
combination of widths so that the fewest bins are needed.  The linear program
starts with greedy patterns; a knapsack dynamic program then prices new ones
until none would help noticeably.
"""

from __future__ import annotations

import numpy as np

PATTERNS_A_ROUND = 50


def best_patterns(prices: np.ndarray, widths: np.ndarray, capacity: int,
                  most: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: (the highest total price, patterns that come close to it).

    Each pattern is the dearest one that holds a certain width.
    """
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(widths, np.arange(capacity + 1), side="right")
    for room in range(int(widths[0]), capacity + 1):
        totals = value[room - widths[:fitting[room]]] + prices[:fitting[room]]
        best = totals.argmax()
        if totals[best] > value[room - 1]:
            value[room], choice[room] = totals[best], best
        else:
            value[room] = value[room - 1]
    totals = value[capacity - widths] + prices
    leading = np.argsort(-totals)[:most]
    patterns = np.zeros((len(leading), len(widths)))
    for pattern, k in zip(patterns, leading, strict=True):
        pattern[k] += 1
        room = capacity - widths[k]
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                pattern[choice[room]] += 1
                room -= widths[choice[room]]
    return float(value[capacity]), patterns


def greedy_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """A first basis, one pattern in each column: widest pieces first.

    Each pattern is used until one of its widths runs out, which the later ones
    do without, so the columns are independent.
    """
    left = demand.astype(float)
    patterns = np.zeros((len(widths), len(widths)))
    open_widths = list(range(len(widths)))
    while open_widths:
        pattern, room = np.zeros(len(widths)), capacity
        for k in reversed(open_widths):
            pattern[k] = room // widths[k]
            room -= int(pattern[k]) * widths[k]
        held = np.flatnonzero(pattern)
        ends = held[(left[held] / pattern[held]).argmin()]
        left -= pattern * (left[ends] / pattern[ends])
        patterns[:, ends] = pattern
        open_widths.remove(int(ends))
    return patterns


def solve(widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 5e-4,
          rounds: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """(patterns, uses): pieces of each width per pattern, and how often to use it.

    ``widths`` is ascending and ``demand`` positive.  The uses are fractional and
    meet the demand exactly; the search ends within ``gap`` of the least number
    of bins.
    """
    count = len(widths)
    if not count:
        return np.zeros((0, 0)), np.zeros(0)
    patterns = greedy_patterns(widths, demand, capacity)
    inverse = np.linalg.inv(patterns)
    uses = np.maximum(inverse @ demand, 0)
    least = float(widths @ demand) / capacity
    for _ in range(rounds):
        value, found = best_patterns(inverse.sum(axis=0), widths, capacity, PATTERNS_A_ROUND)
        least = max(least, uses.sum() / value)  # no solution can beat this bound
        if value <= 1 + 1e-9 or uses.sum() <= least * (1 + gap):
            break
        for pattern in found:
            if inverse.sum(axis=0) @ pattern <= 1 + 1e-9:
                continue  # the patterns taken before have made it useless
            change = inverse @ pattern
            ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
            leaving = int(ratios.argmin())
            step = ratios[leaving]
            uses -= step * change
            uses[leaving] = step
            np.maximum(uses, 0, out=uses)
            patterns[:, leaving] = pattern
            pivot = inverse[leaving] / change[leaving]
            inverse -= np.outer(change, pivot)
            inverse[leaving] = pivot
    return patterns.T, uses
