"""Hashed word shingles of many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
Whole batches are hashed by array operations: a running polynomial hash gives
every word, and words combine to shingles.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0x94D049BB133111EB)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BATCH_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Powers:
    """Powers of the hash base and of its inverse, as far as needed so far."""

    up = down = np.ones(0, dtype=np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            cls.up = np.cumprod(np.full(size, BASE, dtype=np.uint64))
            cls.down = np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64))
        return cls.up[:size], cls.down[:size]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, first word of each text and the end)."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    space = SPACE[data]
    up, down = _Powers.of(len(data))
    running = np.cumsum(np.where(space, np.uint64(0), VALUES[LOWER[data]] * up))
    edges = np.diff(space.astype(np.int8), prepend=np.int8(1))
    start, stop = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if len(stop) > len(start):
        stop = stop[len(stop) - len(start):]
    before = np.where(start > 0, running[start - 1], np.uint64(0))
    return mix((running[stop] - before) * down[start]), np.searchsorted(start, np.concatenate([[0], ends]))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words has one shingle of all of them; without any it has none.
    """
    sets: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0
    for text in [*texts, None]:
        if group and (size > BATCH_BYTES or len(sets) + len(group) == len(texts)):
            hashes, first = word_hashes(group)
            count = max(len(hashes) - words + 1, 0)
            joined = hashes[:count].copy()
            for k in range(1, words):
                joined = mix(joined * STEP + hashes[k:k + count])
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                if b - a >= words:
                    sets.append(np.unique(joined[a:b - words + 1]))
                elif b > a:
                    short = hashes[a:a + 1]
                    for k in range(a + 1, b):
                        short = mix(short * STEP + hashes[k:k + 1])
                    sets.append(mix(short + np.uint64(b - a)))
                else:
                    sets.append(hashes[:0])
            group, size = [], 0
        if len(sets) + len(group) < len(texts):
            group.append((text or "").encode("utf-8", "replace"))
            size += len(group[-1])
    return sets
