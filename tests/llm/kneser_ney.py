"""A modified Kneser-Ney model in memory, to compare the distributed one with."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketlens.llm.quality import ORDER

_BITS = np.uint64(8 * ORDER)


@dataclass
class Level:
    """N-grams of one length: sorted keys with log probabilities, and sorted contexts with log back-off weights."""

    keys: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


def _shorter(keys: np.ndarray, size: int) -> np.ndarray:
    """Keys without their first byte, for n-grams of `size` bytes."""
    language = keys >> _BITS << _BITS
    return language | (keys & np.uint64((1 << 8 * (size - 1)) - 1))


def _context(keys: np.ndarray) -> np.ndarray:
    """Keys without their last byte."""
    return (keys >> _BITS << _BITS) | ((keys & np.uint64((1 << 8 * ORDER) - 1)) >> np.uint64(8))


class KneserNey:
    """Interpolated modified Kneser-Ney model of byte n-grams of up to `ORDER`, for several languages."""

    def __init__(self, keys: np.ndarray, uses: np.ndarray):
        order = np.argsort(keys)
        counts = [(keys[order], uses[order])]
        for size in range(ORDER, 1, -1):  # below the longest: in how many different places an n-gram occurs
            counts.append(np.unique(_shorter(counts[-1][0], size), return_counts=True))
        self.levels: list[Level] = []
        for keys, uses in reversed(counts):
            self.levels.append(self._level(keys, uses, len(self.levels) + 1))

    def _level(self, keys: np.ndarray, uses: np.ndarray, size: int) -> Level:
        n = [max(int((uses == i).sum()), 1) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        discount = np.clip([0, *(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))], 0, [0, 0.95, 1.95, 2.95])
        taken = discount[np.minimum(uses, 3)]
        contexts, of = np.unique(_context(keys), return_inverse=True)
        total = np.bincount(of, uses, len(contexts))
        backoff = np.maximum(np.bincount(of, taken, len(contexts)) / np.maximum(total, 1), 1e-9)
        lower = self._lower(_shorter(keys, size)) if size > 1 else np.full(len(keys), 1 / 256)
        return Level(keys, np.log((uses - taken) / total[of] + backoff[of] * lower), contexts, np.log(backoff))

    def _lower(self, keys: np.ndarray) -> np.ndarray:
        return np.exp(self.log_chance(keys))

    def log_chance(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each key after the bytes before it."""
        out = np.zeros(len(keys))
        left = np.arange(len(keys))
        for size in range(len(self.levels), 0, -1):
            level = self.levels[size - 1]
            at, hit = _find(level.keys, keys)
            out[left[hit]] += level.chance[at[hit]]
            left, keys = left[~hit], keys[~hit]
            at, known = _find(level.contexts, _context(keys))
            out[left[known]] += level.backoff[at[known]]
            keys = _shorter(keys, size)
        out[left] += np.log(1 / 256)
        return out
