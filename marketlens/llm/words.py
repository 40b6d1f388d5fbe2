"""Words of whole texts as numpy arrays, computed on the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space and the control characters tab to
carriage return. Texts are handled in slices of bounded size, so memory
does not depend on the length of a batch; one very long text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
# Bytes of capital letters A-Z as small ones, all others as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces whose texts (or arrays) hold about `limit` bytes (or items) each, at least one row a piece."""
    if not batch.num_rows:
        return
    held = batch.column(column)
    sizes = pc.list_value_length(held) if pa.types.is_list(held.type) else pc.binary_length(held)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and where each text begins and the last ends. Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, at - at[0]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and base ** -i modulo 2 ** 64, for i below size."""
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, independent of where the range lies."""
    size = max(1 << int(len(values)).bit_length(), 1 << 16)
    up, down = _powers(base, size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: byte ranges in `data`, and per text the range of its words."""

    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold: np.ndarray | None = None) -> Words:
        """`fold` maps each byte to another before words are found, for example capitals to small letters."""
        data, at = utf8(texts)
        data = data if fold is None else fold[data]
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = at[:-1][np.diff(at) > 0]
        begins[edges] = inside[edges]
        last = at[1:][np.diff(at) > 0] - 1
        stops[last] = inside[last]
        starts = np.flatnonzero(begins)
        return cls(data, at, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def joined(self) -> tuple[bytes, list[int]]:
        """All words with one space after each, and where each text begins and the last ends."""
        lengths = self.ends - self.starts
        after = np.cumsum(lengths + 1)
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.starts] += 1
        inside[self.ends] -= 1
        out = np.full(int(after[-1]) if len(after) else 0, 32, np.uint8)
        body = np.ones(len(out), bool)
        body[after - 1] = False
        out[body] = self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        return out.tobytes(), np.concatenate([[0], after])[self.first].tolist()

    def owner(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, *prefixes: int) -> np.ndarray:
        """A 64-bit hash of each word. With `prefixes`: one column for the word and one for its first so many bytes each."""
        values = self.data.astype(np.uint64) + np.uint64(1)
        whole = mix(_range_hash(values, self.starts, self.ends, _BASE))
        if not prefixes:
            return whole
        cut = (_range_hash(values, self.starts, np.minimum(self.ends, self.starts + n), _BASE) + np.uint64(n) for n in prefixes)
        return np.stack([whole, *map(mix, cut)], axis=1)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` neighbouring words; entry i starts at word i."""
    starts = np.arange(max(len(hashes) - size + 1, 0))
    return mix(_range_hash(hashes, starts, starts + size, _STEP))


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For each window start of `window_hashes`: whether all its words belong to one text."""
    fits = np.zeros(max(len(words.starts) - size + 1, 0), bool)
    owner = words.owner()
    if len(fits):
        fits[:] = owner[: len(fits)] == owner[size - 1 :]
    return fits
