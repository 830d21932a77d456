"""Words of whole texts as numpy arrays, taken straight from Arrow's text buffers.

Words are runs of bytes other than ASCII white space. Everything here works
on a slice of a record batch at a time, so memory follows ``SLICE_BYTES`` (or
the longest single text), not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) for consecutive slices of at most ``max_bytes``, or one text; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + max_bytes, "right")) - 1)
        yield low, texts.slice(low, high - low)
        low = high


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a slice from ``text_slices``, and where each text starts in them (one more at the end)."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    data: np.ndarray  #: bytes of all texts
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, one more at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array, is_gap: np.ndarray = _IS_SPACE) -> Words:
    """Runs of bytes for which ``is_gap`` (256 flags) is false."""
    data, bounds = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    gap = is_gap[data]
    before = np.ones(len(data), bool)
    before[1:] = gap[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = gap[1:]
    starts = np.flatnonzero(~gap & (before | edge[:-1]))
    ends = np.flatnonzero(~gap & (after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def hash_words(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task; ``fold_case`` reads A-Z as a-z."""
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    return hash_spans(values[words.data], words.starts, words.ends)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the 64-bit ``values`` from each start to its end, whatever stands around them."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), dtype=np.uint64, out=sums[1:])
    undo = _powers_of(pow(_BASE, -1, 2**64), len(values))
    return mix((sums[ends] - sums[starts]) * undo[starts])


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` values from each position on; shorter by ``length - 1`` than ``hashes``."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    at = np.arange(n - length + 1)
    return hash_spans(hashes, at, at + length)
