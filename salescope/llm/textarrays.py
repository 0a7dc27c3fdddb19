"""Words of many texts at once, as numpy arrays over the Arrow text buffer.

A column of texts arrives in a task as one UTF-8 buffer with an offset per
text. Finding words and hashing them directly on that buffer costs a few
nanoseconds a byte and creates no Python string per word. Long columns are
cut into chunks of bounded size, so the temporary arrays stay small however
long the texts of a batch are; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

_U64 = np.uint64
_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_RADIX, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=_U64) * _U64(2) + _U64(1)

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: True for the bytes of words that end at ASCII white space only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

_powers = [np.ones(1, dtype=_U64), np.ones(1, dtype=_U64)]


class Chunk(NamedTuple):
    """Whole texts of a batch: ``rows`` in the batch, their bytes, and where each begins and ends."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Begin and end byte of every word, and the first word's number for every text (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``limit`` bytes; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        bounds = offsets[at : to + 1]
        yield Chunk(slice(at, to), data[bounds[0] : bounds[-1]], bounds - bounds[0])
        at = to


def words(chunk: Chunk, is_word: np.ndarray = NOT_SPACE) -> Words:
    """Longest runs of bytes that ``is_word`` (256 booleans) accepts; no run crosses two texts."""
    n = len(chunk.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(chunk.bounds), np.int64))
    inside = np.zeros(n + 2, dtype=bool)
    np.take(is_word, chunk.data, out=inside[1:-1])
    new = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    begins = chunk.bounds[:-1][chunk.bounds[:-1] < n]
    new[begins] = inside[1:-1][begins]
    stops = chunk.bounds[1:][chunk.bounds[1:] > 0] - 1
    last[stops] = inside[1:-1][stops]
    starts, ends = np.flatnonzero(new), np.flatnonzero(last) + 1
    return Words(starts, ends, np.searchsorted(starts, chunk.bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all others (one to one)."""
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return h ^ (h >> _U64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``codes[start:end]`` of 64-bit codes.

    A polynomial in an odd radix modulo 2**64: a prefix sum gives every span
    in constant time, and the radix's inverse makes it independent of place.
    """
    n = len(codes) + 1
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for k, base in enumerate((_RADIX, _INVERSE)):
            table = np.full(size, base, dtype=_U64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    up, down = _powers
    total = np.zeros(n, dtype=_U64)
    np.cumsum(codes * up[: n - 1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(_U64))


def word_hashes(chunk: Chunk, found: Words) -> np.ndarray:
    """64-bit hash of each word with A-Z lower-cased; equal words have equal hashes."""
    return span_hashes(BYTE_CODES[LOWER][chunk.data], found.starts, found.ends)
