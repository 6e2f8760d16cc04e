"""Columnar text handling: words and rolling hashes of whole Arrow batches.

Texts are processed as bytes in numpy, a bounded number of bytes at a time, so
that a task's memory does not grow with the batch. A single very long text is
one slice of its own. Word rules are byte tables: every byte of a UTF-8
sequence is 0x80 or more, so a rule that keeps or drops all non-ASCII
characters alike can be decided byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


class Slice(NamedTuple):
    """Some consecutive texts of a batch: rows first..first+len(offsets)-2."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: byte ranges, and per text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def word_bytes(kind: str) -> np.ndarray:
    """Which bytes belong to words.

    ``spaced``: everything but the ASCII white space 0x20 and 0x09-0x0D.
    ``alphanumeric``: ASCII letters and digits and every non-ASCII character.
    """
    table = np.zeros(256, dtype=bool)
    if kind == "spaced":
        table[:] = True
        table[[0x20, *range(0x09, 0x0E)]] = False
    elif kind == "alphanumeric":
        for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
            table[low:high] = True
    else:
        raise ValueError(f"unknown word rule {kind!r}")
    return table


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Consecutive texts of at most `limit` bytes together, or one longer text; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, raw_offsets, raw_data = texts.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw_data, dtype=np.uint8) if raw_data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(part: Slice, table: np.ndarray) -> Words:
    """Byte ranges of the words of every text of a slice."""
    inside = table[part.data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(inside))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, part.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser that spreads every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _letters() -> np.ndarray:
    """A random number per byte; capital ASCII letters have that of their small letter."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    table[0x41:0x5B] = table[0x61:0x7B]
    return table


_LETTERS = _letters()


def _power(which: str, length: int) -> np.ndarray:
    known = _powers.get(which)
    if known is None or len(known) < length:
        known = np.full(max(length, SLICE_BYTES + 1), _BASE if which == "up" else _INVERSE, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if length <= 4 * SLICE_BYTES:
            _powers[which] = known
    return known[:length]


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which `range_hashes` takes the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * _power("down", len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, A-Z taken as a-z; equal ranges hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power("up", len(sums))[starts])


def word_hashes(part: Slice, words: Words) -> np.ndarray:
    """One 64-bit hash per word, ASCII case ignored."""
    return range_hashes(byte_sums(part.data), words.starts, words.ends)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` consecutive words; entry i starts at word i (the last size-1 are missing)."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(size):
        total = mix(total + hashes[step : step + count] + np.uint64(step + 1))
    return total


def list_bounds(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive lists of the given lengths."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds
