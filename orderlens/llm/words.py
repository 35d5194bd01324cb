"""Vectorised hashing of the words of many texts at once.

Texts are read as UTF-8 bytes. A table of 256 flags says which bytes belong to
words, so a word class such as "anything but ASCII white space" is exact for
every language, and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer single text is hashed alone.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def word_class(separators: str) -> np.ndarray:
    """Flags of the bytes that belong to words, given the ASCII separators."""
    flags = np.ones(256, dtype=bool)
    flags[np.frombuffer(separators.encode("ascii"), dtype=np.uint8)] = False
    return flags


#: Words are what stands between ASCII white space.
SPACED = word_class(" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
ALPHANUMERIC = word_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


class Texts(NamedTuple):
    """Adjacent texts: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Hashes of the words of adjacent texts, with each word's first and last
    byte; text i has the words ``first[i]`` to ``first[i + 1] - 1``."""

    hashes: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """The texts of an Arrow column (null: empty) in slices of about ``limit``
    bytes, each with the row number of its first text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield row, Texts(bytes_[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def whole_texts(column: pa.Array) -> Texts:
    """All texts of an Arrow column, without copying them."""
    return next((texts for _, texts in text_slices(column, 2**62)), Texts(np.empty(0, np.uint8), np.zeros(1, np.int64)))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1024), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: Texts, in_word: np.ndarray, lower: bool = True) -> Words:
    """Hash every word; ``lower`` reads A-Z as a-z."""
    n = len(texts.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = in_word[texts.data]
    starts, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    starts[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    begins, ends = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[texts.data] * powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * powers(_BASE_INVERSE, n + 1)[begins])
    return Words(hashes, np.searchsorted(begins, texts.bounds), begins, ends)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` adjacent words, by its first word; runs that
    cross into the next text are included and have to be left out by position."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    count = len(hashes) - size + 1
    out = hashes[:count].copy()
    for step in range(1, size):
        out = out * np.uint64(_BASE) + hashes[step:step + count]
    return mix(out)


def within_texts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the runs of ``size`` adjacent words that stay within a text,
    and the number of the text each is in."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - before[text] + first[:-1][text], text


def find_in(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` are among ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values
