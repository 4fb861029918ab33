"""Words and shingles of many texts at once, as numpy arrays.

The functions work on Arrow record batches: all texts of a slice lie in one
byte buffer, so finding words and hashing them takes a few array operations
per slice instead of one Python call per word. A slice holds about a megabyte
of text (or one longer text), which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Bytes that separate words: space and the controls tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM_BASE = 0xD6E8FEB86659FD93
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Words of a slice of texts."""

    hashes: np.ndarray  # uint64 per word, equal for equal words
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]


def separators(characters: bytes) -> np.ndarray:
    """A table over the 256 byte values: True where the byte belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(characters)] = False
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the word base and of its inverse modulo 2**64, grown on demand."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_WORD_BASE, _WORD_BASE_INVERSE)):
            steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, text offsets) for slices of a text column.

    A null counts as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Words of the texts in ``data`` with A-Z lower-cased; a word never spans two texts."""
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    total = np.zeros(max(0, len(hashes) - length + 1), dtype=np.uint64)
    for i in range(length):
        total += hashes[i:i + len(total)] * np.uint64(pow(_GRAM_BASE, i, 1 << 64))
    return mix(total)
