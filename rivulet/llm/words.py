"""Words of whole Arrow string columns as 64-bit hashes, computed by numpy over the raw UTF-8 bytes.

A word is a maximal run of bytes of a given class inside one text. Hashes depend on the bytes of the
word only (A-Z count as a-z), so they are equal on every machine and in every run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the working memory to about 40 times this.
BLOCK_BYTES = 1 << 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(excluded: bytes) -> np.ndarray:
    """A table of 256 flags: which bytes belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


# Runs without ASCII white space.
NON_SPACE = byte_class(bytes([0x20, *range(0x09, 0x0E)]))
# Runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(h: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_CODES[65:91] = _CODES[97:123]


class Words(NamedTuple):
    """Words of a column: text i has words `first[i]:first[i + 1]`; start and end are byte positions."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins (nulls are empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def find_words(column: pa.Array, letters: np.ndarray) -> Words:
    data, offsets = raw_bytes(column)
    if not len(data):
        return Words(np.zeros(len(column) + 1, np.int64), *(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64))
    inside = letters[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[:-1][offsets[:-1] < len(data)]  # a word never runs on into the next text
    begins[cuts] = inside[cuts]
    cuts = cuts[cuts > 0]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(np.searchsorted(start, offsets), start, end, _hashes(data, start, end))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word's bytes, a block of words at a time."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK_BYTES)))
        lengths = end[at:to] - start[at:to]
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        power = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER, np.uint64))
        code = _CODES[data[np.repeat(start[at:to], lengths) + place]] * power[place]
        out[at:to] = mix(np.add.reduceat(code, first))
        at = to
    return out
