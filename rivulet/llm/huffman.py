"""Canonical Huffman codes of limited length for token ids, encoded and decoded by numpy.

Codes are at most MAX_BITS long, so one table lookup decodes a token. The bits of a document are read from many places at
once: every SEGMENT tokens a checkpoint gives the bit offset at which decoding can start.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_BITS = 20
SEGMENT = 512


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of each id by package-merge: the shortest code in which no length exceeds `max_bits`.

    Ids with count 0 get length 0, that is, no code. A single id gets one bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    level, packages = single, []
    for _ in range(max_bits - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        place = np.argsort(both, kind="stable")
        packages.append(place >= len(single))
        level = both[place]
    take = 2 * len(single) - 2  # of the last level; then twice the packages among them, level by level
    for package in reversed(packages):
        pairs = int(package[:take].sum())
        lengths[order[: take - pairs]] += 1
        take = 2 * pairs
    lengths[order[:take]] += 1
    return lengths


class Code(NamedTuple):
    """A canonical code: shorter codes come first, equally long ones in the order of their ids."""

    lengths: np.ndarray
    codes: np.ndarray
    ids: np.ndarray  # ids by the next `bits` bits
    bits: int


def canonical_code(lengths: np.ndarray) -> Code:
    bits = int(lengths.max(initial=1))
    order = np.flatnonzero(lengths)
    order = order[np.argsort(lengths[order], kind="stable")]
    room = 1 << (bits - lengths[order].astype(np.int64))
    starts = np.cumsum(room) - room
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts >> (bits - lengths[order].astype(np.int64))
    ids = np.zeros(1 << bits, np.uint32)
    ids[: room.sum()] = np.repeat(order.astype(np.uint32), room)
    return Code(lengths, codes, ids, bits)


def segments(sizes: np.ndarray) -> np.ndarray:
    """How many segments documents of these numbers of tokens have."""
    return -(-sizes // SEGMENT)


def encode(code: Code, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode documents of `sizes` tokens, joined in `ids`: the bytes, where each document begins, all checkpoints.

    Every document begins at a whole byte and has at least one token. Checkpoints count bits from its beginning.
    """
    lengths = code.lengths[ids].astype(np.int64)
    ends = np.cumsum(lengths)
    first = np.cumsum(sizes) - sizes
    before = ends[first] - lengths[first]
    whole = -(-(np.append(before[1:], ends[-1:]) - before) // 8)
    starts = np.cumsum(whole) - whole
    at = ends - lengths + np.repeat(starts * 8 - before, sizes)
    # Each code lies in one or two words of 32 bits; codes share no bit, so adding them joins them.
    word = at >> 5
    wide = code.codes[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
    count = int(word[-1]) + 2
    words = np.bincount(word, (wide >> np.uint64(32)).astype(np.float64), count)
    words += np.bincount(word + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), count)
    data = words.astype(np.uint32).astype(">u4").view(np.uint8)[: whole.sum()]
    many = segments(sizes)
    inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    places = at[np.repeat(first, many) + inside * SEGMENT] - np.repeat(starts * 8, many)
    return data, starts, places


def decode(code: Code, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The joined ids of documents encoded by `encode`. All segments are read side by side, longest first."""
    words = np.concatenate([data, np.zeros(8 + -len(data) % 4, np.uint8)]).view(">u4").astype(np.uint64)
    many = segments(sizes)
    inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    length = np.minimum(np.repeat(sizes, many) - inside * SEGMENT, SEGMENT)
    target = np.repeat(np.cumsum(sizes) - sizes, many) + inside * SEGMENT
    order = np.argsort(-length, kind="stable")
    at, target = (places + np.repeat(starts * 8, many))[order], target[order]
    left = np.searchsorted(-length[order], -np.arange(SEGMENT), side="left")  # segments longer than each step
    out = np.empty(int(sizes.sum()), np.uint32)
    for step in range(int(length.max(initial=0))):
        now = at[: left[step]]
        word = now >> 5
        window = (words[word] << np.uint64(32)) | words[word + 1]
        found = code.ids[(window << (now & 31).astype(np.uint64)) >> np.uint64(64 - code.bits)]
        out[target[: left[step]] + step] = found
        now += code.lengths[found]
    return out
