"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a maximal run of bytes other than space and the ASCII controls from tab
to carriage return. Equal words have equal 64-bit hashes; different words share a
hash with a chance of about 2^-64 for each pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S32, _S29 = np.uint64(32), np.uint64(29)


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (followed by eight zeros) and where each text starts in them; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.zeros(last - first + 8, np.uint8)
    if last > first:
        data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    if lower:
        data = _LOWER[data]
    return data, offsets - first


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> _S32)) * _M2
    h ^= h >> _S29
    h *= _M1
    return h ^ (h >> _S32)


@dataclass
class Words:
    """``hashes`` of all words in order; text i has words ``first[i]`` to ``first[i + 1]``; bytes are ``data[start:end]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts, lower)
    inside = ~_GAP[data]
    inside[-8:] = False
    lengths = np.diff(offsets)
    heads, tails = offsets[:-1][lengths > 0], offsets[1:][lengths > 0] - 1
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[heads], after[tails] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(hash_spans(data, start, end), np.searchsorted(start, offsets), start, end, data)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes at a time; ``data`` ends with eight spare bytes."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    left = end - start
    h = left.astype(np.uint64) * _M1
    rows, at = None, start
    while len(at):
        x = eight[at] & _KEEP[np.minimum(left, 8)]
        if rows is None:
            h = (h ^ x) * _M2
            h ^= h >> _S32
            rows = np.flatnonzero(left > 8)
            at, left = start[rows] + 8, left[rows] - 8
        else:
            part = (h[rows] ^ x) * _M2
            h[rows] = part ^ (part >> _S32)
            more = left > 8
            rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return mix(h)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, ``len(hashes) - size + 1`` of them; runs may span texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, step, out, done = hashes, 1, None, 0
    while True:
        if size & step:
            part = power[done:done + n]
            out = part.copy() if out is None else mix(out * _M1 + part)
            done += step
        if done == size:
            return mix(out + np.uint64(size))
        power = mix(power[:-step] * _M1 + power[step:])
        step *= 2


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Whether a run of ``size`` words starting at each word stays inside its text."""
    counts = np.diff(first)
    ends = np.repeat(first[1:], counts)
    return np.arange(first[-1]) + size <= ends


def whole_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each text's words in order; both are 0 for a text without words."""
    place = (np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64)
    out = np.zeros((2, len(words.first) - 1), np.uint64)
    full = words.counts > 0
    if full.any():
        for k in (0, 1):
            one = mix(words.hashes + (place * np.uint64(2) + np.uint64(k)) * _M1)
            out[k, full] = np.add.reduceat(one, words.first[:-1][full])
    return out[0], out[1]
