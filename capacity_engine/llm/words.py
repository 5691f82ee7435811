"""Hashes of all words of an Arrow column at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
word's hash is a polynomial in its bytes, taken from running sums over many
words at once, so that no word is ever made into a Python object.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
STRETCH_BYTES = 1 << 19
LETTERS = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class Words(NamedTuple):
    """The words of a column: hashes, byte positions in the column's data, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than rows
    row_bytes: np.ndarray  # where each row's text starts in the data, one more entry than rows


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    powers = np.full(STRETCH_BYTES, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _polynomials(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each word's polynomial in its lower-cased bytes, in stretches of data that need little memory."""
    found = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, at + STRETCH_BYTES, "right")))
        power = 1
        for begin in range(at, int(ends[last - 1]), STRETCH_BYTES):  # one step, but for a word longer than a stretch
            part = data[begin : min(begin + STRETCH_BYTES, int(ends[last - 1]))]
            lower = part + np.uint8(33) * ((part >= 65) & (part <= 90)) + np.uint8(1) * ((part < 65) | (part > 90))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(lower * _powers(BASE)[: len(part)], out=sums[1:])
            if last == first + 1:
                found[first : first + 1] += sums[-1:] * np.uint64(power)
                power = power * pow(BASE, STRETCH_BYTES, 1 << 64) % (1 << 64)
            else:
                own = slice(first, last)
                found[own] = (sums[ends[own] - at] - sums[starts[own] - at]) * _powers(UNBASE)[starts[own] - at]
        first = last
    return found


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: pa.StringArray, letters_only: bool = False) -> Words:
    """All words of all rows, in order; null and empty texts have none.

    With ``letters_only``, ASCII punctuation separates words as white space does.
    """
    row_bytes = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[row_bytes[0] : row_bytes[-1]]
    row_bytes = row_bytes - row_bytes[0]
    in_word = (data != 32) & ((data < 9) | (data > 13))
    if letters_only:
        in_word = LETTERS[data]
    border = np.zeros(len(data) + 1, bool)
    border[row_bytes] = True
    before, after = np.roll(in_word, 1), np.roll(in_word, -1)
    starts = np.flatnonzero(in_word & (border[:-1] | ~before))
    ends = np.flatnonzero(in_word & (border[1:] | ~after)) + 1
    hashes = scramble(_polynomials(data, starts, ends))
    return Words(hashes, starts, ends, np.searchsorted(starts, row_bytes), row_bytes)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` neighbouring words; they may reach over a row's end."""
    total = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for place in range(width):
        total = total * np.uint64(BASE) + hashes[place : place + len(total)]
    return scramble(total)
