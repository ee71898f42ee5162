"""Counting quotient filters that lose nothing: exact counts of word-id phrases in few bytes.

A phrase of two or three ids below 2**32 is turned, invertibly, into a quotient and a
remainder.  The remainder is every id but the first, packed whole; the quotient is the first
id combined with a hash of the remainder, which spreads common first words evenly.  Entries are
sorted by quotient and remainder, so a quotient is stored as its distance from the one before,
usually in one byte, and two filters are merged like sorted lists.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

from .word_hashes import mixed

WIDE = 255  # marks a value that does not fit a byte and follows in the list of wide values


class Filter(NamedTuple):
    quotients: np.ndarray  # uint64, ascending
    remainders: np.ndarray  # uint64, ascending within a quotient
    counts: np.ndarray  # int64

    def part(self, start: int, end: int) -> Filter:
        return Filter(*(array[start:end] for array in self))


def _spread(remainders: np.ndarray, bits: int) -> np.ndarray:
    return mixed(remainders, 12) & np.uint64((1 << bits) - 1)


def summed(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray, bits: int, size: int) -> Filter:
    """A filter of entries in any order; those that are equal become one with their total count."""
    width = bits * (size - 1)
    if bits + width <= 64:
        keys = quotients << np.uint64(width) | remainders
        order = np.argsort(keys, kind="stable")
    else:
        order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    firsts = np.flatnonzero(new)
    totals = np.add.reduceat(counts[order], firsts) if len(firsts) else counts[:0]
    return Filter(quotients[firsts], remainders[firsts], totals)


def phrase_filter(ids: np.ndarray, size: int, bits: int) -> Filter:
    """Counts of all runs of ``size`` ids without a 0 among them.  Every id has at most ``bits`` bits."""
    ids = ids.astype(np.uint64)
    runs = max(0, len(ids) - size + 1)
    whole = np.ones(runs, dtype=bool)
    remainders = np.zeros(runs, dtype=np.uint64)
    for i in range(size):
        word = ids[i:i + runs]
        whole &= word != 0
        if i:
            remainders = remainders << np.uint64(bits) | word
    remainders = remainders[whole]
    return summed(ids[:runs][whole] ^ _spread(remainders, bits), remainders,
                  np.ones(len(remainders), dtype=np.int64), bits, size)


def phrases(entries: Filter, size: int, bits: int) -> list[np.ndarray]:
    """The ids of all phrases of a filter, one array for each word of a phrase."""
    mask = np.uint64((1 << bits) - 1)
    rest = [entries.remainders >> np.uint64(bits * i) & mask for i in reversed(range(size - 1))]
    return [entries.quotients ^ _spread(entries.remainders, bits), *rest]


def merged(filters: list[Filter], bits: int, size: int) -> Filter:
    """One filter with the total counts of several."""
    return summed(*(np.concatenate(arrays) for arrays in zip(*filters)), bits, size)


def _small(values: np.ndarray) -> bytes:
    """Values of a byte each, with wide ones in a list at the end."""
    wide = values >= WIDE
    return np.where(wide, WIDE, values).astype(np.uint8).tobytes() + values[wide].astype("<u8").tobytes()


def _unpacked(data: memoryview, n: int) -> tuple[np.ndarray, memoryview]:
    values = np.frombuffer(data[:n], dtype=np.uint8).astype(np.uint64)
    wide = np.flatnonzero(values == WIDE)
    end = n + 8 * len(wide)
    values[wide] = np.frombuffer(data[n:end], dtype="<u8")
    return values, data[end:]


def to_bytes(entries: Filter, size: int, bits: int) -> bytes:
    width = -(-bits * (size - 1) // 8)
    remainders = entries.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    gaps = np.diff(entries.quotients, prepend=np.uint64(0))
    return b"".join([struct.pack("<q", len(gaps)), _small(gaps), _small(entries.counts), remainders.tobytes()])


def from_bytes(data: bytes, size: int, bits: int) -> Filter:
    width = -(-bits * (size - 1) // 8)
    n, = struct.unpack_from("<q", data)
    gaps, rest = _unpacked(memoryview(data)[8:], n)
    counts, rest = _unpacked(rest, n)
    remainders = np.zeros((n, 8), dtype=np.uint8)
    remainders[:, :width] = np.frombuffer(rest, dtype=np.uint8).reshape(n, width)
    return Filter(np.cumsum(gaps, dtype=np.uint64), remainders.reshape(-1).view("<u8"), counts.astype(np.int64))
