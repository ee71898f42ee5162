"""Hashes of all words of a batch of texts, computed with numpy on the texts' UTF-8 bytes.

A word's hash is the polynomial of its bytes modulo 2**64, taken as a difference of
prefix sums, so the cost per byte is a handful of array operations and no Python
object is made for a word.  Such hashes are the same for some long words that repeat a
doubling pattern, so words of 256 bytes or more get a cryptographic hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
LONG_WORD = 256
BASE = 0x9E3779B97F4A7C15
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of words cut at white space only, and of words of letters and digits (all non-ASCII characters count as letters).
SPACED = ~WHITE
LETTERS = np.array([i >= 0x80 or chr(i).isalnum() for i in range(256)])
#: A random value per byte; in FOLDED, upper-case ASCII letters have those of their lower case.
CASED = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = CASED.copy()
FOLDED[65:91] = CASED[97:123]
_powers = {}


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base & (2**64 - 1), dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    out = values ^ np.uint64(seed * 0xD1342543DE82EF95 & (2**64 - 1))
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class Words(NamedTuple):
    first_row: int
    firsts: np.ndarray  # for each text and one more, the index of its first word
    hashes: np.ndarray
    starts: np.ndarray  # byte positions in the chunk
    ends: np.ndarray
    sums: np.ndarray  # prefix sums of the chunk's bytes

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges of the chunk."""
        inverse = powers(len(self.sums), pow(BASE, -1, 2**64))
        return mixed((self.sums[ends] - self.sums[starts]) * inverse[starts])


def chunks_of(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and text borders of chunks of whole texts of about that many bytes.  Null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def byte_sums(chunk: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``Words.parts`` gets the hash of any range of bytes."""
    sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
    np.cumsum(values[chunk] * powers(len(chunk)), out=sums[1:])
    return sums


def words_of(texts: pa.Array, kind: np.ndarray = SPACED, chunk_bytes: int = CHUNK_BYTES,
             values: np.ndarray = FOLDED) -> Iterator[Words]:
    """The words of all texts, by default whatever their ASCII case, in chunks of whole texts.  A null text has none."""
    for row, chunk, borders in chunks_of(texts, chunk_bytes):
        inside = np.zeros(len(chunk) + 2, dtype=bool)
        inside[1:-1] = kind[chunk]
        full = borders[:-1][borders[1:] > borders[:-1]]
        before, after = inside[:-2].copy(), inside[2:].copy()
        before[full] = False
        after[full[1:] - 1] = False
        starts = np.flatnonzero(inside[1:-1] & ~before)
        ends = np.flatnonzero(inside[1:-1] & ~after) + 1
        words = Words(row, np.searchsorted(starts, borders), np.empty(0, np.uint64), starts, ends,
                      byte_sums(chunk, values))
        hashes = words.parts(starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_WORD):
            digest = blake2b(values[chunk[starts[i]:ends[i]]].astype("<u8").tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        yield words._replace(hashes=hashes)


def word_runs(hashes: np.ndarray, firsts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words of each text, and where each text's runs begin.

    A text of fewer words has one run of all its words, a text without words none.
    """
    n_words = np.diff(firsts)
    gaps = (k - 1) * np.arange(len(n_words))
    padded = np.zeros(len(hashes) + (k - 1) * len(n_words) + k, dtype=np.uint64)
    padded[np.arange(len(hashes)) + np.repeat(gaps, n_words)] = hashes
    runs = np.zeros(len(padded) - k + 1, dtype=np.uint64)
    for i in range(k):
        runs += padded[i:i + len(runs)] * powers(k + 1)[i + 1]
    counts = np.where(n_words > 0, np.maximum(n_words - k + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    return mixed(runs[np.arange(starts[-1]) + np.repeat(firsts[:-1] + gaps - starts[:-1], counts)]), starts


def positions(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(firsts - np.cumsum(lengths) + lengths, lengths)
