"""Arrays that tasks write to shared storage and workers map into memory.

The folder must be one that the driver and all executors reach.  On a mounted file system,
arrays are memory-mapped, so workers of one machine share them and read only the pages
they touch; from other storage they are loaded on first use.
"""

from __future__ import annotations

import functools
import io
import re
import uuid

import numpy as np
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array whole or not at all, so that a repeated task replaces it by the same one."""
    files, path = _located(f"{folder}/{name}.npy")
    data = io.BytesIO()
    np.save(data, array)
    part = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(data.getbuffer())
    files.move(part, path)


@functools.lru_cache(maxsize=4096)
def load_array(folder: str, name: str) -> np.ndarray:
    files, path = _located(f"{folder}/{name}.npy")
    if isinstance(files, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with files.open_input_file(path) as source:
        return np.load(io.BytesIO(source.readall()))


def look_up(folder: str, table: str, hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where sharded sorted keys hold the hashes: (order, shard, position) with position -1 for those not held.

    Queries are taken in key order, so each worker reads an array from front to back.
    """
    order = np.argsort(hashes)
    hashes = hashes[order]
    borders = np.searchsorted(hashes, [np.uint64((s << 64) // shards) for s in range(shards)])
    borders = np.append(borders, len(hashes))
    positions = np.full(len(hashes), -1)
    for shard in np.flatnonzero(np.diff(borders)):
        keys = load_array(folder, f"{table}-{shard}")
        part = hashes[borders[shard]:borders[shard + 1]]
        part = part if keys.dtype == np.uint64 else short_keys(part, shards)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            positions[borders[shard]:borders[shard + 1]] = np.where(keys[at] == part, at, -1)
    return order, np.repeat(np.arange(shards), np.diff(borders)), positions


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash: equal ranges of the 64-bit space."""
    borders = np.array([(s << 64) // shards for s in range(shards)], dtype=np.uint64)
    return np.searchsorted(borders, hashes, "right") - 1


def short_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The 32 bits that tell apart the hashes of one shard, in their order."""
    borders = np.array([(s << 64) // shards for s in range(shards)], dtype=np.uint64)
    width = max(0, ((1 << 64) // shards).bit_length() - 32)
    return ((hashes - borders[shard_of(hashes, shards)]) >> np.uint64(width)).astype(np.uint32)
