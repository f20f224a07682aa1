"""Sorted arrays in shared files that tasks map into memory, and their rows by shard.

The files lie in a folder that all executors share.  From a store that can't
be mapped, each worker process copies a file once to a temporary one, which is
unlinked as soon as it is open.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = "shard int, kind string, block binary"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


def shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """A power of two that gives each shard about ``shard_bytes`` of ``text``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << min(16, (size // shard_bytes).bit_length())


def by_shard(kind: str, rows: np.ndarray, by: np.ndarray, shards: int) -> pa.RecordBatch:
    """Rows split by the leading bits of ``by``, one block for each shard; sorted input stays sorted."""
    shard = (by >> np.uint64(64 - shards.bit_length() + 1)).astype(np.uint16) if shards > 1 else np.zeros(len(by), np.uint16)
    order = np.argsort(shard, kind="stable")
    found, at = np.unique(shard[order], return_index=True)
    parts = np.split(rows[order], at[1:]) if len(found) else []
    return pa.record_batch({
        "shard": pa.array(found, pa.int32()), "kind": pa.array([kind] * len(found), pa.string()), "block": pa.array([p.tobytes() for p in parts], pa.binary()),
    })


def keep(folder: str, name: str, *columns: np.ndarray, mark: str | None = None) -> str:
    """Write arrays one after the other under a new name, which is returned: a task that runs twice leaves two files."""
    files, path = open_store(folder)
    files.create_dir(path, recursive=True)
    name = f"{name}-{mark or uuid.uuid4().hex}"
    with files.open_output_stream(f"{path}/{name}", compression=None) as out:
        for column in columns:
            out.write(np.ascontiguousarray(column).tobytes())
    return name


def _values(dtype: np.dtype) -> np.dtype:
    return np.dtype([(name, dtype[name]) for name in dtype.names[1:]])


def keep_table(folder: str, name: str, rows: np.ndarray) -> str:
    """Write rows that are sorted by their first field, a 64-bit key.

    The keys come first, so a search in them touches a few pages of the file.
    """
    values = np.empty(len(rows), _values(rows.dtype))
    for field in values.dtype.names:
        values[field] = rows[field]
    return keep(folder, name, rows[rows.dtype.names[0]], values)


def mapped_table(folder: str, name: str, dtype: np.dtype, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and other fields of a table of ``n`` rows."""
    data = mapped(folder, name, np.dtype("u1"))
    return data[: 8 * n].view("<u8"), data[8 * n :].view(_values(dtype))


@lru_cache(maxsize=4096)
def mapped(folder: str, name: str, dtype: np.dtype) -> np.ndarray:
    files, path = open_store(folder)
    if isinstance(files, fs.LocalFileSystem):
        return np.asarray(np.memmap(f"{path}/{name}", dtype, "r"))
    with tempfile.TemporaryFile() as copy, files.open_input_stream(f"{path}/{name}", compression=None) as source:
        while data := source.read(1 << 22):
            copy.write(data)
        copy.flush()
        return np.asarray(np.memmap(copy, dtype, "r"))


def by_file(files: dict[int, tuple[str, int]], shards: int, keys: np.ndarray) -> Iterator[tuple[str, int, int, int]]:
    """``name, rows, low, high`` of each file that may hold some of the sorted keys, those from low to high."""
    width = 64 - shards.bit_length() + 1
    for shard, (name, rows) in files.items():
        low = np.searchsorted(keys, np.uint64(shard << width)) if width < 64 else 0
        high = np.searchsorted(keys, np.uint64(((shard + 1) << width) - 1), side="right") if width < 64 else len(keys)
        if low < high and rows:
            yield name, rows, int(low), int(high)


def look_up(folder: str, files: dict[int, tuple[str, int]], shards: int, keys: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """The stored row of each key, zeros where there is none; keys and tables are sorted."""
    out = np.zeros(len(keys), dtype)
    for name, rows, low, high in by_file(files, shards, keys):
        known, values = mapped_table(folder, name, dtype, rows)
        at = np.minimum(np.searchsorted(known, keys[low:high]), rows - 1)
        hit = np.flatnonzero(known[at] == keys[low:high])
        found = values[at[hit]]
        out[dtype.names[0]][low + hit] = keys[low + hit]
        for field in values.dtype.names:
            out[field][low + hit] = found[field]
    return out
