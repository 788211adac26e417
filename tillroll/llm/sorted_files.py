"""Sorted arrays in a shared folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyarrow import fs

_OPEN: dict[str, np.ndarray] = {}


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write one array so that it is there whole or not at all, however often a task runs."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array))
    store.move(part, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """Map an array into memory; once per worker.

    From a store that cannot be mapped, the worker takes a copy, whose name is
    removed at once, so the space is free again when the worker ends.
    """
    key = f"{folder}/{name}"
    if key not in _OPEN:
        store, path = fs.FileSystem.from_uri(folder)
        if isinstance(store, fs.LocalFileSystem):
            _OPEN[key] = np.memmap(f"{path}/{name}", dtype, "r")
        else:
            handle, local = tempfile.mkstemp()
            with os.fdopen(handle, "wb") as out, store.open_input_stream(f"{path}/{name}") as source:
                while data := source.read(1 << 24):
                    out.write(data)
            _OPEN[key] = np.memmap(local, dtype, "r")
            os.unlink(local)
    return _OPEN[key]


@dataclass
class SortedFiles:
    """A table of numbers by sorted 64-bit keys, in parts that follow each other."""

    folder: str
    name: str
    width: int
    parts: list[tuple[int, int, int]] = field(default_factory=list)  # part, first key, keys

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted keys: the place of each in the whole table, or -1, and its numbers, or zeros."""
        place = np.full(len(keys), -1, dtype=np.int64)
        values = np.zeros((len(keys), self.width), dtype=np.int64)
        firsts = np.array([first for _, first, _ in self.parts], dtype=np.uint64)
        cuts = np.r_[0, np.searchsorted(keys, firsts[1:]), len(keys)] if self.parts else []
        before = 0
        for (part, _, size), lo, hi in zip(self.parts, cuts[:-1], cuts[1:]):
            if hi > lo:
                own = map_array(self.folder, f"{self.name}-{part}-keys", "<u8")
                at = np.minimum(np.searchsorted(own, keys[lo:hi]), size - 1)
                hit = np.flatnonzero(own[at] == keys[lo:hi])
                place[lo + hit] = before + at[hit]
                numbers = map_array(self.folder, f"{self.name}-{part}-values", "<u4").reshape(-1, self.width)
                values[lo + hit] = numbers[at[hit]]
            before += size
        return place, values


def write_part(folder: str, name: str, part: int, keys: np.ndarray, values: np.ndarray) -> None:
    write_array(folder, f"{name}-{part}-keys", keys.astype("<u8"))
    write_array(folder, f"{name}-{part}-values", np.minimum(values, 2 ** 32 - 1).astype("<u4"))
