"""Vectorised word scanning over the UTF-8 buffers of Arrow string columns.

Word classes here are defined by ASCII characters alone, and UTF-8 encodes every
other character in bytes of 0x80 and more, so a word is a run of bytes of one
class.  Scanning and hashing whole buffers with numpy costs a few nanoseconds a
byte, where a Python loop over words costs a hundred and more a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_LONG_WORD = 1 << 12
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def byte_class(excluded: Iterable[int]) -> np.ndarray:
    """A table that is True for each byte that belongs to words."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


#: Words between white space: [^\x20\x09-\x0D]+
NON_SPACE = byte_class([0x20, *range(0x09, 0x0E)])
#: Letters and digits, and all that is not ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ of lower-cased text
ALNUM = byte_class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Letters of lower-cased text, and all that is not ASCII
LETTERS = byte_class([*range(0x00, 0x61), *range(0x7B, 0x80)])
#: A-Z to a-z, everything else as it is
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits (splitmix64)."""
    x = x + _M1
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``block_bytes`` of text.

    A row is never split, so a text beyond the size makes a block of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = buffers(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = int(np.searchsorted(offsets, offsets[lo] + block_bytes, side="right")) - 1
            hi = min(max(hi, lo + 1), batch.num_rows)
            yield batch.slice(lo, hi - lo)
            lo = hi


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a block: byte positions, and the first word of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # n + 1 word numbers: row i has words first[i] to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def scan(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """Find the words of each text: the longest runs of bytes of class ``inside``."""
    data, offsets = buffers(texts)
    if lower:
        data = LOWER[data]
    return spans(data, offsets, inside[data])


def spans(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Words:
    """Runs of True in ``mask`` that do not cross the offsets of rows."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = mask.copy()
    begins[1:] &= ~mask[:-1] | edge[1:-1]
    finishes = mask.copy()
    finishes[:-1] &= ~mask[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same in every process."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    out = _absorb(_M2, lengths.astype(np.uint64))
    left = np.minimum(lengths, 8)
    out = _absorb(out, lanes[starts] & _TAIL[left])
    more = np.flatnonzero(lengths > 8)
    at = 8
    while len(more) and at < _LONG_WORD:
        left = np.minimum(lengths[more] - at, 8)
        out[more] = _absorb(out[more], lanes[starts[more] + at] & _TAIL[left])
        at += 8
        more = more[lengths[more] > at]
    for i in more:  # spans of over four thousand bytes: few, each taken whole
        body = padded[starts[i] + at:ends[i]]
        body = np.concatenate([body, np.zeros(-len(body) % 8, np.uint8)]).view("<u8")
        places = mix(np.arange(len(body), dtype=np.uint64)) | np.uint64(1)
        out[i] = _absorb(out[i:i + 1], np.array([(mix(body) * places).sum(dtype=np.uint64)]))[0]
    return mix(out)


def _absorb(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    state = (state ^ lane) * _M1
    return state ^ (state >> np.uint64(32))


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words within a row, and the number of each first word.

    Rows of fewer words have none.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    state = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        state = _absorb(state, hashes[k:k + n])
    last = np.repeat(words.first[1:], words.counts)[:n]
    keep = np.flatnonzero(np.arange(n) + size <= last)
    return mix(state[keep]), keep


def per_block(make: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text",
              block_bytes: int = BLOCK_BYTES):
    """A function for ``mapInArrow`` that applies ``make`` to blocks of bounded text."""
    def run(batches):
        for block in text_blocks(batches, column, block_bytes):
            yield make(block)
    return run
