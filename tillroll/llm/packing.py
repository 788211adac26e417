"""Pack tokenized documents into rows of equal length, as binary matrices.

Documents longer than a row are split into segments.  The segments of a block are
placed longest first, each into the row whose free space fits it most closely.
Every row tells where its segments end, which documents they are from and where
in them they begin, so the documents can be put together again.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.words import NON_SPACE, buffers, span_hashes, text_blocks

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 50256
ROW_LENGTH = 2048
BLOCK_TOKENS = 4 << 20

#: How the vocabulary was split into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = ("ids binary, position_ids binary, cumulative_lengths array<int>, "
          "doc_ids array<{kind}>, doc_offsets array<long>")


@lru_cache(maxsize=4)
def load_encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def tokenize(encoding, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts and the n + 1 offsets of the rows.

    No token goes on from a visible character to white space, so texts are cut
    there, and a chunk that occurs often in a block is tokenized once.
    """
    data, offsets = buffers(texts)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    cut = np.zeros(len(data) + 1, dtype=bool)
    visible = NON_SPACE[data]
    cut[1:-1] = ~visible[1:] & visible[:-1] & ~_wide_space(data)[:-1]
    cut[offsets] = True
    places = np.flatnonzero(cut)
    starts, ends = places[:-1], places[1:]
    _, example, chunk = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    body = data.tobytes()
    tokens = [encoding.encode_ordinary(body[lo:hi].decode()) for lo, hi in zip(starts[example].tolist(), ends[example].tolist())]
    size = np.array([len(t) for t in tokens])
    begin = np.cumsum(size) - size
    flat = np.fromiter((t for each in tokens for t in each), np.int32, int(size.sum()))
    stop = np.cumsum(size[chunk])
    ids = flat[np.repeat(begin[chunk] - (stop - size[chunk]), size[chunk]) + np.arange(stop[-1])]
    return ids, np.r_[0, stop][np.searchsorted(starts, offsets)]


def _wide_space(data: np.ndarray) -> np.ndarray:
    """The last bytes of white space beyond ASCII, which may join the white space after it."""
    out = np.zeros(len(data), dtype=bool)
    for char in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B))):
        code = char.encode()
        if len(data) >= len(code):
            match = data[len(code) - 1:] == code[-1]
            if match.any():
                for k, byte in enumerate(code[:-1]):
                    match = match & (data[k:len(data) - len(code) + 1 + k] == byte)
                out[len(code) - 1:] |= match
    return out


class FreeSpace:
    """Rows by their free space, in a segment tree that finds the closest fit."""

    def __init__(self, length: int):
        self.base = 1 << length.bit_length()
        self.any = bytearray(2 * self.base)
        self.rows: list[list[int]] = [[] for _ in range(self.base)]

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        at = free + self.base
        while at and not self.any[at]:
            self.any[at] = 1
            at >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """The row with the least free space of ``needed`` or more, and that space."""
        at = needed + self.base
        while not self.any[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.base:
            at *= 2
            at += not self.any[at]
        free = at - self.base
        row = self.rows[free].pop()
        if not self.rows[free]:
            self.any[at] = 0
            while at > 1 and not self.any[at ^ 1]:
                at >>= 1
                self.any[at] = 0
        return free, row


def best_fit(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Which segments go into each row: longest first, each where it fits most closely."""
    rows: list[list[int]] = []
    space = FreeSpace(row_length)
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        free, row = space.take(length) or (row_length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(segment)
        if free > length:
            space.put(free - length, row)
    return rows


def _pack(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, row_length: int, end_id: int) -> pa.RecordBatch:
    sizes = np.diff(offsets)
    pieces = -(-sizes // row_length)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * row_length
    length = np.minimum(sizes[doc] - start, row_length)
    rows = best_fit(length, row_length)
    segment = np.array([s for row in rows for s in row], dtype=np.int64)
    count = np.array([len(row) for row in rows])
    row = np.repeat(np.arange(len(rows)), count)
    stop = np.cumsum(length[segment])
    before = np.r_[0, stop][np.cumsum(count) - count]
    place = stop - length[segment] - before[row]
    inside = np.arange(stop[-1]) - np.repeat(stop - length[segment], length[segment])
    target = np.repeat(row * row_length + place, length[segment]) + inside
    matrix = np.full(len(rows) * row_length, end_id, dtype="<i4")
    matrix[target] = ids[np.repeat(offsets[doc[segment]] + start[segment], length[segment]) + inside]
    positions = np.zeros(len(rows) * row_length, dtype="<i4")
    positions[target] = inside
    cumulative = np.insert(stop - before[row], np.cumsum(count) - count, 0).astype(np.int32)
    ends = np.r_[0, np.cumsum(count)].astype(np.int32)
    lists = lambda values, at=ends: pa.ListArray.from_arrays(pa.array(at), values)
    matrices = lambda m: pa.array([r.tobytes() for r in m.reshape(-1, row_length)], pa.binary())
    return pa.record_batch(
        [matrices(matrix), matrices(positions),
         lists(pa.array(cumulative), ends + np.arange(len(ends), dtype=np.int32)),
         lists(doc_ids.take(pa.array(doc[segment]))), lists(pa.array(start[segment]))],
        names=["ids", "position_ids", "cumulative_lengths", "doc_ids", "doc_offsets"])


def pack_documents(docs: DataFrame, ranks_file: str, row_length: int = ROW_LENGTH, end_id: int = END_ID,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Rows of ``row_length`` tokens that together hold every token of every text.

    ``ids`` and ``position_ids`` are rows of 32-bit little-endian matrices; positions
    start again at 0 with each segment.  ``cumulative_lengths`` begins with 0 and
    ends where the padding, of ``end_id``, begins.  Each document ends with
    ``end_id``, so null and empty texts are that one token.  Documents are packed
    together in blocks of about ``block_tokens`` within a partition, which bounds a
    task's memory.
    """
    def pack(batches):
        encoding = load_encoding(ranks_file)
        held, size = [], 0
        for block in text_blocks(batches):
            ids, offsets = tokenize(encoding, block.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            held.append((block.column("doc_id"), ids, offsets + np.arange(len(offsets))))
            size += len(ids)
            if size >= block_tokens:
                yield from _flush(held, row_length, end_id)
                held, size = [], 0
        if held:
            yield from _flush(held, row_length, end_id)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, PACKED.format(kind=kind))


def _flush(held: list, row_length: int, end_id: int):
    before = np.cumsum([0] + [len(ids) for _, ids, _ in held])
    offsets = np.concatenate([[0]] + [o[1:] + b for (_, _, o), b in zip(held, before)])
    packed = _pack(pa.concat_arrays([d for d, _, _ in held]), np.concatenate([i for _, i, _ in held]),
                   offsets, row_length, end_id)
    for at in range(0, packed.num_rows, 512):
        yield packed.slice(at, 512)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in rows of 2,048 tokens, with the vocabulary in the folder TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
