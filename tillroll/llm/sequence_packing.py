"""Pack token sequences of documents by the sum-of-squares rule.

Open sequences are known only by how many of them have each amount of free space.
Every piece goes where the sum of the squares of these counts becomes smallest,
which keeps free space of all sizes at hand and leaves few sequences unfilled.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.packing import tokenize
from tillroll.llm.words import text_blocks
from tillroll.session import cut_lineage

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_LENGTH = 2048
PIECES_PER_TASK = 50_000
KNOWN_CHUNKS = 400_000

PIECES = "doc_id {kind}, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


class ChunkEncoder:
    """Token ids of short stretches of text, remembered while a worker lives."""

    def __init__(self, vocabulary_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, list[int]] = {}

    def encode_ordinary(self, text: str) -> list[int]:
        ids = self.known.get(text)
        if ids is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            if len(self.known) >= KNOWN_CHUNKS:
                self.known.clear()
            if len(text) < 64:
                self.known[text] = ids
        return ids


@lru_cache(maxsize=2)
def load_encoder(vocabulary_file: str) -> ChunkEncoder:
    return ChunkEncoder(vocabulary_file)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there.

    The longest pieces are placed first.  Moving a sequence from free space ``g`` to
    ``g - length`` changes the sum of squares by ``2 (count[g - length] - count[g] + 1)``,
    and by ``1 - 2 count[g]`` if it is then full; the least change wins, then the
    closest fit.  A new sequence is begun only where no open one has room.
    """
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    count = np.zeros(capacity + 1, dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    order = np.argsort(-lengths, kind="stable")
    opened = 0
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = count[length:]
        change = 2 * (count[:capacity + 1 - length] - fitting + 1)
        change[0] = 1 - 2 * fitting[0]
        left = int(np.where(fitting > 0, change, np.iinfo(np.int64).max).argmin())
        if fitting[left]:
            target = waiting[left + length].pop()
            count[left + length] -= 1
        else:
            left = capacity - length
            target = opened
            opened += 1
        sequence[piece] = target
        offset[piece] = capacity - left - length
        if left:
            waiting[left].append(target)
            count[left] += 1
    return sequence, offset


def cut_pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The document, number, start and length of each piece; only a first piece may be shorter than ``longest``."""
    pieces = -(-sizes // longest)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    stop = sizes[doc] - (pieces[doc] - 1 - number) * longest
    start = np.where(number == 0, 0, stop - longest)
    return doc, number, start, stop - start


def token_pieces(docs: DataFrame, vocabulary_file: str, longest: int = SEQUENCE_LENGTH,
                 end_id: int = END_ID) -> DataFrame:
    """The pieces of each document's tokens, with a checksum of their 32-bit little-endian ids.

    A document ends with ``end_id``, so a null or empty text is that one token.
    """
    def cut(batches):
        encoder = load_encoder(vocabulary_file)
        for block in text_blocks(batches):
            ids, offsets = tokenize(encoder, block.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            doc, number, start, length = cut_pieces(np.diff(offsets), longest)
            begin = offsets[doc] + start
            sums = [zlib.crc32(ids[lo:hi]) for lo, hi in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.record_batch([block.column("doc_id").take(pa.array(doc)), pa.array(number, pa.int32()),
                                   pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES.format(kind=kind))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH,
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Give each piece a sequence and its offset there.

    ``pieces`` has to be materialized: it is counted, then dealt evenly to tasks that
    pack about ``pieces_per_task`` rows each, whatever their ids.  A task leaves a
    handful of sequences unfilled, so more pieces in a task waste less and take more
    memory.
    """
    def pack(batches):
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sequence, offset = place(table.column("length").to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 32
        yield from (table.append_column("sequence_id", pa.array(sequence))
                    .append_column("offset", pa.array(offset)).to_batches(max_chunksize=1 << 16))

    tasks = -(-pieces.count() // pieces_per_task) or 1
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.repartition(tasks).mapInArrow(pack, PLACED.format(kind=kind))


def pack_sequences(docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack the tokens of all texts into sequences of at most ``capacity``.

    One row for each piece of a document: its number, start and length within the
    document, the checksum of its ids, and its place.  Only documents longer than a
    sequence are cut.  Null and empty texts are one end token; rows that repeat an id
    are packed like any others; an empty table gives no rows; columns besides
    ``doc_id`` and ``text`` are ignored.
    """
    return pack_pieces(cut_lineage(token_pieces(docs, vocabulary_file, capacity)), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with the vocabulary in the folder TOKENIZER_DIR."""
    return pack_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
