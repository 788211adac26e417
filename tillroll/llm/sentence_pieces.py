"""Sampled SentencePiece segmentations, and their lossless decoding.

All ways to cut a text into pieces of a vocabulary form a lattice.  Forward
filtering sums the weights of all paths that lead to each place; backward
sampling then walks from the end of the text to its start, choosing each piece in
proportion to the weight of the paths behind it.  The choices come from a hash of
the row's key and the place, so a row gets the same segmentation in every run.

No piece crosses certain places, such as the one before a space that follows a
letter.  The lattice falls apart there into chunks, and equal chunks share one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import buffers, mix, per_block, span_hashes

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20  # a lattice takes some hundred bytes for each byte of text
_SLOTS = np.uint64((1 << 20) - 1)


@dataclass
class Pieces:
    """A vocabulary by the hash of each piece's bytes, with log weights.

    ``solo`` marks the bytes that no piece joins with others.
    """

    keys: np.ndarray
    slots: np.ndarray  # the piece by the low bits of its key, and by others if that place was taken
    more_slots: np.ndarray
    shift: np.uint64
    begins: np.ndarray  # flags by the low bits of the keys of all beginnings of pieces
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    byte_ids: np.ndarray
    byte_weight: float
    solo: np.ndarray
    text: np.ndarray
    text_at: np.ndarray


@lru_cache(maxsize=4)
def load_pieces(model_file: str, smoothing: float) -> Pieces:
    """Read a model file; ``smoothing`` below 1 flattens the odds between segmentations.

    Scores of unigram models are log probabilities.  Those of BPE models are ranks,
    which are turned into the log of a Zipf distribution.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    if not any(map(model.is_byte, range(size))):
        raise ValueError("decoding is lossless only with a vocabulary that has byte pieces")
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                            or model.is_unused(i))]
    if any(a != SPACE and b == SPACE for i in plain for a, b in zip(names[i], names[i][1:])):
        raise ValueError("a piece goes on after the end of a word")
    scores = np.array([model.get_score(i) for i in plain])
    if np.array_equal(scores, -np.arange(len(scores))):
        scores = -np.log(np.arange(len(scores)) + 2.0)
    scores -= np.log(np.exp(scores).sum())

    texts = [b""] * size
    for i in plain:
        texts[i] = names[i].replace(SPACE, " ").encode()
    byte_ids = np.zeros(256, dtype=np.int64)
    for i in filter(model.is_byte, range(size)):
        byte_ids[int(names[i][1:-1], 16)] = i
        texts[i] = bytes([int(names[i][1:-1], 16)])
    flat = np.frombuffer(b"".join(texts), np.uint8)
    text_at = np.concatenate([[0], np.cumsum([len(b) for b in texts])])
    solo = np.ones(256, dtype=bool)
    solo[0x80:] = False
    solo[0x20] = False
    for i in plain:
        if len(texts[i]) > 1:
            solo[list(texts[i])] = False
    ids = np.array(plain)
    keys = span_hashes(flat, text_at[ids], text_at[ids + 1])
    slots, more_slots, shift = _place(keys)
    size_of = text_at[ids + 1] - text_at[ids]
    begins = np.zeros(int(_SLOTS) + 1, dtype=bool)
    for size in range(1, size_of.max() + 1):
        start = text_at[ids[size_of >= size]]
        begins[(span_hashes(flat, start, start + size) & _SLOTS).astype(np.int64)] = True
    return Pieces(keys, slots, more_slots, shift, begins, ids, smoothing * scores, int(size_of.max()), byte_ids,
                  smoothing * (scores.min() - 1), solo, flat, text_at)


def _place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Give each key a slot by its low bits; those that find it taken get one by higher bits."""
    slots = np.zeros(int(_SLOTS) + 1, dtype=np.int64)
    low = (keys & _SLOTS).astype(np.int64)
    slots[low] = np.arange(len(keys))
    late = np.flatnonzero(slots[low] != np.arange(len(keys)))
    for shift in map(np.uint64, range(20, 44)):
        high = (keys[late] >> shift & _SLOTS).astype(np.int64)
        if len(np.unique(high)) == len(late):
            more = np.zeros(int(_SLOTS) + 1, dtype=np.int64)
            more[high] = late
            return slots, more, shift
    raise ValueError("the vocabulary is too large for the table of slots")


@dataclass
class Lattice:
    """Chunks side by side.  A node is a place between bytes; each edge is one piece.

    The edges that end at node v are ``first[v]`` to ``first[v + 1]``, and ``upto``
    has their running share of the weight of all paths to v.
    """

    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    upto: np.ndarray


def build_lattice(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Lattice:
    """All pieces that fit into each span of bytes, with forward-filtered weights."""
    length = ends - starts
    begin = np.cumsum(length + 1) - (length + 1)
    inner = np.repeat(np.arange(len(starts)), length)
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    at, node, room = starts[inner] + within, begin[inner] + within, length[inner] - within
    lead = data[at]
    head = (lead & 0xC0) != 0x80
    sources, targets, ids, weights = [], [], [], []
    covered = np.zeros(len(at), dtype=bool)
    width = np.select([lead < 0x80, lead < 0xE0, lead < 0xF0], [1, 2, 3], 4)
    fit = np.flatnonzero(head)
    for size in range(1, pieces.longest + 1):
        fit = fit[room[fit] >= size]
        keys = span_hashes(data, at[fit], at[fit] + size)
        slot = (keys & _SLOTS).astype(np.int64)
        open_ended = pieces.begins[slot]
        fit, keys, slot = fit[open_ended], keys[open_ended], slot[open_ended]
        k = pieces.slots[slot]
        other = np.flatnonzero(pieces.keys[k] != keys)
        k[other] = pieces.more_slots[(keys[other] >> pieces.shift & _SLOTS).astype(np.int64)]
        hit = pieces.keys[k] == keys
        found, k = fit[hit], k[hit]
        covered[found[width[found] == size]] = True
        sources.append(node[found])
        targets.append(node[found] + size)
        ids.append(pieces.ids[k])
        weights.append(pieces.weights[k])
    lone = np.flatnonzero(~covered[np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))]) if len(at) else at
    sources.append(node[lone])
    targets.append(node[lone] + 1)
    ids.append(pieces.byte_ids[lead[lone]])
    weights.append(np.full(len(lone), pieces.byte_weight))
    target = np.concatenate(targets)
    order = np.argsort(target, kind="stable")
    source, target, piece, weight = (np.concatenate(x)[order] for x in (sources, targets, ids, weights))

    nodes = int((length + 1).sum())
    depth = np.zeros(nodes, dtype=np.uint16 if length.max(initial=0) < 1 << 16 else np.int64)
    depth[node + 1] = within + 1
    depth = depth[target]
    by_depth = np.argsort(depth, kind="stable")
    total = np.zeros(nodes)
    share = np.empty(len(source))
    steps = np.searchsorted(depth[by_depth], np.arange(1, length.max(initial=0) + 2))
    for lo, hi in zip(steps[:-1], steps[1:]):
        if lo == hi:  # all chunks are within a character here
            continue
        edges = by_depth[lo:hi]
        ends_at = target[edges]
        group = np.flatnonzero(np.r_[True, ends_at[1:] != ends_at[:-1]])
        sizes = np.diff(np.r_[group, hi - lo])
        value = total[source[edges]] + weight[edges]
        top = np.maximum.reduceat(value, group)
        value = np.exp(value - np.repeat(top, sizes))
        mass = np.add.reduceat(value, group)
        total[ends_at[group]] = top + np.log(mass)
        share[edges] = value / np.repeat(mass, sizes)
    first = np.searchsorted(target, np.arange(nodes + 1))
    run = np.cumsum(share)
    upto = run - np.repeat(np.r_[0.0, run][first[:-1]], np.diff(first))
    return Lattice(begin, begin + length, first, source, piece, upto)


def sample_paths(lattice: Lattice, chunk: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk back through the lattice once for each entry of ``chunk``.

    Returns all pieces in reading order and the number of pieces of each entry.
    """
    count = np.zeros(len(chunk), dtype=np.int64)
    walks = np.arange(len(chunk))
    node, home = lattice.end[chunk], lattice.begin[chunk]
    seeds, taken = seeds.copy(), []
    while len(walks):
        seeds = mix(seeds)
        draw = (seeds >> np.uint64(11)) * 2.0 ** -53
        edge, last = lattice.first[node], lattice.first[node + 1] - 1
        late = np.flatnonzero((lattice.upto[edge] <= draw) & (edge < last))
        while len(late):
            edge[late] += 1
            late = late[(lattice.upto[edge[late]] <= draw[late]) & (edge[late] < last[late])]
        taken.append((walks, lattice.piece[edge]))
        count[walks] += 1
        node = lattice.source[edge]
        on = node != home
        walks, node, home, seeds = walks[on], node[on], home[on], seeds[on]
    ends = np.cumsum(count)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
    for step, (walk, piece) in enumerate(taken):
        out[ends[walk] - 1 - step] = piece
    return out, count


def _chunks(pieces: Pieces, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut the texts so that no piece crosses a cut: the starts and ends of chunks."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    space, alone = data == 0x20, pieces.solo[data]
    cut[1:-1] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
    cut[offsets] = True
    places = np.flatnonzero(cut)
    return places[:-1], places[1:]


def encode_texts(pieces: Pieces, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts and the n + 1 offsets of the rows, sampled by row key.

    As usual with this kind of vocabulary, a text is taken with a space before it.
    """
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise("", texts, " "))
    data, offsets = buffers(spaced)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    starts, ends = _chunks(pieces, data, offsets)
    _, example, chunk = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    lattice = build_lattice(pieces, data, starts[example], ends[example])
    first = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    place = np.arange(len(starts)) - first[row]
    ids, count = sample_paths(lattice, chunk, mix(keys.astype(np.uint64)[row] ^ mix(place.astype(np.uint64))))
    return ids, np.r_[0, np.cumsum(count)][first]


def decode_ids(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts that were encoded, byte by byte."""
    size = (pieces.text_at[1:] - pieces.text_at[:-1])[ids]
    ends = np.cumsum(size)
    data = pieces.text[np.repeat(pieces.text_at[ids] - (ends - size), size) + np.arange(size.sum())]
    text_at = np.r_[0, ends][offsets]
    keep = np.ones(len(data), dtype=bool)
    keep[text_at[:-1][np.diff(text_at) > 0]] = False  # the space that encoding puts first
    text_at -= np.r_[0, np.cumsum(np.diff(text_at) > 0)]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(text_at.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(data[keep])))


def encode_pieces(docs: DataFrame, model_file: str, smoothing: float = 1.0, seed: int = 0) -> DataFrame:
    """``doc_id``, a sampled segmentation ``piece_ids``, and whether it decodes to the text.

    Rows with the same id and text get the same pieces.  A null text gives null,
    an empty one no pieces.  ``model_file`` has to be readable on every worker.
    """
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = load_pieces(model_file, smoothing)
        texts = batch.column("text")
        whole = texts.fill_null("")
        ids, offsets = encode_texts(pieces, whole, batch.column("key").to_numpy())
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
        same = pc.equal(decode_ids(pieces, ids, offsets), whole)
        missing = pc.is_null(texts)
        return pa.record_batch([batch.column("doc_id"), pc.if_else(missing, None, lists),
                                pa.array(np.diff(offsets)), same],
                               names=["doc_id", "piece_ids", "n_pieces", "lossless"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    return keyed.mapInArrow(per_block(encode, block_bytes=BLOCK_BYTES),
                            f"doc_id {kind}, piece_ids array<int>, n_pieces long, lossless boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the text of each row of ``piece_ids``; null gives null."""
    def decode(batches):
        for batch in batches:
            lists = batch.column("piece_ids")
            offsets = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())]
            texts = decode_ids(load_pieces(model_file, 1.0), lists.flatten().to_numpy(), offsets)
            yield pa.record_batch([batch.column("doc_id"), pc.if_else(pc.is_null(lists), None, texts)],
                                  names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, f"doc_id {kind}, text string")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pieces of every document, with the model in the folder TOKENIZER_DIR."""
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
