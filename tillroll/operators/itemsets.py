"""Frequent itemsets, counted on bitmaps of baskets.

Each frequent item has a bitmap with one bit for every basket of a block.  The
baskets that hold a set of items are the bits that all their bitmaps share, so one
task counts all candidates of its blocks with a few machine words each, and only
counts are shuffled.  Larger sets are tried only where all their parts are frequent.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

BLOCK_BASKETS = 2048
BASKETS_PER_TASK = 1 << 18
#: Sets of several sizes are counted in one pass while they are no more than this.
CANDIDATES_PER_PASS = 50_000
#: Candidates whose counts travel in one row.
COUNTS_PER_ROW = 4096
_WORDS_AT_ONCE = 1 << 20


def _item_bitmaps(baskets: DataFrame, items: list[str], n_baskets: int) -> DataFrame:
    """Rows of ``bits``: for each item in turn, one bit for each of ``BLOCK_BASKETS`` baskets."""
    names = pa.array(items, pa.string())

    def encode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_BASKETS):
                lists = batch.column("items").slice(at, BLOCK_BASKETS)
                number = pc.index_in(lists.flatten(), names)
                known = np.asarray(number.is_valid())
                block = np.zeros((len(items), BLOCK_BASKETS), dtype=bool)
                block[np.asarray(number.drop_null()), np.asarray(pc.list_parent_indices(lists))[known]] = True
                yield pa.record_batch([pa.array([np.packbits(block, axis=1).tobytes()], pa.binary())], names=["bits"])

    tasks = max(baskets.sparkSession.sparkContext.defaultParallelism, n_baskets // BASKETS_PER_TASK)
    return cut_lineage(baskets.select("items").mapInArrow(encode, "bits binary").repartition(tasks))


def _count(bitmaps: DataFrame, n_items: int, candidates: np.ndarray, least: int) -> dict[int, int]:
    """The candidates, rows of item numbers, that ``least`` baskets or more hold, with their counts."""
    held = bitmaps.sparkSession.sparkContext.broadcast(candidates)
    step = max(1, _WORDS_AT_ONCE // (BLOCK_BASKETS // 64))

    def count(batches):
        sets = held.value
        total = np.zeros(len(sets), dtype=np.int64)
        for batch in batches:
            for bits in batch.column("bits"):
                block = np.frombuffer(bits.as_buffer(), np.uint64).reshape(n_items, -1)
                for at in range(0, len(sets), step):
                    part = sets[at:at + step]
                    both = block[part[:, 0]]
                    for column in part.T[1:]:
                        both &= block[column]
                    total[at:at + step] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        if total.any():
            starts = range(0, len(total), COUNTS_PER_ROW)
            yield pa.record_batch([pa.array(starts, pa.int64()),
                                   pa.array([total[at:at + COUNTS_PER_ROW].tobytes() for at in starts], pa.binary())],
                                  names=["first", "counts"])

    def add_up(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in rows.column("counts").combine_chunks())
        often = np.flatnonzero(total >= least)
        return pa.table({"candidate": rows.column("first")[0].as_py() + often, "freq": total[often]})

    rows = (bitmaps.mapInArrow(count, "first long, counts binary")
            .groupBy("first").applyInArrow(add_up, "candidate long, freq long").collect())
    held.destroy()
    return {row["candidate"]: row["freq"] for row in rows}


def _one_larger(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one item more, all of whose parts are among ``sets`` (sorted, of one size)."""
    known = set(sets)
    endings: dict[tuple[int, ...], list[int]] = {}
    for items in sets:
        endings.setdefault(items[:-1], []).append(items[-1])
    return [(*start, a, b) for start, last in endings.items() for a, b in combinations(last, 2)
            if all((*start[:k], *start[k + 1:], a, b) in known for k in range(len(start)))]


def mine_itemsets(baskets: DataFrame, least: int, n_baskets: int) -> DataFrame:
    """``items`` (sorted) and ``freq`` of every set of items that ``least`` baskets or more hold.

    ``baskets`` has an array ``items`` for each basket and is read twice.  The driver
    holds the frequent items, of which there are at most the mean basket size divided
    by the support, and the itemsets found; neither grows with the number of baskets.
    """
    single = (baskets.select(F.explode(F.array_distinct("items")).alias("item")).filter("item IS NOT NULL")
              .groupBy("item").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= least).collect())
    counted = dict(sorted((row["item"], row["freq"]) for row in single))
    items = list(counted)
    found = {(k,): freq for k, freq in enumerate(counted.values())}
    level = list(found)
    bitmaps = _item_bitmaps(baskets, items, n_baskets) if len(items) > 1 else None
    while candidates := _one_larger(level):
        ahead = candidates
        while len(ahead[0]) > 2 and (ahead := _one_larger(ahead)) and len(candidates) + len(ahead) <= CANDIDATES_PER_PASS:
            candidates = candidates + ahead
        size = len(candidates[-1])
        # a shorter set is filled up with its last item, which changes no count
        rows = np.array([(*c, *c[-1:] * (size - len(c))) for c in candidates], dtype=np.int32)
        now = {candidates[k]: freq for k, freq in _count(bitmaps, len(items), rows, least).items()}
        found |= now
        level = sorted(c for c in now if len(c) == size)
    table = pa.table({"items": pa.array([[items[k] for k in c] for c in found], pa.list_(pa.string())),
                      "freq": pa.array(list(found.values()), pa.int64())})
    return baskets.sparkSession.createDataFrame(table)
