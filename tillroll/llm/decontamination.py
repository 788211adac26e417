"""Find passages of benchmark items in documents by a prefix-filtered join.

An item is looked for in windows of ten words.  A document holds a window only
if it holds every shingle of it, so one necessary shingle is enough to join on:
the one that the corpus has least often.  Where a document has that shingle, its
place says where the window would begin; the window has to fit into the document
there, and all its words have to agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.hash_filter import hash_bitmap, may_contain
from tillroll.llm.words import ALNUM, Words, per_block, scan, windows
from tillroll.session import cut_lineage

WINDOW = 10
SHINGLE = 3


def text_key() -> F.Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64("text")


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, _signed(values))


def item_windows(items: DataFrame) -> DataFrame:
    """Each item's windows as hashes of words, with the hashes of their shingles.

    An item of fewer than ten words is one window; one without words has none.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = scan(batch.column("text"), ALNUM, lower=True)
        hashes = words.hashes()
        rows, begins, sizes = [], [], []
        for row, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:])):
            starts = np.arange(lo, max(hi - WINDOW, lo) + 1) if hi > lo else np.zeros(0, np.int64)
            rows.append(np.full(len(starts), row))
            begins.append(starts)
            sizes.append(np.full(len(starts), min(WINDOW, hi - lo)))
        row, begin, size = (np.concatenate(x).astype(np.int64) for x in (rows, begins, sizes))
        take = lambda begin, size: np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
        shingles = np.zeros(len(hashes), np.uint64)
        length = np.minimum(words.counts, SHINGLE)
        for n in range(1, SHINGLE + 1):
            made, at = windows(words, hashes, n)
            right = length[words.rows[at]] == n
            shingles[at[right]] = made[right]
        count = size - np.minimum(size, SHINGLE) + 1
        return pa.record_batch(
            [batch.column("item_id").take(pa.array(row)), _lists(hashes[take(begin, size)], size),
             _lists(shingles[take(begin, count)], count)], names=["item_id", "words", "shingles"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        per_block(cut), f"item_id {kind}, words array<long>, shingles array<long>")


def _known_shingles(words: Words, hashes: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = [windows(words, hashes, n) for n in range(1, SHINGLE + 1)]
    kept = [(made[ok], at[ok]) for made, at in found for ok in [may_contain(flags, made)]]
    return np.concatenate([x for x, _ in kept]), np.concatenate([x for _, x in kept])


def shingle_counts(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """How often all documents together hold each shingle that the bitmap lets pass."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = scan(batch.column("text"), ALNUM, lower=True)
        shingles, n = np.unique(_known_shingles(words, words.hashes(), flags)[0], return_counts=True)
        return pa.record_batch([_signed(shingles), pa.array(n)], names=["shingle", "n"])

    parts = docs.select("text").mapInArrow(per_block(count), "shingle long, n long")
    return parts.groupBy("shingle").agg(F.sum("n").alias("n"))


def rarest_shingles(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """One necessary shingle for each window; windows with an unseen shingle go."""
    each = pieces.select("item_id", "words", F.size("shingles").alias("m"), F.posexplode("shingles").alias("at", "shingle"))
    return (each.join(counts, "shingle").groupBy("item_id", "words", "m")
            .agg(F.min(F.struct("n", "shingle", "at")).alias("rare"), F.countDistinct("at").alias("seen"))
            .filter("seen = m").select("item_id", "words", "rare.shingle", "rare.at"))


def scan_documents(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """Each document's words and the places where a window may lie.

    A place has its word number, its shingle, and the hashes of the words around
    it, as far as any window over it may reach; beyond the text they are 0.
    """
    reach = np.arange(1 - WINDOW, WINDOW)

    def look(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = scan(batch.column("text"), ALNUM, lower=True)
        hashes = words.hashes()
        shingles, at = _known_shingles(words, hashes, flags)
        order = np.argsort(at, kind="stable")
        shingles, at = shingles[order], at[order]
        row = words.rows[at]
        near = at[:, None] + reach
        inside = (near >= words.first[row][:, None]) & (near < words.first[row + 1][:, None])
        around = np.where(inside, hashes[np.clip(near, 0, max(len(hashes) - 1, 0))] if len(at) else 0, 0).astype(np.uint64)
        places = pa.StructArray.from_arrays(
            [pa.array(at - words.first[row]), _signed(shingles),
             _lists(around.ravel(), np.full(len(at), len(reach)))], names=["at", "shingle", "around"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))]).astype(np.int32)
        return pa.record_batch(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(words.counts),
             pa.ListArray.from_arrays(ends, places)], names=["doc_id", "text_key", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(
        per_block(look), f"doc_id {kind}, text_key long, n_words long, "
        "places array<struct<at: long, shingle: long, around: array<long>>>")


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each document, its words, those inside item windows, and the items found.

    Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII, in lower case for A to Z.  Null texts have no words.  Repeated rows
    each give a row.  Items without an id mark words but are not listed.
    """
    pieces = cut_lineage(item_windows(items))
    flags = hash_bitmap(pieces.select(F.explode("shingles").alias("shingle")), "shingle")
    index = cut_lineage(rarest_shingles(pieces, shingle_counts(docs, flags)))
    seen = cut_lineage(scan_documents(docs, hash_bitmap(index, "shingle")))

    places = seen.select("doc_id", "text_key", "n_words", F.explode("places").alias("place"))
    places = places.select("doc_id", "text_key", "n_words", "place.at", "place.shingle", "place.around")
    first = F.col("p.at") - F.col("w.at")
    hits = (places.alias("p").join(index.alias("w"), "shingle")
            .withColumn("start", first).withColumn("end", first + F.size("words"))
            .filter("start >= 0 AND end <= n_words")
            .filter(F.slice("around", (F.lit(WINDOW) - F.col("w.at")).cast("int"), F.size("words")) == F.col("words"))
            .select("doc_id", "text_key", "start", "end", "item_id"))
    text = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    before = F.coalesce(F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = (hits.withColumn("fresh", F.greatest(F.col("end") - F.greatest("start", before), F.lit(0)))
             .groupBy("doc_id", "text_key")
             .agg(F.sum("fresh").alias("n_hit"),
                  F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    same = F.col("s.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("s.text_key") == F.col("f.text_key"))
    return seen.alias("s").join(found.alias("f"), same, "left").select(
        "s.doc_id", "s.text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, most: float = 0.0) -> DataFrame:
    """The documents, with all their columns, of whose words at most the share ``most`` is hit."""
    bad = find_contamination(docs, items).filter(F.col("n_hit") > most * F.col("n_words"))
    same = F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.xxhash64("d.text") == F.col("b.text_key"))
    return docs.alias("d").join(bad.select("doc_id", "text_key").distinct().alias("b"), same, "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document against every benchmark item."""
    found = find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
