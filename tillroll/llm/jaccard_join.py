"""Join documents whose sets of word n-grams are alike, and group them by their links.

Equal sets are one node from the start.  A set that is linked to another one shares
most of its n-grams with it.  So each set shows the n-grams with the least hashes,
a quarter of all, and only sets of whose shown n-grams enough occur elsewhere go on.
Of those, each keeps its rarest; two linked sets have at least one of them in
common.  What hangs together by them forms candidate groups, small enough for one
task each or cut into blocks, in which signature trees find the linked pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.hash_filter import hash_bitmap, may_contain
from tillroll.llm.hot_keys import join_back, small_side
from tillroll.llm.signature_trees import link_sets
from tillroll.llm.words import NON_SPACE, mix, per_block, scan, windows
from tillroll.session import cut_lineage

BLOCK_SETS = 4096
TASK_BYTES = 32 << 20


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct n-grams, and the n + 1 offsets of the texts.

    A text of fewer words has them all as its one n-gram; one without words has none.
    """
    words = scan(texts, NON_SPACE, lower=True)
    hashes = words.hashes()
    made, at = windows(words, hashes, size)
    for n in range(1, size):
        short, where = windows(words, hashes, n)
        whole = words.counts[words.rows[where]] == n
        made, at = np.r_[made, short[whole]], np.r_[at, where[whole]]
    made = made[np.argsort(at, kind="stable")]
    first = np.r_[0, np.cumsum(np.bincount(words.rows[at], minlength=len(texts)))]
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        made[lo:hi].sort()
    fresh = np.ones(len(made), dtype=bool)
    fresh[1:] = made[1:] != made[:-1]
    fresh[first[:-1][np.diff(first) > 0]] = True
    return made[fresh], np.r_[0, np.cumsum(fresh)][first]


def set_keys(ngrams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(ngrams), dtype=np.uint64)]
    return mix(sums[first[1:]] - sums[first[:-1]] ^ np.diff(first).astype(np.uint64))


def _spare(n, percent: int):
    """How many n-grams a set of n may lack in common with a set it is linked to."""
    return n - (percent * n + 99) // 100


def _margin(n):
    return n // 10 + 1


def _per_set(docs: DataFrame, size: int, schema: str,
             make: Callable[[np.ndarray, np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """Apply ``make`` to the keys, n-grams and offsets of the distinct sets of each block."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, first = ngram_sets(batch.column("text"), size)
        keys, one = np.unique(set_keys(ngrams, first), return_index=True)
        full = np.diff(first)[one] > 0
        keys, one = keys[full], one[full]
        length = np.diff(first)[one]
        ends = np.cumsum(length)
        ngrams = ngrams[np.repeat(first[one] - (ends - length), length) + np.arange(length.sum())]
        return pa.record_batch(make(keys, ngrams, np.r_[0, ends]), names=names)

    return docs.select("text").mapInArrow(per_block(run), schema)


def shown_ngrams(docs: DataFrame, size: int, percent: int, flags: np.ndarray | None = None) -> DataFrame:
    """The n-grams with the least hashes of each set, if the bitmap lets them pass."""
    def make(keys, ngrams, first):
        n = np.diff(first)
        shown = np.minimum(_spare(n, percent) + _margin(n), n)
        row = np.repeat(np.arange(len(n)), shown)
        at = np.repeat(first[:-1] - (np.cumsum(shown) - shown), shown) + np.arange(shown.sum())
        if flags is not None:
            pass_on = may_contain(flags, ngrams[at])
            row, at = row[pass_on], at[pass_on]
        return [pa.array(keys[row].view(np.int64)), pa.array(n[row]), pa.array(ngrams[at].view(np.int64))]

    return _per_set(docs, size, "node long, n long, ngram long", make)


def candidate_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``root`` for each set that may be linked to others.

    Linked sets are in one group; sets in one group need not be linked.
    """
    common = cut_lineage(
        shown_ngrams(docs, size, percent).select("node", "ngram").groupBy("ngram")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("uses"))
        .filter("low < high").select("ngram", "uses"))
    shown = (shown_ngrams(docs, size, percent, hash_bitmap(common, "ngram"))
             .join(common, "ngram").dropDuplicates(["node", "ngram"]))
    of_set = Window.partitionBy("node")
    least = _margin_sql(f"floor(({percent} * n + 99) / 100)")
    rare = cut_lineage(
        shown.withColumn("place", F.row_number().over(of_set.orderBy("uses", "ngram")))
        .withColumn("shared", F.count(F.lit(1)).over(of_set))
        .filter(f"place <= shared - {least} + 1").select("node", "ngram"))
    hubs = rare.groupBy("ngram").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("m")).filter("m > 1")
    return connected_components(rare.join(hubs, "ngram").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def _margin_sql(n: str) -> str:
    return f"(floor({n} / 10) + 1)"


def _link(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges from each set to the first of those it is linked to within its ``part``."""
    members = cut_lineage(members)
    rows = sets.join(small_side(members), "node")
    mean = sets.agg(F.avg(F.length("ngrams"))).first()[0] or 0
    volume = mean * members.count()

    def run(batches):
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        part, node = table["part"].to_numpy(), table["node"].to_numpy()
        order = np.lexsort((node, part))
        order = order[np.r_[True, (np.diff(part[order]) != 0) | (np.diff(node[order]) != 0)]]
        ngrams = [np.frombuffer(b.as_buffer(), np.uint64) for b in table["ngrams"].combine_chunks()]
        order = order[np.lexsort(([len(ngrams[i]) for i in order], part[order]))]
        head = link_sets([ngrams[i] for i in order], part[order], percent)
        a, b = node[order], node[order][head]
        yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return cut_lineage(rows.select("part", "node", "ngrams").repartition(int(volume // TASK_BYTES) + 8, "part")
                       .mapInArrow(run, "a long, b long"))


def _each_ngram(rows: DataFrame) -> DataFrame:
    """A row for each n-gram of the sets, with the set's other columns and its size ``n``."""
    others = [name for name in rows.columns if name != "ngrams"]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                blobs = some.column("ngrams").to_pylist()
                n = np.array([len(blob) // 8 for blob in blobs])
                row = pa.array(np.repeat(np.arange(len(n)), n))
                yield pa.record_batch([*(some.column(name).take(row) for name in others), pa.array(np.repeat(n, n)),
                                       pa.array(np.frombuffer(b"".join(blobs), np.int64))], names=[*others, "n", "ngram"])

    return rows.select(*others, "ngrams").mapInArrow(run, ", ".join(f"{name} long" for name in [*others, "n", "ngram"]))


def _meetings(placed: DataFrame, strays: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each stray ``node`` with each other ``part`` that may hold a set of another component linked to it.

    A linked set lacks so few of a stray's n-grams that it has one of any choice of
    one more than that.  The choice falls on those that the fewest sets of other
    components have, so texts that only share a passage seldom meet.
    """
    spell = lambda rows: _each_ngram(sets.join(small_side(rows), "node")).withColumn("key", F.xxhash64("root", "ngram"))
    between = cut_lineage(spell(placed).groupBy("key").agg(
        F.min("home").alias("low"), F.max("home").alias("high"), F.count(F.lit(1)).alias("uses"))
        .filter("low < high").select("key", "uses"))
    of_set = Window.partitionBy("node")
    chosen = (spell(strays).join(small_side(between), "key")
              .withColumn("place", F.row_number().over(of_set.orderBy("uses", "key")))
              .withColumn("shared", F.count(F.lit(1)).over(of_set))
              .filter(f"n - shared + place <= n - floor(({percent} * n + 99) / 100) + 1")
              .select("node", "home", "key", F.col("part").alias("own")))
    holders = (spell(placed).join(small_side(between), "key", "left_semi").groupBy("key", "part")
               .agg(F.min("home").alias("low"), F.max("home").alias("high")))
    return cut_lineage(chosen.join(holders, "key").filter("part <> own AND (low <> home OR high <> home)")
                       .select("node", "part").distinct())


def linked_sets(docs: DataFrame, size: int, percent: int, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``node`` and ``root`` for each set that is linked to another one.

    A candidate group of over ``block_sets`` sets is cut into blocks.  Each is linked
    by itself first, then one set of each block's largest component with those of the
    others.  What is then outside the group's largest component is compared with the
    blocks where it may be linked to a set of another component, at most about
    ``block_sets`` at a time, so no task holds more than two blocks of a group and no
    pair that could still join two components is left out.
    """
    groups = candidate_groups(docs, size, percent)
    sizes = groups.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("sets"))
    hubs = groups.select(F.col("root").alias("node"), "root").distinct()
    everyone = groups.unionByName(hubs).distinct()
    members = cut_lineage(everyone.join(sizes, "root").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.ceil(F.col("sets") / block_sets))))
    flags = hash_bitmap(members, "node")

    def make(keys, ngrams, first):
        keep = np.flatnonzero(may_contain(flags, keys))
        blobs = [ngrams[first[i]:first[i + 1]].tobytes() for i in keep.tolist()]
        return [pa.array(keys[keep].view(np.int64)), pa.array(blobs, pa.binary())]

    sets = cut_lineage(_per_set(docs, size, "node long, ngrams binary", make)
                       .join(small_side(members.select("node")), "node", "left_semi"))
    part = lambda *by: F.xxhash64(*by).alias("part")
    edges = _link(members.select("node", part("root", "block")), sets, percent)
    large = members.filter(F.col("sets") > block_sets).select("node", "root", "block")
    if large.isEmpty():
        return connected_components(edges)

    heads = large.join(edges, large["node"] == edges["a"]).groupBy("root", "block", "b").count()
    first = Window.partitionBy("root", "block").orderBy(F.desc("count"), "b")
    leaders = heads.withColumn("k", F.row_number().over(first)).filter("k = 1")
    leaders = leaders.select(F.col("b").alias("node"), part("root", F.floor(F.col("block") / block_sets)))
    edges = edges.unionByName(_link(leaders, sets, percent))
    found = connected_components(edges)
    placed = cut_lineage(large.join(found.withColumnRenamed("root", "home"), "node", "left")
                         .select("node", "root", F.coalesce("home", "node").alias("home"), part("root", "block")))
    homes = placed.groupBy("root", "home").count()
    main = homes.groupBy("root").agg(F.max(F.struct("count", "home"))["home"].alias("main"))
    strays = cut_lineage(placed.join(main, "root").filter("home <> main").drop("main"))
    if strays.isEmpty():
        return found
    torn = placed.join(strays.select("root").distinct(), "root", "left_semi")
    guests = _meetings(cut_lineage(torn), strays, sets, percent)
    turns = cut_lineage(guests.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("turns")))
    turn = lambda number: F.xxhash64("part", number).alias("part")
    again = (guests.join(turns, "part").select("node", turn(F.pmod(F.xxhash64("part", "node"), "turns")))
             .unionByName(placed.join(turns, "part")
                          .select("node", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"))
                          .select("node", turn("turn"))))
    return connected_components(edges.unionByName(_link(again, sets, percent)))


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each document, its number of distinct n-grams and the least id in its group.

    Two documents are linked if they share ``percent`` of the ``size``-word n-grams
    that either has; groups are what links connect.  Words are what stands between
    white space, with A to Z in lower case.  Null texts and texts without words are
    linked with nothing.  Repeated rows each give a row.
    """
    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, first = ngram_sets(batch.column("text"), size)
        n = np.diff(first)
        node = pa.array(set_keys(ngrams, first).view(np.int64), mask=n == 0)
        return pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(n), node],
                               names=["doc_id", "text_key", "n_shingles", "node"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = cut_lineage(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        per_block(measure), f"doc_id {kind}, text_key long, n_shingles long, node long"))
    nodes = rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    homes = cut_lineage(nodes.join(linked_sets(docs, size, percent), "node", "left")
                        .withColumn("root", F.coalesce("root", "node")))
    least = homes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    table = cut_lineage(homes.join(least, "root").select("node", "component_id", "copies"))
    return join_back(rows, table, "node", "copies").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first_of_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, less all but one of each group.

    Of rows that repeat an id and its text one stays.  Texts without words are in no
    group, and neither are rows without an id unless a row with one is like them;
    those stay.
    """
    groups = group_similar(docs, size, percent).filter("doc_id <=> component_id")
    stay = cut_lineage(groups.groupBy("doc_id", "text_key").agg(
        (F.count_if(F.col("n_shingles") > 0) > 1).alias("repeated")))
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64("d.text") == F.col("s.text_key"))
    chosen = lambda which: docs.alias("d").join(stay.filter(which).alias("s"), same, "left_semi")
    if stay.filter("repeated").isEmpty():
        return chosen("true")
    return chosen("NOT repeated").unionByName(chosen("repeated").dropDuplicates(["doc_id", "text"]))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word n-grams."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 85).select(
        "doc_id", "n_shingles", "component_id")
