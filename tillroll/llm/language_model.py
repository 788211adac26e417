"""An interpolated modified Kneser-Ney model of word pairs over a whole corpus.

Tasks count words, then pairs, and send sorted runs of keys and counts to the part
of the model that holds them, which merges them.  Each part is written as sorted
arrays to a shared folder.  Workers map the arrays into memory, so the model may be
larger than the memory of a worker, and look up only what their texts hold.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.quality_classifier import fold
from tillroll.llm.sorted_files import SortedFiles, write_part
from tillroll.llm.words import NON_SPACE, per_block, scan, text_blocks
from tillroll.session import checkpoint_root, cut_lineage

PART_TOKENS = 2_000_000
LEAST_PARTS = 64
HELD_KEYS = 4_000_000
END = np.uint64(0)

RUNS = "part long, keys binary, counts binary"
MADE = ("part long, first decimal(20,0), size long, total long, once long, twice long, thrice long, often long, "
        "contexts long, first_context long, follower_part long, keys binary, counts binary")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and one end, and the n + 1 offsets of the texts."""
    words = scan(texts, NON_SPACE, lower=True)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    joined, weights = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.r_[True, joined[1:] != joined[:-1]])[:len(joined)]
    return joined[first], np.add.reduceat(weights[order], first) if len(joined) else weights


def _runs(blocks: Iterator[np.ndarray], part_of) -> Iterator[pa.RecordBatch]:
    """Count keys over a task's blocks and cut the sorted counts into the model's parts."""
    def cut():
        merged, counts = _merge(keys, numbers)
        part = part_of(merged)
        edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else np.zeros(1, int)
        spans = list(zip(edges[:-1], edges[1:]))
        return pa.record_batch(
            [pa.array([int(part[lo]) for lo, _ in spans], pa.int64()),
             pa.array([merged[lo:hi].tobytes() for lo, hi in spans], pa.binary()),
             pa.array([counts[lo:hi].astype("<u4").tobytes() for lo, hi in spans], pa.binary())],
            names=["part", "keys", "counts"])

    keys, numbers = [], []
    for block in blocks:
        found, n = np.unique(block, return_counts=True)
        keys.append(found)
        numbers.append(n)
        if sum(map(len, keys)) > HELD_KEYS:
            yield cut()
            keys, numbers = [], []
    if keys:
        yield cut()


def _read_runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    runs = zip(table["keys"].to_pylist(), table["counts"].to_pylist())
    keys, counts = zip(*((np.frombuffer(k, np.uint64), np.frombuffer(c, "<u4").astype(np.int64)) for k, c in runs))
    return _merge(list(keys), list(counts))


def _made(part: int, keys: np.ndarray, counts: np.ndarray, **more) -> dict:
    """What the driver has to know of a part: its place, its size and its counts of counts."""
    often = np.bincount(np.minimum(counts, 5), minlength=6)
    return {"part": part, "first": int(keys[0]), "size": len(keys), "total": int(counts.sum()), "once": int(often[1]),
            "twice": int(often[2]), "thrice": int(often[3]), "often": int(often[4])} | more


def _table(rows: list[dict]) -> pa.Table:
    kinds = {"first": pa.decimal128(20, 0), "keys": pa.binary(), "counts": pa.binary()}
    names = [field.split()[0] for field in MADE.split(", ")]
    return pa.table({n: pa.array([r.get(n) for r in rows], kinds.get(n, pa.int64())) for n in names})


@dataclass
class PairModel:
    """Where the arrays are, and what holds for the whole corpus."""

    words: SortedFiles
    pairs: SortedFiles
    contexts: SortedFiles
    followers: SortedFiles
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pair_kinds: int
    held_back: float  # the share of probability that discounts take from words by what they follow

    @property
    def vocabulary(self) -> int:
        return sum(size for _, _, size in self.words.parts)


def discounts(once: int, twice: int, thrice: int, often: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4.

    Small corpora can lack some of these; the amounts then stay between 0 and the count.
    """
    y = once / max(once + 2 * twice, 1)
    raw = [0, 1 - 2 * y * twice / max(once, 1), 2 - 3 * y * thrice / max(twice, 1), 3 - 4 * y * often / max(thrice, 1)]
    return np.clip(raw, [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def fit(docs: DataFrame, folder: str) -> PairModel:
    """Count all words and pairs of ``text`` and write the model's arrays below ``folder``."""
    texts = docs.select("text")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(max(LEAST_PARTS, size // 6 // PART_TOKENS))

    def count_words(batches):
        width = np.uint64(2 ** 64 // parts + 1)
        return _runs((_tokens(b.column("text"))[0] for b in text_blocks(batches)), lambda keys: keys // width)

    def keep_words(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        keys, counts = _read_runs(group)
        write_part(folder, "words", part, keys, counts[:, None])
        return _table([_made(part, keys, counts)])

    made = cut_lineage(texts.mapInArrow(count_words, RUNS).groupBy("part").applyInArrow(keep_words, MADE))
    listed = made.orderBy("part").collect()
    words = SortedFiles(folder, "words", 1, [(r["part"], int(r["first"]), r["size"]) for r in listed])
    vocabulary = max(sum(r["size"] for r in listed), 1)
    width = np.uint64(-(-vocabulary // parts))

    def count_pairs(batches):
        def pairs(block):
            ids = word_numbers(words, _tokens(block.column("text"))[0])[0].astype(np.uint64)
            before = np.r_[word_numbers(words, np.array([END]))[0].astype(np.uint64), ids[:-1]]
            return before << np.uint64(32) | ids
        return _runs(map(pairs, text_blocks(batches)), lambda keys: (keys >> np.uint64(32)) // width)

    def keep_pairs(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        keys, counts = _read_runs(group)
        write_part(folder, "pairs", part, keys, counts[:, None])
        context = keys >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
        sums = [np.add.reduceat(x.astype(np.int64), first) for x in (counts, counts == 1, counts == 2, counts > 2)]
        write_part(folder, "contexts", part, context[first], np.column_stack(sums))
        followers, n = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        home = followers // width
        edges = np.flatnonzero(np.r_[True, home[1:] != home[:-1], True])
        runs = [{"follower_part": int(home[lo]), "keys": followers[lo:hi].tobytes(),
                 "counts": n[lo:hi].astype("<u4").tobytes()} for lo, hi in zip(edges[:-1], edges[1:])]
        return _table([_made(part, keys, counts, contexts=len(first), first_context=int(context[0])), *runs])

    made = cut_lineage(texts.mapInArrow(count_pairs, RUNS).groupBy("part").applyInArrow(keep_pairs, MADE))
    listed = made.filter("part IS NOT NULL").drop("keys", "counts").orderBy("part").collect()
    pairs = SortedFiles(folder, "pairs", 1, [(r["part"], int(r["first"]), r["size"]) for r in listed])
    contexts = SortedFiles(folder, "contexts", 4, [(r["part"], r["first_context"], r["contexts"]) for r in listed])
    sums = lambda rows: [sum(r[k] for r in rows) for k in ("once", "twice", "thrice", "often")]
    pair_discounts, kinds = discounts(*sums(listed)), sum(r["size"] for r in listed)

    def keep_followers(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        keys, counts = _read_runs(group)
        write_part(folder, "followers", part, keys, counts[:, None])
        return _table([_made(part, keys, counts)])

    runs = made.filter("follower_part IS NOT NULL").select(F.col("follower_part").alias("part"), "keys", "counts")
    listed = runs.groupBy("part").applyInArrow(keep_followers, MADE).drop("keys", "counts").collect()
    listed.sort(key=lambda r: r["part"])
    followers = SortedFiles(folder, "followers", 1, [(r["part"], int(r["first"]), r["size"]) for r in listed])
    once, twice, *_ = sums(listed)
    word_discounts = discounts(*sums(listed))
    taken = np.array([once, twice, sum(r["size"] for r in listed) - once - twice]) @ word_discounts[1:]
    tokens = made.agg(F.sum("total")).first()[0] or 0
    return PairModel(words, pairs, contexts, followers, tokens, pair_discounts, word_discounts, kinds,
                     taken / kinds if kinds else 1.0)


def word_numbers(words: SortedFiles, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word in the sorted vocabulary, or -1, and its count."""
    distinct, back = np.unique(hashes, return_inverse=True)
    place, count = words.find(distinct)
    return place[back], count[back, 0]


def token_scores(model: PairModel, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The log10 probability of each word number after another; -1 is any unknown word."""
    distinct, back = np.unique(np.maximum(ids, 0).astype(np.uint64), return_inverse=True)
    varied = model.followers.find(distinct)[1][back, 0] * (ids >= 0)
    took = model.word_discounts[np.minimum(varied, 3)]
    kinds = max(model.pair_kinds, 1)
    known = max(model.vocabulary, 1)
    low = np.maximum(varied - took, 0) / kinds + model.held_back / (known + 1)

    distinct, back = np.unique(np.maximum(before, 0).astype(np.uint64), return_inverse=True)
    total, *some = (model.contexts.find(distinct)[1][back] * (before >= 0)[:, None]).T
    keys = np.maximum(before, 0).astype(np.uint64) << np.uint64(32) | np.maximum(ids, 0).astype(np.uint64)
    distinct, back = np.unique(keys, return_inverse=True)
    count = model.pairs.find(distinct)[1][back, 0] * ((before >= 0) & (ids >= 0))
    d = model.pair_discounts
    seen = np.maximum(total, 1)
    left = np.where(total > 0, (d[1] * some[0] + d[2] * some[1] + d[3] * some[2]) / seen, 1.0)
    return np.log10(np.maximum(count - d[np.minimum(count, 3)], 0) / seen + left * low)


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """Each text's tokens, those known, its log10 probability, and that by word counts alone.

    Tokens are lower-cased words between white space and one end for each text,
    so null and empty texts have one token.
    """
    words, total = model.vocabulary, model.tokens

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = _tokens(batch.column("text"))
        ids, count = word_numbers(model.words, hashes)
        end = word_numbers(model.words, np.array([END]))[0]
        before = np.r_[end, ids[:-1]]
        base = np.log10((count + 0.5) / (total + 0.5 * (words + 1)))
        sums = lambda x: np.add.reduceat(x, first[:-1])
        return pa.record_batch(
            [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(sums((count > 0).astype(np.int64))),
             pa.array(sums(base)), pa.array(sums(token_scores(model, before, ids)))],
            names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_block(score), f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from counting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = checkpoint_root(spark)
    folder = f"{root if ':' in root else 'file://' + root}/pair-model-{uuid.uuid4().hex}"
    model = fit(docs.filter(F.coalesce(fold(5) != 1, F.lit(True))), folder)
    return score_texts(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
