"""Language identification by words first, then by ever shorter character n-grams.

A word that the model knows counts with its log frequency in each language.  A
word that it does not know counts with the mean log frequency of its longest
character n-grams that are known: of five characters, else of four, down to one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.quality_classifier import fold
from tillroll.llm.words import LETTERS, Words, mix, per_block, scan, span_hashes

ROWS_PER_LANGUAGE = 5_000
KEYS_PER_LANGUAGE = 150_000
ORDERS = (0, 5, 4, 3, 2, 1)  # 0: the whole word
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies by language for each known key, in the order of the keys."""

    languages: list[str]
    keys: np.ndarray
    logs: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is, and whether it is there."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


def _words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words in lower case; the hash of each distinct one, an example of it, and each word's number."""
    words = scan(pc.utf8_lower(texts), LETTERS, lower=True)
    distinct, example, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
    return words, distinct, example, number


def _ngrams(words: Words, which: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``order`` characters of some words: their hashes and whose they are."""
    begins = np.flatnonzero((words.data & 0xC0) != 0x80)
    begins = np.append(begins, len(words.data))
    lo = np.searchsorted(begins, words.starts[which])
    count = np.maximum(np.searchsorted(begins, words.ends[which]) - lo - order + 1, 0)
    owner = np.repeat(np.arange(len(which)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + lo[owner]
    return span_hashes(words.data, begins[at], begins[at + order]), owner


def _keyed(hashes: np.ndarray, order: int) -> np.ndarray:
    return mix(hashes + np.uint64(order))


def fit(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, keys_per_language: int = KEYS_PER_LANGUAGE,
        seed: int = 5) -> LanguageModel | None:
    """Learn from about ``rows_per_language`` documents (``text``, ``lang``) of each language.

    Documents are drawn by a hash of their text.  Of the words and n-grams seen
    twice or more, the ``keys_per_language`` most frequent of each language are kept,
    so the table grows with the languages and none crowds out another.  None without
    a labelled text.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, rows_per_language / sizes[lang])))
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.filter(drawn < share[F.col("lang")])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, distinct, example, number = _words(batch.column("text"))
        lang = np.searchsorted(languages, batch.column("lang").to_pylist())[words.rows]
        keys, langs, counts = [], [], []
        for code in range(len(languages)):
            n = np.bincount(number[lang == code], minlength=len(distinct))
            used = np.flatnonzero(n)
            for order in ORDERS:
                hashes, owner = _ngrams(words, example[used], order) if order else (distinct[used], np.arange(len(used)))
                key, back = np.unique(_keyed(hashes, order), return_inverse=True)
                keys.append(key)
                langs.append(np.full(len(key), code))
                counts.append(np.bincount(back, weights=n[used][owner], minlength=len(key)))
        return pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(langs)),
                                pa.array(np.concatenate(counts))], names=["key", "lang", "n"])

    counts = sample.mapInArrow(per_block(count), "key long, lang long, n double")
    by_language = [F.sum(F.when(F.col("lang") == k, F.col("n")).otherwise(0.0)).alias(f"n{k}")
                   for k in range(len(languages))]
    totals = [F.col(f"n{k}") for k in range(len(languages))]
    most = Window.partitionBy("of").orderBy(F.desc("times"), "key")
    table = (counts.groupBy("key").agg(F.sum("n").alias("total"), *by_language).filter("total > 1")
             .select("key", *totals, F.posexplode(F.array(*totals)).alias("of", "times")).filter("times > 0")
             .withColumn("rank", F.row_number().over(most)).filter(F.col("rank") <= keys_per_language)
             .select("key", *totals).toArrow())
    keys, once = np.unique(table["key"].to_numpy().view(np.uint64), return_index=True)
    seen = np.column_stack([table[f"n{k}"].to_numpy() for k in range(len(languages))])[once]
    order = np.argsort(keys)
    logs = np.log((seen[order] + 0.5) / (seen.sum(axis=0) + 0.5 * max(len(keys), 1)))
    if not len(keys):
        keys, order, logs = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros((1, len(languages)))
    return LanguageModel(languages, keys[order], logs.astype(np.float32))


def score_words(model: LanguageModel, words: Words, distinct: np.ndarray, example: np.ndarray) -> np.ndarray:
    """The log frequency of each distinct word in each language, by backing off."""
    out = np.zeros((len(distinct), len(model.languages)))
    at, known = model.find(_keyed(distinct, 0))
    out[known] = model.logs[at[known]]
    left = np.flatnonzero(~known)
    for order in ORDERS[1:]:
        hashes, owner = _ngrams(words, example[left], order)
        at, found = model.find(_keyed(hashes, order))
        n = np.bincount(owner[found], minlength=len(left))
        for k in range(len(model.languages)):
            total = np.bincount(owner[found], weights=model.logs[at[found], k], minlength=len(left))
            out[left, k] = total / np.maximum(n, 1)
        left = left[n == 0]
    return out


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The likeliest language of each whole text and its probability.

    Null texts and texts without a letter are ``und`` with probability 0, and so
    is every text if there is no model.  Ties go to the first language by name.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, model = batch.column("text"), held.value
        best, chance = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        if model:
            words, distinct, example, number = _words(texts)
            scores = score_words(model, words, distinct, example)
            sums = np.column_stack([np.bincount(words.rows, weights=scores[number, k], minlength=len(texts))
                                    for k in range(len(model.languages))])
            odds = np.exp(sums - sums.max(axis=1, keepdims=True))
            lettered = np.array([_has_letter(words, i) for i in range(len(texts))], dtype=bool)
            best[lettered] = np.array(model.languages, dtype=object)[sums.argmax(axis=1)][lettered]
            chance[lettered] = (odds.max(axis=1) / odds.sum(axis=1))[lettered]
        return pa.record_batch([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(chance)],
                               names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_block(label), f"doc_id {kind}, lang_pred string, score double")


def _has_letter(words: Words, row: int) -> bool:
    """Whether a text has a letter; most show one in their first word."""
    spans = zip(words.starts[words.first[row]:words.first[row + 1]], words.ends[words.first[row]:words.first[row + 1]])
    return any(c.isalpha() for lo, hi in spans for c in words.data[lo:hi].tobytes().decode())


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.filter(F.coalesce(fold(4) != 2, F.lit(True))))
    return identify(docs, model).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
