"""Quality classifier: histogram gradient-boosted trees over document statistics.

Spark fits the trees on binned features of a bounded sample of labelled rows.
The fitted trees are flattened into arrays, so that a task scores a batch of
documents by stepping all rows through all trees at once with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_stats import text_stats
from tillroll.llm.words import per_block, text_blocks
from tillroll.session import cut_lineage

SAMPLE_ROWS = 20_000
TREES = 24
DEPTH = 4
BINS = 64

FEATURES = ("log_words", "word_length", "symbols", "repeats", "dup_lines", "line_words", "new_words",
            "capitals", "digits", "stops", "marks", "long_words")


def features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text: its length, and its habits per word."""
    s = text_stats(texts)
    words = np.maximum(s["n_words"], 1)
    columns = [np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / words,
               s["n_repeat_words"] / words, s["n_dup_lines"] / np.maximum(s["n_lines"], 1),
               s["n_words"] / np.maximum(s["n_lines"], 1), s["n_new_words"] / words]
    columns += [s[name] / words for name in ("n_capitals", "n_digits", "n_stops", "n_marks", "n_long_words")]
    return np.column_stack(columns).astype(np.float64)


@dataclass
class FlatTrees:
    """Every node of every tree in one set of arrays; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.below[at], self.above[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def flatten(description: str) -> FlatTrees:
    """Read the printed form of a fitted ensemble into arrays."""
    nodes: list[list[float]] = []  # feature, threshold, below, above, value
    roots: list[int] = []
    open_nodes: list[tuple[int, int]] = []  # a node, and which of its branches comes next
    weight = 1.0

    def add(node: list[float]) -> int:
        nodes.append(node)
        if open_nodes:
            parent, side = open_nodes.pop()
            nodes[parent][side] = len(nodes) - 1
        else:
            roots.append(len(nodes) - 1)
        return len(nodes) - 1

    for line in description.splitlines():
        if tree := re.match(r"\s*Tree \d+ \(weight (\S+)\):", line):
            weight = float(tree[1])
        elif test := re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line):
            k = add([int(test[1]), float(test[2]), 0, 0, 0.0])
            open_nodes += [(k, 3), (k, 2)]
        elif leaf := re.match(r"\s*Predict: (\S+)", line):
            k = add([0, np.inf, 0, 0, weight * float(leaf[1])])
            nodes[k][2] = nodes[k][3] = k
    feature, threshold, below, above, value = np.array(nodes, dtype=np.float64).T
    below, above = below.astype(int), above.astype(int)
    depth, level = 0, np.array(roots)
    while len(level := level[below[level] != level]):  # leaves lead to themselves
        depth, level = depth + 1, np.concatenate([below[level], above[level]])
    return FlatTrees(feature.astype(int), threshold, below, above, value, np.array(roots), depth)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 17) -> FlatTrees:
    """Fit on at most ``sample_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``; rows with nulls are left out, and
    an id labelled both ways counts by its majority.  Without two classes the
    model gives every text the probability 0.5.
    """
    sample = (labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample_rows))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = features(batch.column("text"))
        lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
        return pa.record_batch([batch.column("label"), lists], names=["label", "x"])

    rows = chosen.mapInArrow(per_block(measure), "label double, x array<double>")
    table = cut_lineage(rows.select("label", array_to_vector("x").alias("x")).repartition(8))
    if table.select("label").distinct().count() < 2:
        return flatten("Tree 0 (weight 1.0):\nPredict: 0.0")
    trees = GBTClassifier(featuresCol="x", labelCol="label", maxIter=TREES, maxDepth=DEPTH,
                          maxBins=BINS, stepSize=0.2, seed=seed)
    return flatten(trees.fit(table).toDebugString)


def score_documents(docs: DataFrame, model: FlatTrees) -> DataFrame:
    """``doc_id`` and the probability of good quality for each row, from its whole text."""
    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("doc_id"), pa.array(model.score(features(batch.column("text"))))],
                               names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_block(rate), f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: FlatTrees, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores ``least`` or more."""
    return docs.mapInArrow(_filter_rows(lambda texts: model.score(features(texts)) >= least), docs.schema)


def _filter_rows(keep: Callable[[pa.Array], np.ndarray]):
    def run(batches):
        for block in text_blocks(batches):
            yield block.filter(pa.array(keep(block.column("text"))))
    return run


def fold(parts: int) -> F.Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the ids is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(docs, labels.filter(fold(3) != 1))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
