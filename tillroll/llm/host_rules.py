"""Quality rules judged for whole hosts.

A document breaks a rule or not; a host is judged by the share of its documents
that break it.  Small hosts have noisy shares, so each is drawn towards the
mean of all hosts by a beta prior fitted to the hosts' own shares.  A document
is kept if it breaks no rule and its host breaks none as a habit.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hot_keys import join_back
from tillroll.llm.text_stats import text_stats
from tillroll.llm.words import per_block
from tillroll.session import cut_lineage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: What a document must not do, as SQL over its measures.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "same_lines": "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BASE_RULES = ("short", "repetitive")


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    stats = text_stats(batch.column("text"))
    return pa.record_batch(
        [batch.column("doc_id"), batch.column("source"), *(pa.array(stats[m]) for m in MEASURES)],
        names=["doc_id", "source", *MEASURES])


def judge_hosts(measured: DataFrame, host_rate: float = 0.5) -> DataFrame:
    """One row per host: its documents, and for each rule the shrunk share that break it.

    The prior's mean and weight come from the mean and variance of the hosts'
    shares, less the variance that their sizes explain.  ``host_failed`` says
    that a shrunk share lies above ``host_rate``.  Hosts named null are left out.
    """
    hosts = measured.filter("source IS NOT NULL").groupBy("source").agg(
        F.count(F.lit(1)).alias("host_docs"),
        *(F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()))
    priors = hosts.agg(*(
        part for name in RULES for part in (
            (F.sum(name) / F.sum("host_docs")).alias(f"{name}_mean"),
            F.coalesce(F.var_samp(F.col(name) / F.col("host_docs")), F.lit(0.0)).alias(f"{name}_var"),
        )), F.avg(1 / F.col("host_docs")).alias("noise"))
    joined = hosts.crossJoin(F.broadcast(priors))
    shrunk = []
    for name in RULES:
        mean, spread = F.col(f"{name}_mean"), F.col(f"{name}_mean") * (1 - F.col(f"{name}_mean"))
        between = F.greatest(F.col(f"{name}_var") - spread * F.col("noise"), F.lit(1e-6))
        weight = F.greatest(spread / between - 1, F.lit(1.0))
        shrunk.append(((F.col(name) + weight * mean) / (F.col("host_docs") + weight)).alias(name))
    rated = joined.select("source", "host_docs", *shrunk)
    return rated.select(
        "source", "host_docs", F.greatest(*RULES).alias("host_worst_rate"),
        (F.greatest(*RULES) > host_rate).alias("host_failed"))


def apply_host_rules(docs: DataFrame, host_rate: float = 0.5) -> DataFrame:
    """Measures and verdict of each document (``doc_id``, ``text``, ``source``).

    Texts are measured whole.  A null or empty text has no words and fails.  A
    document without a host is judged by its own measures.  Repeated rows each
    give a row; an empty table gives none.
    """
    kinds = docs.select("doc_id", "text", "source")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds.schema if f.name != "text")
    measured = cut_lineage(kinds.mapInArrow(
        per_block(_measure), fields + "".join(f", {m} long" for m in MEASURES)))
    hosts = cut_lineage(judge_hosts(measured, host_rate))
    base = " OR ".join(f"({RULES[name]})" for name in BASE_RULES)
    broken = " OR ".join(f"({rule})" for rule in RULES.values())
    judged = join_back(measured, hosts, "source", "host_docs")
    return judged.select(
        "doc_id", *MEASURES, F.expr(base).alias("base_failed"),
        (~F.expr(broken) & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        "host_worst_rate")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and the host-aware verdict for every document."""
    return apply_host_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
