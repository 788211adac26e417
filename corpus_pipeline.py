"""From raw documents to training tokens, in five stages.

Documents of low quality go, then all but one of each group of near copies, then
those with passages of benchmark items.  What stays gets stand-ins for personal
data and is cut into pieces of a vocabulary.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, jaccard_join, quality_classifier, sentence_pieces, surrogates
from tillroll.session import checkpoint_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn from the labelled documents and drop those likelier bad than good."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_classifier.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group that shares most five-word n-grams."""
    return jaccard_join.keep_first_of_group(docs, size=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of any benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put stand-ins for personal data and secrets, keyed by CORPUS_SECRET if it is set."""
    safe = surrogates.replace_personal_data(docs, surrogates.secret_key())
    return safe.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut each text into sampled pieces of the vocabulary in the folder TOKENIZER_DIR."""
    return sentence_pieces.encode_pieces(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("surrogates", replace_personal_data),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its rows for the next to read."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
