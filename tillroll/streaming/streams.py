"""Structured Streaming jobs over folders of invoice-line export files.

Exports land as Parquet files in a landing folder; each job reads the folder
as a file stream with the declared schema, so a restart picks up exactly the
files not yet committed in its checkpoint.

* ``start_clean_lines_stream`` appends clean lines to a Parquet table.  The
  file sink's own log makes the output exactly-once across restarts.
* ``start_keyed_stream`` aggregates each micro-batch by key (for example per
  (customer, invoice)) and writes the partial figures under the batch id; a
  replayed batch finds its id already committed and writes nothing.  Readers add
  the figures of all batches up, so the stream itself keeps no state.  Folders of
  the log are merged in tiers of similar size, which keeps reads short.

A late line (old invoice time, late load time) adds to its key like any other, so
nothing is dropped for lateness.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import clean_lines
from tillroll.sources import stage
from tillroll.sources.tables import INVOICE_LINES_SCHEMA
from tillroll.streaming import partials as PT

FOLDER_PREFIX = "figures-"
#: How many folders of one size are merged into one of the next size.
FAN_IN = 8
#: How long readers may still need a folder after it was merged into another.
KEEP_SECONDS = 3600.0


def read_export_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice-line export files in ``landing_dir`` as a stream."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_clean_lines_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                             checkpoint_dir: str, available_now: bool = True,
                             interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean arriving lines and append them to the Parquet table ``table_dir``."""
    lines = clean_lines(read_export_stream(spark, landing_dir, max_files_per_trigger))
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", table_dir))
    return _trigger(writer, available_now, interval).start()


# ------------------------------------------------------------------ log of partial figures
@dataclass(frozen=True)
class LogFolder:
    """The figures of the batches from ``first`` to ``last``."""

    first: int
    last: int
    path: str


def _new_folder(log_dir: str, first: int, last: int) -> LogFolder:
    name = f"{FOLDER_PREFIX}{first:012d}-{last:012d}-{uuid.uuid4().hex[:8]}"
    return LogFolder(first, last, posixpath.join(log_dir, name))


def log_folders(spark: SparkSession, log_dir: str) -> list[LogFolder]:
    """Completely written folders that together hold every batch once, the widest where there is a choice."""
    names = (name.split("-") for name in stage.complete_dirs(spark, log_dir, FOLDER_PREFIX))
    folders = sorted((LogFolder(int(first), int(last), posixpath.join(log_dir, "-".join((kind, first, last, unique))))
                      for kind, first, last, unique in names), key=lambda f: (f.first, -f.last))
    chosen: list[LogFolder] = []
    for folder in folders:
        if not chosen or folder.first > chosen[-1].last:
            chosen.append(folder)
    return chosen


def write_batch(partials: DataFrame, batch_id: int, log_dir: str) -> LogFolder | None:
    """Write one micro-batch's partial figures, once per batch id; returns the new folder."""
    if any(f.first <= batch_id <= f.last for f in log_folders(partials.sparkSession, log_dir)):
        return None
    folder = _new_folder(log_dir, batch_id, batch_id)
    partials.write.mode("errorifexists").parquet(folder.path)
    return folder


def read_log(spark: SparkSession, log_dir: str, keys: list[str], merge: list[Column],
             schema: T.StructType, folders: list[LogFolder] | None = None) -> DataFrame:
    """The figures of every key over all batches, or over those of some folders."""
    folders = log_folders(spark, log_dir) if folders is None else folders
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f.path for f in folders)).groupBy(*keys).agg(*merge)


def merge_log(spark: SparkSession, log_dir: str, batch_id: int, keys: list[str], merge: list[Column],
              schema: T.StructType) -> tuple[list[LogFolder], list[LogFolder]]:
    """Merge folders of equal size that ``batch_id`` has completed: eight batches, then 64, and so on.

    So a figure is rewritten once for each size, not with every merge, and readers
    find at most seven folders of a size.  A merge that stops part way leaves a folder
    without commit marker, which nobody reads.  Returns new and replaced folders.
    """
    made, replaced, size = [], [], FAN_IN
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        parts = [f for f in log_folders(spark, log_dir) if first <= f.first and f.last <= batch_id]
        if len(parts) > 1:
            folder = _new_folder(log_dir, first, batch_id)
            read_log(spark, log_dir, keys, merge, schema, parts).write.mode("errorifexists").parquet(folder.path)
            made.append(folder)
            replaced += parts
        size *= FAN_IN
    return made, replaced


class _OwnFolders:
    """Folders that one run of a stream has written, to remove them some time after they were replaced."""

    def __init__(self, keep_seconds: float):
        self.keep_seconds = keep_seconds
        self.written: set[LogFolder] = set()
        self.replaced: list[tuple[float, LogFolder]] = []

    def replace(self, made: list[LogFolder], replaced: list[LogFolder]) -> None:
        self.written |= set(made)
        self.replaced += [(time.monotonic(), f) for f in replaced if f in self.written]

    def remove_old(self, spark: SparkSession) -> None:
        while self.replaced and time.monotonic() - self.replaced[0][0] >= self.keep_seconds:
            _, folder = self.replaced.pop(0)
            self.written.discard(folder)
            stage.remove_dir(spark, folder.path)


def start_keyed_stream(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str,
                       keys: list[str], aggs: list[Column], merge: list[Column], schema: T.StructType,
                       prepare=None, available_now: bool = True, interval: str = "1 minute",
                       max_files_per_trigger: int | None = None, keep_seconds: float = KEEP_SECONDS) -> StreamingQuery:
    """Aggregate each micro-batch of clean arriving lines by key into a log of partial figures.

    Folders that this run wrote are removed ``keep_seconds`` after they were merged
    into another one; those of earlier runs are left alone.
    """
    lines = clean_lines(read_export_stream(spark, landing_dir, max_files_per_trigger))
    if prepare is not None:
        lines = prepare(lines)

    own = _OwnFolders(keep_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = write_batch(batch.groupBy(*keys).agg(*aggs), batch_id, log_dir)
        own.replace([folder] if folder else [], [])
        own.replace(*merge_log(batch.sparkSession, log_dir, batch_id, keys, merge, schema))
        own.remove_old(batch.sparkSession)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


# ------------------------------------------------------------------ the maintained tables
PRODUCT_PARTIALS_SCHEMA = T.StructType([
    T.StructField("stock_code", T.StringType()), T.StructField("invoice_no", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("lines", T.LongType())])

BASKET_PAIRS_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()), T.StructField("item", T.StringType()),
    T.StructField("lines", T.LongType())])


def start_customer_stream(spark: SparkSession, landing_dir: str, out_dir: str, **kw) -> StreamingQuery:
    """Maintain per-(customer, invoice) partials of arriving lines."""
    return start_keyed_stream(spark, landing_dir, posixpath.join(out_dir, "log"),
                              posixpath.join(out_dir, "checkpoint"), PT.CUSTOMER_KEYS,
                              PT.customer_invoice_aggs(), PT.customer_invoice_merge(),
                              PT.CUSTOMER_PARTIALS_SCHEMA, **kw)


def start_product_stream(spark: SparkSession, landing_dir: str, out_dir: str, **kw) -> StreamingQuery:
    """Maintain per-(product, invoice) quantity and line counts."""
    return start_keyed_stream(spark, landing_dir, posixpath.join(out_dir, "log"),
                              posixpath.join(out_dir, "checkpoint"), PT.PRODUCT_KEYS,
                              PT.product_invoice_aggs(), PT.product_invoice_merge(), PRODUCT_PARTIALS_SCHEMA,
                              prepare=lambda df: df.filter(F.col("stock_code").isNotNull()), **kw)


def start_basket_stream(spark: SparkSession, landing_dir: str, out_dir: str, **kw) -> StreamingQuery:
    """Maintain the distinct (invoice, description) pairs of arriving lines."""
    def prepare(df: DataFrame) -> DataFrame:
        return (df.filter(F.col("description").isNotNull())
                  .select("invoice_no", F.col("description").alias("item")))
    return start_keyed_stream(spark, landing_dir, posixpath.join(out_dir, "log"),
                              posixpath.join(out_dir, "checkpoint"), PT.BASKET_KEYS,
                              PT.basket_pair_aggs(), PT.basket_pair_merge(), BASKET_PAIRS_SCHEMA,
                              prepare=prepare, **kw)


def customer_rfm_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Recency, frequency and monetary from the maintained customer partials."""
    parts = read_log(spark, posixpath.join(out_dir, "log"), PT.CUSTOMER_KEYS,
                     PT.customer_invoice_merge(), PT.CUSTOMER_PARTIALS_SCHEMA)
    return PT.features_from_partials(parts).select("customer_id", "recency", "frequency", "monetary")


def product_features_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Product features from the maintained product partials."""
    parts = read_log(spark, posixpath.join(out_dir, "log"), PT.PRODUCT_KEYS,
                     PT.product_invoice_merge(), PRODUCT_PARTIALS_SCHEMA)
    return PT.product_features_from_partials(parts)


def baskets_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Baskets from the maintained (invoice, item) pairs."""
    pairs = read_log(spark, posixpath.join(out_dir, "log"), PT.BASKET_KEYS,
                     PT.basket_pair_merge(), BASKET_PAIRS_SCHEMA)
    return PT.baskets_from_pairs(pairs)


def clean_lines_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean-lines table written by the stream (committed files only)."""
    return spark.read.parquet(table_dir)
