"""Read large CSV files whose quoted fields hold line breaks, with many tasks for each file.

A line begins a record if the quotes before it in its file are even in number.  The
quotes of each block of a file are counted first; only blocks that begin inside a
quoted field have to be known to the tasks, and they are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORDS = "record binary, file string, block long, begins boolean"


def _blocks_inside_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    odd = (lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
           .withColumn("before", F.sum("quotes").over(before)).filter("before % 2 = 1"))
    return {(row["file"], row["block"]) for row in odd.select("file", "block").collect()}


class _Joiner:
    """Puts the lines of one block together to records."""

    def __init__(self, file: str, block: int, inside: bool, split_records: bool):
        self.place = file, block
        self.open = inside
        self.begins = not inside
        self.split_records = split_records
        self.held: list[bytes] = []

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        quotes = self.open + np.cumsum(np.asarray(pc.count_substring(lines, '"')))
        starts = np.flatnonzero(np.r_[self.open, quotes[:-1]] % 2 == 0)
        first = int(starts[0]) if len(starts) else len(lines)
        if first:
            self.held += lines[:first].to_pylist()
        self.open = bool(quotes[-1] % 2)
        if self.held and (len(starts) or not self.open):
            yield self.rest(complete=True)
        if self.open and len(starts):
            self.held, self.begins = lines[int(starts[-1]):].to_pylist(), True
            lines, starts = lines[:int(starts[-1])], starts[:-1]
        if len(starts):
            lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(lines)].astype(np.int32)), lines)
            yield self._rows(pc.binary_join(lists, b"\n"), None)

    def rest(self, complete: bool = False) -> pa.RecordBatch:
        """The lines that are held: a record, or the part of one that other blocks hold the rest of."""
        whole = self.begins and (complete or not self.split_records)
        text, self.held = b"\n".join(self.held), []
        return self._rows(pa.array([text], pa.binary()), None if whole else self.begins)

    def _rows(self, records: pa.Array, begins: bool | None) -> pa.RecordBatch:
        file, block = self.place
        return pa.record_batch([records, pa.array([file] * len(records)), pa.array([block] * len(records), pa.int64()),
                                pa.array([begins] * len(records), pa.bool_())], names=["record", "file", "block", "begins"])


def _join_lines(inside: set[tuple[str, int]]):
    def run(batches):
        joiner = None
        for batch in batches:
            places = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()))
            cuts = [i for i, place in enumerate(places) if i == 0 or place != places[i - 1]]
            for lo, hi in zip(cuts, cuts[1:] + [len(places)]):
                lines = batch.column("value")[lo:hi]
                if joiner is None or joiner.place != places[lo]:
                    if joiner and joiner.held:
                        yield joiner.rest()
                    joiner = _Joiner(*places[lo], places[lo] in inside, bool(inside))
                    if places[lo][1] == 0:
                        lines = lines[1:]  # the header
                if len(lines):
                    yield from joiner.add(lines)
        if joiner and joiner.held:
            yield joiner.rest()
    return run


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files with a header, one to a row, as the bytes between line ends.

    A record that lies in several blocks is put together from its parts, for which the
    blocks are read once more; where no block begins inside quotes there are none.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    inside = _blocks_inside_quotes(lines)
    rows = lines.withColumn("value", F.col("value").cast("binary")).mapInArrow(_join_lines(inside), RECORDS)
    records = rows.filter("begins IS NULL").select("record")
    if not inside:
        return records
    in_order = Window.partitionBy("file").orderBy("block", "begins")
    parts = (rows.filter("begins IS NOT NULL").withColumn("number", F.sum(F.col("begins").cast("int")).over(in_order))
             .groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("block", "begins", "record"))).alias("parts")))
    joined = F.aggregate("parts", F.lit(None).cast("binary"), lambda text, part: F.when(text.isNull(), part["record"])
                         .otherwise(F.concat(text, F.lit(b"\n"), part["record"])))
    return records.unionByName(parts.select(joined.alias("record")))
