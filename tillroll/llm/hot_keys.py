"""Joining a per-key table back to rows when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_SHARE = 1000
SMALL_ROWS = 200_000


def small_side(table: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """The side of a join, marked for broadcast if it has at most ``rows`` rows.

    Meant for materialized tables of a few numbers a row, which it counts.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def join_back(rows: DataFrame, table: DataFrame, key: str, weight: str) -> DataFrame:
    """Left-join ``table`` (one row for each key) to ``rows`` without a hot task.

    ``weight`` is the column of ``table`` that counts the rows of each key.  Keys
    with over a thousandth of all rows number under a thousand, so they can be
    broadcast at any size of data; what is left has no heavy key and is shuffled.
    Rows whose key is null or absent from ``table`` stay, with nulls.
    ``rows`` and ``table`` are each read twice: pass materialized tables.
    """
    total = table.agg(F.sum(weight).alias("__total"))
    marked = table.crossJoin(F.broadcast(total)).withColumn(
        "__heavy", F.col(weight) * HEAVY_SHARE > F.col("__total")).drop("__total")
    heavy = F.broadcast(marked.filter("__heavy").drop("__heavy"))
    light = marked.filter("NOT __heavy").drop("__heavy")
    hot = rows.join(heavy, key)
    others = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    keyed = others.filter(F.col(key).isNotNull()).join(light, key, "left")
    keyless = others.filter(F.col(key).isNull())
    for field in light.schema:
        if field.name != key:
            keyless = keyless.withColumn(field.name, F.lit(None).cast(field.dataType))
    return hot.unionByName(keyed).unionByName(keyless)
