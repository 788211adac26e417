"""A fixed-size bitmap of hashes, to leave out early what a later join cannot match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_PER_BUCKET = 32768


def hash_bitmap(df: DataFrame, column: str) -> np.ndarray:
    """``BITS`` flags, eight to a byte, set at the low bits of each hash in ``column``.

    They take four megabytes on the driver and in tasks whatever the table's size.
    A fuller bitmap lets more rows pass; it never stops one that has a match.
    """
    bit = F.col(column).bitwiseAND(F.lit(BITS - 1)) + 1
    parts = (df.filter(F.col(column).isNotNull())
             .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    flags = np.zeros(BITS // 8, dtype=np.uint8)
    for part in parts:
        at = (part["bucket"] - 1) * _PER_BUCKET // 8
        flags[at:at + _PER_BUCKET // 8] = np.frombuffer(bytes(part["bits"]), np.uint8)
    return flags


def may_contain(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (flags[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
