"""Filters of fixed size: each marked hash sets one bit, whatever the number of hashes.

A hash that was marked always passes; others pass rarely while most bits are
free.  Work behind such a filter stays right, and only grows, when it fills up.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 2**26  # 8 MB
BITS_PER_ROW = 8 * 4096  # what Spark's bitmap functions keep in one row


def mark(hashes: DataFrame) -> DataFrame:
    """The filter of the values in the only column of ``hashes``: at most 2,048 rows ``_row`` and ``_bits``."""
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(BITS)) + 1
    marks = hashes.where(bit.isNotNull()).select(bit.alias("_bit")).distinct()
    row = F.bitmap_bucket_number("_bit").alias("_row")
    return marks.groupBy(row).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))


def with_mark(rows: DataFrame, value: Column, marks: DataFrame, name: str) -> DataFrame:
    """``rows`` and the boolean ``name``: whether the hash ``value`` passes the filter."""
    bit = F.pmod(value, F.lit(BITS)) + 1
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    passes = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    found = rows.join(F.broadcast(marks), F.bitmap_bucket_number(bit) == F.col("_row"), "left")
    return found.select(*[rows[c] for c in rows.columns], passes.alias(name))


def to_array(marks: DataFrame) -> np.ndarray:
    """The filter as one array of 8 MB, for functions that look up many hashes at once."""
    bits = np.zeros((BITS // BITS_PER_ROW, BITS_PER_ROW // 8), np.uint8)
    for row, part in marks.collect():
        bits[row - 1] = np.frombuffer(part, np.uint8)
    return bits.reshape(-1)


def among(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes pass the filter."""
    bit = hashes & np.uint64(BITS - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
