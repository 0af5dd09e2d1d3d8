"""Sets of hashes as bit tables of a fixed size, small enough for every task.

A table may hold hashes that were never put in, and more of them the fuller it gets,
but it never misses one. So it only saves work before an exact comparison.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB
_PART = 32_768  # bits in one of Spark's bitmaps


def bit_table(hashes: DataFrame) -> np.ndarray:
    """The 2^BITS bits, as bytes, that the 64-bit numbers in the first column of ``hashes`` set."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS) + 1
    parts = (hashes.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    table = np.zeros((2**BITS // _PART, _PART // 8), np.uint8)
    for row in parts:
        table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned 64-bit ``hashes`` can have been put in."""
    slot = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
