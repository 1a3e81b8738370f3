"""A set of keys as a bitmap of fixed size, to leave rows without a partner out of a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.llm.words import U64

BITS = 1 << 27  # 16 MB, however many keys there are
_ROW = 1 << 15  # bits in one of Spark's bitmaps


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """The bitmap of a column of 64-bit hashes, for ``may_hold``."""
    place = F.shiftrightunsigned(column, 64 - BITS.bit_length() + 1)
    rows = keys.groupBy(F.floor(place / _ROW).alias("row")).agg(F.bitmap_construct_agg(place % _ROW).alias("bits")).collect()
    bits = np.zeros(BITS // 8, np.uint8)
    for r in rows:
        bits[r["row"] * _ROW // 8:(r["row"] + 1) * _ROW // 8] = np.frombuffer(r["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among the keys. No key is missed; some others pass, more of them the more
    keys there are, so a join must follow."""
    place = (hashes.view(U64) >> U64(64 - BITS.bit_length() + 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
