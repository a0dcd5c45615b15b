"""A bounded filter for keys of any number, so that tasks send on only rows likely to join.

The filter is a bitmap of fixed size with one bit per hashed key. It may let keys
through that aren't in the set, so an exact join follows; with more keys it only
lets more through. Its size is the same for every input.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """Bitmap of the column `key` (long, already hashed), built by Spark and broadcast: 2**bits / 8 bytes."""
    # Bit positions count from 1, as Spark's bitmap functions expect.
    place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = (
        keys.where("key is not null").select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    )
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts.toLocalIterator():  # at most 2**bits / 32768 rows
        at = (row["bucket"] - 1) * len(row["bitmap"])
        bitmap[at : at + len(row["bitmap"])] = np.frombuffer(bytes(row["bitmap"]), np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where an unsigned key is certainly not in the set."""
    place = keys & np.uint64(bitmap.size * 8 - 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
