"""A fixed-size bitmap of keys that thins a large table before a shuffle join.

The bitmap has ``2**BITS`` bits (1 MB) whatever the number of keys, so it is safe to send
to every task. It lets all wanted rows through and some others; the exact join that follows
removes those. With very many keys it lets everything through, and the join alone decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23


def key_bitmap(keys: DataFrame, key: str) -> np.ndarray:
    """Bitmap of the bigint column ``key``."""
    slot = F.pmod(F.col(key), F.lit(1 << BITS))
    found = keys.select(slot.alias("slot")).groupBy(F.expr("slot div 8").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("bits")).toPandas()
    out = np.zeros((1 << BITS) // 8, np.uint8)
    out[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return out


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & ((1 << BITS) - 1)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def keep_wanted(bitmap: np.ndarray, key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: rows whose bigint ``key`` may be in the bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pc.fill_null(batch.column(batch.schema.get_field_index(key)), 0).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(may_hold(bitmap, keys)))
    return run
