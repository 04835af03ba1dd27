"""Gap-free row numbers without funnelling all rows through one task.

A window with no partition sends every row to a single task. Instead Spark sorts the rows by
ranges, as many as the shuffle has partitions, and writes them once with their place in their range.
The rows of earlier ranges are then added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.session import materialize

# ``monotonically_increasing_id`` keeps the row's place in its task in this many low bits.
_PLACE_BITS = 33


def with_row_number(df: DataFrame, order_by: Sequence[Column | str], out_col: str = "seq", partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col`` = 1..n in ``order_by`` order (within ``partition_by`` groups, where null is a group too).

    ``order_by`` should be a total order for repeatable numbers. One count per range reaches
    Spark's driver. A group is numbered by as many tasks as its rows fill ranges.
    """
    order = [*partition_by, *order_by]
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _PLACE_BITS).cast("int")
    sizes = dict(map(tuple, placed.groupBy(part).count().collect()))
    before = list(accumulate((sizes.get(k, 0) for k in range(max(sizes, default=0))), initial=0))
    place = F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1)
    numbered = placed.withColumn(out_col, F.get(F.array(*map(F.lit, before)), part).cast("bigint") + place + 1).drop("_at")
    if not partition_by:
        return numbered
    # Written, so that Spark knows its size and sends the starts of a few large groups to the rows, not the rows to them.
    starts = materialize(numbered.groupBy(*[F.col(p).alias(f"_{p}") for p in partition_by]).agg((F.min(out_col) - 1).alias("_before")))
    same = reduce(Column.__and__, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in partition_by])
    return numbered.join(starts, same).withColumn(out_col, F.col(out_col) - F.col("_before")).select(*numbered.columns)


def renumber(df: DataFrame, order_col: str, out_col: str = "seq", tie_breakers: Sequence[Column | str] = ()) -> DataFrame:
    """Number rows 1..n by ``order_col`` (nulls last), then ``tie_breakers``."""
    return with_row_number(df, [F.col(order_col).asc_nulls_last(), *tie_breakers], out_col)
