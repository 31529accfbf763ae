"""Running totals over a globally ordered key without funnelling rows into one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs in a single task.
Instead, keys are cut into fixed-width blocks: totals per block are a grouped
aggregate, the running total over the (few) block totals is a small window,
and the running total inside each block is a window partitioned by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys per block; the number of blocks is (key range) / BLOCK_WIDTH.
BLOCK_WIDTH = 1 << 16


def running_total(df: DataFrame, key: str, value: str, out: str, block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows whose integer ``key`` is at or below this row's.

    ``key`` must be unique per row.
    """
    blocked = df.withColumn("__block", F.floor(F.col(key) / F.lit(block_width)))
    totals = blocked.groupBy("__block").agg(F.sum(value).alias("__block_sum"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__block", F.coalesce(F.sum("__block_sum").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__block").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked.join(offsets, "__block")
        .withColumn(out, F.col("__offset") + F.sum(value).over(inside))
        .drop("__block", "__offset")
    )
