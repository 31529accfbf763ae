"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Each estimate keeps a fixed-size summary per task and merges summaries, so
memory does not grow with the data:

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
* heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column, the estimated number of distinct non-null values (NaN not counted).

    Columns are unpivoted to ``(column, value as text)`` and one HyperLogLog++
    sketch is kept per column, merged across tasks; equal values have equal
    text, so the estimate is that of the column's own values.
    """
    entries = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        elif isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        entries.append(F.struct(F.lit(i).alias("ordinal"), F.lit(f.name).alias("column"), c.cast("string").alias("value")))
    long = df.select(F.inline(F.array(*entries)))
    est = long.groupBy("ordinal", "column").agg(F.approx_count_distinct("value", rsd).alias("d"))
    return est.orderBy("ordinal").select("column", F.col("d").cast("double").alias("distinct_estimate"))


def approx_deciles(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """Deciles 0 to 10 of a column: values of the column within ``1 / accuracy`` of n in rank.

    Deciles 0 and 10 are the exact minimum and maximum.  No rows without values.
    """
    probs = [k / 10 for k in range(1, 10)]
    summary = df.where(F.col(column).isNotNull()).agg(
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
        F.percentile_approx(column, probs, accuracy).alias("mid"),
    )
    values = F.concat(F.array(F.col("lo")), F.col("mid"), F.array(F.col("hi")))
    return summary.where(F.col("lo").isNotNull()).select(
        F.posexplode(values).alias("decile", "value")
    ).select(F.col("decile").cast("int"), F.col("value").cast(df.schema[column].dataType))


def heavy_hitters(df: DataFrame, column: str, min_share: float, capacity: int = 10_000) -> DataFrame:
    """Values of a column holding about ``min_share`` of all rows or more, with estimated counts.

    A sketch of ``capacity`` counters misses a count by a few times ``rows / capacity`` at most, so
    reporting estimates from three quarters of the share keeps every value with the share and none
    with under half of it.  Nulls count as rows but not as a value.
    """
    if capacity + 1 <= 2 / min_share:
        raise ValueError("capacity must exceed 2 / min_share for the reported set to leave out values under half the share")
    most = int(2 / min_share)
    values = df.select(F.col(column).alias("item"))
    top = values.where("item is not null").agg(F.expr(f"approx_top_k(item, {most}, {capacity})").alias("top"))
    found = top.select(F.inline("top")).where(F.col("count") >= F.lit(0.75 * min_share * df.count()))
    return found.select(F.col("item").alias(column), F.col("count").cast("bigint").alias("rows_estimate"))
