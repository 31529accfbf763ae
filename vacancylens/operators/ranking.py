"""Value counts, top-k and most frequent values.

Counting is a grouped aggregate with a map-side partial step, so a value that
holds a large share of rows is combined inside each task before the shuffle.
Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a final merge of at most ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, name: str | None = None, count_name: str = "amount") -> DataFrame:
    """Rows per non-null value of ``column``: ``(name, count_name)``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .withColumnRenamed(column, name or column)
    )


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in the given order (all rows when there are fewer)."""
    return df.orderBy(*order).limit(k)


def most_frequent(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Per key, the most frequent non-null ``value``, ties to the smallest in code-point order.

    Counts per (key, value) first, then keeps the smallest ``(-count, value)``
    per key; both steps aggregate map-side.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("__n")).alias("neg"), F.col(value).alias("v"))).alias("__b"))
    return best.select(*keys, F.col("__b.v").alias(alias))


def scalar(df: DataFrame, expr: Column):
    """One aggregate value of a whole table, computed as its own job."""
    return df.agg(expr.alias("v")).first()["v"]
