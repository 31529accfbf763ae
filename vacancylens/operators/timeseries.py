"""Counts per period and category, zero-filled, with shares, rolling means and stacked bands.

Raw rows are reduced to one count per (period, category) with a partial
aggregate first; every later step (filling, shares, windows) runs on that
small table, never on raw rows.  Missing (period, category) pairs are filled
by giving every period a row for each observed category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.schema import SCHEDULE_LABELS

def period_counts(df: DataFrame, period: str, category: str) -> DataFrame:
    """Rows per observed (period, category) pair, both non-null: ``(period, category, n)``."""
    return (
        df.where(F.col(period).isNotNull() & F.col(category).isNotNull())
        .groupBy(period, category)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def observed_categories(counts: DataFrame, category: str) -> list[str]:
    """The distinct categories of a count table, in code-point order."""
    return counts.agg(F.array_sort(F.collect_set(category))).first()[0]


def wide_counts(counts: DataFrame, period: str, names: dict[str, str]) -> DataFrame:
    """One row per observed period, one count column per category of ``names``, 0 where absent.

    ``names`` maps each category to its column's name.  Categories are compared as values, so they may
    hold any characters, differ only in case or equal another column's name.
    """
    return counts.groupBy(F.col(period)).agg(
        *[
            F.sum(F.when(F.col("category") == F.lit(category), F.col("n")).otherwise(0)).cast("bigint").alias(name)
            for category, name in names.items()
        ]
    )


def filled_counts(counts: DataFrame, period: str, category: str) -> DataFrame:
    """Counts for every observed period and every observed category, 0 where the pair is absent."""
    pairs = counts.select(period).distinct().withColumn(
        category, F.explode(F.lit(observed_categories(counts, category)).cast("array<string>"))
    )
    return pairs.join(counts, [period, category], "left").select(
        period, category, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def with_share(counts: DataFrame, period: str) -> DataFrame:
    """Add ``share``: the pair's count over its period's total (0 to 1)."""
    total = F.sum("n").over(Window.partitionBy(period))
    return counts.withColumn("share", F.col("n") / total)


def with_rolling_mean(df: DataFrame, period: str, category: str, value: str, rows: int = 4) -> DataFrame:
    """Add ``smoothed``: the mean of ``value`` over this and the ``rows - 1`` preceding periods.

    Null until a category has ``rows`` periods.  Periods are counted as rows,
    so gaps between observed periods do not matter.
    """
    w = Window.partitionBy(category).orderBy(period).rowsBetween(-(rows - 1), 0)
    return df.withColumn(
        "smoothed", F.when(F.count(F.col(value)).over(w) == rows, F.avg(F.col(value)).over(w))
    )


def with_stacked_bands(df: DataFrame, period: str, category: str, value: str = "smoothed") -> DataFrame:
    """Add ``lower`` and ``upper``: running totals of ``value`` across categories within a period.

    Categories stack in ascending code-point order; both bounds are null where
    ``value`` is null.
    """
    before = Window.partitionBy(period).orderBy(category).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum(F.col(value)).over(before), F.lit(0.0))
    return df.withColumn("lower", F.when(F.col(value).isNotNull(), lower)).withColumn(
        "upper", F.col("lower") + F.col(value)
    )


def schedule_label(name) -> object:
    """The English label of a schedule name; other names are kept as they are."""
    mapping = F.create_map(*[F.lit(x) for pair in SCHEDULE_LABELS for x in pair])
    return F.coalesce(F.try_element_at(mapping, name), name)


def schedule_dynamics(df: DataFrame, period: str = "published_date", category: str = "schedule_name") -> DataFrame:
    """Daily schedule shares, smoothed over four observed dates and stacked for a band chart."""
    filled = filled_counts(period_counts(df, period, category), period, category)
    out = with_stacked_bands(with_rolling_mean(with_share(filled, period), period, category, "share"), period, category)
    return out.select(
        F.col(period).alias("period"),
        F.col(category).alias("schedule_name"),
        schedule_label(F.col(category)).alias("label"),
        "n",
        "share",
        "smoothed",
        "lower",
        "upper",
    )
