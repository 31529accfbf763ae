"""Exact quantiles without gathering a column's distinct values into one task.

Spark's exact ``percentile`` merges one map of every distinct value into a
single task.  Here the values are instead cut into ranges by approximate
splitters (a bounded sketch), the rows per range are counted with a grouped
aggregate, and only the few ranges that contain a wanted rank are ranked
exactly, each in its own task.  The driver receives at most one count per
range and two values per wanted quantile.

Quantile ``p`` of ``n`` sorted values is the value at position ``(n - 1) * p``,
linearly interpolated between neighbours.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of value ranges the column is cut into.
RANGES = 32


def _range_index(x: Column, splitters: list[float]) -> Column:
    """The number of splitters at or below ``x``, as a balanced tree of comparisons."""

    def build(lo: int, hi: int) -> Column:
        # Splitters[lo:hi] are undecided; lo of them are known to be at or below x.
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x < F.lit(splitters[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(splitters))


def column_values(df: DataFrame, columns: list[str], tag: Callable[[int, Column], Column]) -> DataFrame:
    """``(c, x, tag)``: the non-null, non-NaN values of several columns from one read, ``c`` being the column's index."""
    values = []
    for i, column in enumerate(columns):
        x = F.col(column).cast("double")
        values.append(F.struct(F.lit(i).alias("c"), x.alias("x"), tag(i, x).alias("tag")))
    return df.select(F.inline(F.array(*values))).where(F.col("x").isNotNull() & ~F.isnan("x"))


def quantiles_of_columns(
    df: DataFrame, columns: list[str], probs: list[float], ranges: int = RANGES
) -> dict[str, list[float]]:
    """Exact linearly interpolated quantiles of each column that has values; three reads, however many columns."""
    cut_points = [i / ranges for i in range(1, ranges)]
    values = column_values(df, columns, lambda i, x: F.lit(0))
    summary = values.groupBy("c").agg(F.percentile_approx("x", cut_points, 2_000).alias("s")).collect()
    splitters = {r["c"]: sorted(set(r["s"])) for r in summary}
    ranged = column_values(df, columns, lambda i, x: _range_index(x, splitters.get(i, [])))
    counts: dict[int, dict[int, int]] = {c: {} for c in splitters}
    for r in ranged.groupBy("c", "tag").count().collect():
        counts[r["c"]][r["tag"]] = r["count"]

    # Positions in whole numbers: a product with 0.7 can fall just short of a whole position.
    places: dict[int, list[tuple[int, int, float]]] = {}
    wanted: dict[tuple[int, int], tuple[int, int]] = {}  # (column, rank): its range, and the rank within it
    for c, sizes in counts.items():
        n, places[c] = sum(sizes.values()), []
        for p in probs:
            share = Fraction(p).limit_denominator(10_000)
            whole, rest = divmod((n - 1) * share.numerator, share.denominator)
            places[c].append((whole, min(whole + 1, n - 1), rest / share.denominator))
        for rank in {rank for lo, hi, _ in places[c] for rank in (lo, hi)}:
            offset = 0
            for r in sorted(sizes):
                if rank < offset + sizes[r]:
                    wanted[c, rank] = r, rank - offset
                    break
                offset += sizes[r]

    chosen = F.lit(False)
    for c, r in sorted({(c, r) for (c, _), (r, _) in wanted.items()}):
        chosen = chosen | ((F.col("c") == c) & (F.col("tag") == r))
    distinct = ranged.where(chosen).groupBy("c", "tag", "x").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("c", "tag").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct.withColumn("upto", F.sum("n").over(running))
    # Each row covers the local ranks [upto - n, upto) of its range.
    hit = F.lit(False)
    for (c, _), (r, local) in wanted.items():
        hit = hit | ((F.col("c") == c) & (F.col("tag") == r) & (F.col("upto") - F.col("n") <= local) & (F.col("upto") > local))
    hits = ranked.where(hit).collect()
    value_at = {
        key: next(h["x"] for h in hits if (h["c"], h["tag"]) == (key[0], r) and h["upto"] - h["n"] <= local < h["upto"])
        for key, (r, local) in wanted.items()
    }
    return {
        columns[c]: [value_at[c, lo] + (value_at[c, hi] - value_at[c, lo]) * part for lo, hi, part in listed]
        for c, listed in places.items()
    }


def exact_quantiles(df: DataFrame, column: str, probs: list[float], ranges: int = RANGES) -> list[float] | None:
    """Exact linearly interpolated quantiles of the non-null, non-NaN values of ``column``; None without values."""
    return quantiles_of_columns(df, [column], probs, ranges).get(column)
