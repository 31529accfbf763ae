"""Column profile of a table: missing values, distinct values, most frequent values, modal bins.

The exact profile reads the table once: every column is unpivoted to
``(ordinal, column, value as text)`` and counted per value with a map-side
partial aggregate; distinct counts, missing counts and modes all come from
that one frequency table.  Values are compared as text: strings as stored,
integers in decimal, dates as ``yyyy-MM-dd``; a NaN double counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancylens.operators.quantiles import column_values, quantiles_of_columns

# Column types that get a most-frequent value (text, integers, dates).
MODE_TYPES = ("string", "bigint", "date")


def _columns(df: DataFrame) -> list[tuple[int, str, T.DataType]]:
    return [(i + 1, f.name, f.dataType) for i, f in enumerate(df.schema.fields)]


def _missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c.cast("string"))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")  # local times repeat when clocks change
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, row count, missing values (null, or NaN for doubles) and their share."""
    cols = _columns(df)
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_missing(F.col(f"`{n}`"), t)).alias(f"__m{i}") for i, n, t in cols],
    )
    rows = F.col("__rows")
    entries = [
        F.struct(
            F.lit(i).alias("ordinal"),
            F.lit(n).alias("column"),
            F.lit(t.simpleString()).alias("type"),
            rows.alias("rows"),
            F.col(f"__m{i}").alias("nulls"),
        )
        for i, n, t in cols
    ]
    out = counts.select(F.inline(F.array(*entries)))
    return out.select(
        "column",
        "type",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.try_divide(F.col("nulls").cast("double"), F.col("rows")).alias("null_share"),
    )


def value_frequencies(df: DataFrame) -> DataFrame:
    """Rows per (column, value as text), the missing value included as a null value."""
    entries = [
        F.struct(F.lit(i).alias("ordinal"), F.lit(n).alias("column"), _as_text(F.col(f"`{n}`"), t).alias("value"))
        for i, n, t in _columns(df)
    ]
    return df.select(F.inline(F.array(*entries))).groupBy("ordinal", "column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def _summary(freq: DataFrame) -> DataFrame:
    present = F.col("value").isNotNull()
    return freq.groupBy("ordinal", "column").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct"),
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("nonnull"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))).alias("best"),
    )


def _types(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame(
        [(i, n, t.simpleString()) for i, n, t in _columns(df)], "ordinal int, column string, type string"
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Per column: the number of distinct non-null values, compared exactly."""
    return _summary(value_frequencies(df)).orderBy("ordinal").select("column", F.col("distinct").cast("bigint"))


def mode_profile(df: DataFrame) -> DataFrame:
    """Per text, integer and date column: the most frequent value, its rows and share of non-null rows."""
    keep = [n for _, n, t in _columns(df) if t.simpleString() in MODE_TYPES]
    summary = _summary(value_frequencies(df.select(*[F.col(f"`{n}`") for n in keep])))
    return summary.orderBy("ordinal").select(
        "column",
        F.col("best.v").alias("mode"),
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("mode_count"),
        F.when(F.col("best").isNotNull(), F.try_divide((-F.col("best.neg")).cast("double"), F.col("nonnull"))).alias(
            "mode_share"
        ),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """The column report from a single read: type, rows, missing, distinct, mode and mode share.

    ``mode`` is null for double and timestamp columns and for all-null columns.
    """
    summary = _summary(value_frequencies(df))
    types = _types(df)
    # One row per column of the table: the schema bounds this side.
    joined = summary.join(F.broadcast(types), ["ordinal", "column"])
    with_mode = F.col("type").isin(*MODE_TYPES) & F.col("best").isNotNull()
    return joined.orderBy("ordinal").select(
        "column",
        "type",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.try_divide(F.col("nulls").cast("double"), F.col("rows")).alias("null_share"),
        F.col("distinct").cast("bigint"),
        F.when(with_mode, F.col("best.v")).alias("mode"),
        F.when(with_mode, F.try_divide((-F.col("best.neg")).cast("double"), F.col("nonnull"))).alias("mode_share"),
    )


def modal_bins(df: DataFrame, columns: list[str]) -> DataFrame:
    """The decile interval of each column that holds the most values: ``(column, low, high, count, share)``.

    Decile edges are exact (:mod:`vacancylens.operators.quantiles`): edge k stands at position
    (n - 1) * k / 10, linearly interpolated.  Equal edges merge; intervals are right-closed
    ``(e_j, e_j+1]`` and the first also holds ``e_0``.  Ties go to the lowest interval.  Columns without
    values are left out.
    """
    found = quantiles_of_columns(df, columns, [k / 10 for k in range(11)])
    columns = [c for c in columns if c in found]
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, low double, high double, count bigint, share double")
    edges = [sorted(set(found[c])) for c in columns]

    def interval(i: int, x: Column) -> Column:
        below = F.lit(0)
        for edge in edges[i]:
            below = below + (x > F.lit(edge)).cast("int")
        return F.greatest(below - 1, F.lit(0))

    counts = column_values(df, columns, interval).groupBy("c", "tag").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("c").agg(
        F.sum("n").alias("total"), F.min(F.struct((-F.col("n")).alias("neg"), F.col("tag").alias("j"))).alias("best")
    )

    def listed(values: list) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("c") + 1)

    low, high = (listed_edges([e[k:] or e for e in edges]) for k in (0, 1))
    return best.select(
        listed(columns).alias("column"),
        low.alias("low"),
        high.alias("high"),
        (-F.col("best.neg")).cast("bigint").alias("count"),
        ((-F.col("best.neg")) / F.col("total")).alias("share"),
    )


def listed_edges(edges: list[list[float]]) -> Column:
    """The edge of column ``c`` that begins or ends its interval ``best.j``."""
    table = F.array(*[F.array(*[F.lit(v) for v in e]) for e in edges])
    return F.element_at(F.element_at(table, F.col("c") + 1), F.col("best.j") + 1)
