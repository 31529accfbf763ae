"""Equal-width histograms over each group's own value range.

Equal values are counted first, with a map-side partial aggregate, so even a
group holding most rows is combined before the shuffle.  The bounds of each
group are then a window over its distinct values, and the rows are read once.
Empty buckets are listed from a sequence of the bucket numbers.

Semantics: values are the non-null, finite values; ``w = (hi - lo) / n``;
value ``x`` goes to bucket ``min(floor((x - lo) / w), n - 1)``; ``bin`` is the
bucket's left edge ``lo + k * w``; ``log_freq`` is ``log10(freq)``, null for an
empty bucket.  A group whose values are all equal has one bucket 0 at ``lo``;
a group with no values has no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def equal_width_histogram(
    df: DataFrame,
    value: str,
    buckets: int | Column,
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Histogram of ``value`` per group: ``(*group_cols, bucket, bin, freq, log_freq)``.

    ``buckets`` may be a column that depends on the group, for groups with different numbers of buckets.
    """
    if isinstance(buckets, int):
        if buckets < 1:
            raise ValueError("buckets must be positive")
        buckets = F.lit(buckets)
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(0))
    vals = df.select(group.alias("group"), buckets.alias("buckets"), F.col(value).cast("double").alias("x"))
    vals = vals.where(F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") < float("inf")))

    whole = Window.partitionBy("group", "buckets")
    per_value = vals.groupBy("group", "buckets", "x").agg(F.count(F.lit(1)).alias("n"))
    bounded = per_value.withColumns({"lo": F.min("x").over(whole), "hi": F.max("x").over(whole)})
    width = (F.col("hi") - F.col("lo")) / F.col("buckets").cast("double")
    single = F.col("hi") == F.col("lo")
    bucket = F.when(single, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width), F.col("buckets") - 1)
    )
    keys = ["group", "buckets", "lo", "hi"]
    counts = bounded.groupBy(*keys, bucket.cast("int").alias("bucket")).agg(F.sum("n").alias("freq"))
    # One map entry per filled bucket: the number of buckets bounds these maps.
    filled = counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("bucket", "freq"))).alias("filled"))
    last = F.when(single, F.lit(0)).otherwise(F.col("buckets") - 1)
    out = filled.select("*", F.explode(F.sequence(F.lit(0), last)).alias("bucket")).select(
        *[F.col("group")[c].alias(c) for c in group_cols],
        "bucket",
        (F.col("lo") + F.col("bucket") * width).alias("bin"),
        F.coalesce(F.try_element_at("filled", F.col("bucket")), F.lit(0)).cast("bigint").alias("freq"),
    )
    return out.withColumn("log_freq", F.when(F.col("freq") > 0, F.log10(F.col("freq").cast("double"))))
