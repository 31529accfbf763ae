"""Id-level set logic between an incoming batch and the store, and store key health.

Set operations are semi and anti joins on ``id``; the planner picks the
strategy and adaptive execution re-plans it, and the stored side is never
forced into a broadcast since it grows with the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.schema import DOUBLE, VACANCY_COLUMNS, VACANCY_FIELDS


def distinct_ids(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull()).select("id").distinct()


def ids_in_store(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct batch ids the store already holds."""
    return distinct_ids(batch).join(store.select("id"), "id", "left_semi")


def ids_not_in_store(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct batch ids the store does not hold."""
    return distinct_ids(batch).join(store.select("id"), "id", "left_anti")


def ids_after_write(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct ids held after the batch is appended to the store."""
    return distinct_ids(store.select("id").unionByName(batch.select("id")))


def new_rows_only(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Batch rows whose id the store does not hold; repeats within the batch are kept."""
    return batch.join(store.select("id"), "id", "left_anti")


def keep_ids(batch: DataFrame, ids: DataFrame) -> DataFrame:
    """Batch rows whose id is in ``ids``; repeats within the batch are kept."""
    return batch.join(ids.select("id"), "id", "left_semi")


def id_counts(store: DataFrame) -> DataFrame:
    """How many rows, distinct ids and repeated ids the store holds (one row)."""
    per_id = store.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    out = per_id.agg(
        F.sum("n").alias("rows"),
        F.count("id").alias("distinct_ids"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("n") >= 2), 1)).alias("repeated_ids"),
    )
    return out.select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_ids").cast("bigint"),
        F.col("repeated_ids").cast("bigint"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_ids")).cast("bigint").alias("extra_rows"),
    )


def repeated_ids(store: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, and distinct versions comparing all columns (null equals null).

    Only rows of repeated ids are grouped by all their columns; exact copies
    collapse map-side, so an id with very many copies stays cheap.
    """
    per_id = store.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    rows = keep_ids(store, per_id)
    versions = rows.groupBy(*VACANCY_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    variants = versions.groupBy("id").agg(F.count(F.lit(1)).alias("variants"))
    return per_id.join(variants, "id").select(
        "id", F.col("copies").cast("bigint"), F.col("variants").cast("bigint")
    )


def complete_row(columns=VACANCY_FIELDS):
    """True when no column is null and no double column is NaN."""
    cond = F.lit(True)
    for f in columns:
        c = F.col(f.name)
        cond = cond & c.isNotNull()
        if f.type == DOUBLE:
            cond = cond & ~F.isnan(c)
    return cond


def complete_rows(store: DataFrame) -> DataFrame:
    """Per id with at least one complete stored row: how many complete rows it has."""
    return (
        store.where(complete_row())
        .groupBy("id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("complete_rows"))
    )
