"""Column profile of the vacancy store, exact and approximate, and store maintenance jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators import approx, profile
from vacancylens.operators.flatten import flatten_structs, transpose_lists
from vacancylens.session import materialize, new_work_dir
from vacancylens.sources.tables import describe_load, load_vacancy, read_vacancy, read_vacancy_items, table_path

# Columns whose modal decile interval is reported.
BINNED_COLUMNS = ("salary_from", "salary_to", "address_lat", "address_lng")
# Share of all rows from which an employer counts as a large one.
LARGE_EMPLOYER_SHARE = 0.01


def modal_bins(vacancy: DataFrame, columns=BINNED_COLUMNS) -> DataFrame:
    """Per binned column with values: its fullest decile interval and that interval's share."""
    return profile.modal_bins(vacancy, list(columns))


def compact(store: DataFrame, target: str) -> DataFrame:
    """Write the store with one row per id (any one of its rows, unchanged) to ``target``.

    Returns, per id of the written table, how many stored rows it had.
    """
    copies = store.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    written = materialize(store.dropDuplicates(["id"]).select(*store.columns), target)
    return written.select("id").join(copies, "id")


def _vacancy_job(fn, doc: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_vacancy(spark, tables_dir))

    job.__doc__ = doc
    return job


profile_nulls_job = _vacancy_job(profile.null_profile, "Per column of the store: type, rows and missing values.")
profile_distinct_job = _vacancy_job(profile.distinct_profile, "Per column of the store: distinct non-null values.")
profile_mode_job = _vacancy_job(profile.mode_profile, "Per text, integer and date column: the most frequent value.")
column_profile_job = _vacancy_job(profile.column_profile, "The store's column report, from one read.")
profile_modal_bin_job = _vacancy_job(modal_bins, "Fullest decile interval of the salary and coordinate columns.")
approx_profile_distinct_job = _vacancy_job(approx.approx_distinct, "Estimated distinct values per column.")


def approx_salary_deciles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the offered lower salary bound."""
    return approx.approx_deciles(read_vacancy(spark, tables_dir), "salary_from")


def approx_top_employers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers holding about 1% of stored rows or more, with estimated row counts."""
    return approx.heavy_hitters(read_vacancy(spark, tables_dir), "employer_id", LARGE_EMPLOYER_SHARE)


def vacancy_table_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the store with its declared schema (failing on a mismatch) and describe the loaded frame."""
    return describe_load(load_vacancy(spark, table_path(tables_dir, "vacancy")))


def compact_vacancy_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a compacted copy of the store to a new location; the stored table is left unchanged."""
    target = os.path.join(new_work_dir(spark, "compact"), "vacancy")
    return compact(read_vacancy(spark, tables_dir), target)


def flatten_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved items with every nested object lifted to ``parent_child`` columns."""
    return flatten_structs(read_vacancy_items(spark, tables_dir))


# Lists of objects of a saved item that are transposed, and its list of texts.
ITEM_LISTS = ("working_days", "working_time_intervals", "professional_roles")
ITEM_TEXT_LISTS = ("relations",)


def transpose_item_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved line, each list of objects as parallel id and name lists, keeping order and length."""
    items = read_vacancy_items(spark, tables_dir).select("line_id", *ITEM_LISTS, *ITEM_TEXT_LISTS)
    out = transpose_lists(items, keys=("line_id",))
    cols = ["line_id"] + [f"{x}_{f}" for x in ITEM_LISTS for f in ("id", "name")] + list(ITEM_TEXT_LISTS)
    return out.select(*cols)
