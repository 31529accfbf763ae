"""Readers for the collector's tables, with declared schemas.

Tables are Parquet folders or files named after the table inside a tables
folder (``<tables_dir>/<name>.parquet``).  Readers declare their schemas, so a
scan never infers types, and Spark splits the files into parallel read tasks
by ``spark.sql.files.maxPartitionBytes``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.schema import API_PAGES_SCHEMA, SEARCH_TERMS_SCHEMA, VACANCY_FIELDS, VACANCY_SCHEMA


class SchemaMismatch(ValueError):
    """A stored table whose columns or types differ from the declared ones."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_vacancy_schema(actual) -> None:
    """Fail unless ``actual`` has exactly the declared store columns, in order, with their types."""
    declared = [(f.name, f.spark_type.simpleString()) for f in VACANCY_FIELDS]
    found = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    missing = [n for n, _ in declared if n not in dict(found)]
    mistyped = [(n, t, dict(found)[n]) for n, t in declared if n in dict(found) and dict(found)[n] != t]
    extra = [n for n, _ in found if n not in dict(declared)]
    if missing or mistyped or extra:
        raise SchemaMismatch(f"vacancy table differs: missing={missing} mistyped={mistyped} extra={extra}")
    if [n for n, _ in found] != [n for n, _ in declared]:
        raise SchemaMismatch("vacancy table columns are not in the declared order")


def load_vacancy(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """The stored vacancy table, every row unchanged, in its 67 declared columns.

    With ``check`` the file schema is compared with the declared one first and
    a mismatch raises :class:`SchemaMismatch` instead of returning rows.
    """
    if not check:
        return spark.read.schema(VACANCY_SCHEMA).parquet(path)
    table = spark.read.parquet(path)
    check_vacancy_schema(table.schema)
    return table


def read_vacancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store of a tables folder; a table with other columns or types raises :class:`SchemaMismatch`."""
    return load_vacancy(spark, table_path(tables_dir, "vacancy"))


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(API_PAGES_SCHEMA).parquet(table_path(tables_dir, "api_pages"))


def read_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SEARCH_TERMS_SCHEMA).parquet(table_path(tables_dir, "search_terms"))


def read_vacancy_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved search items with their nested schema, as stored."""
    return spark.read.parquet(table_path(tables_dir, "vacancy_items"))


def describe_load(loaded: DataFrame) -> DataFrame:
    """One row per loaded column: ordinal, name, Spark type name and the number of loaded rows."""
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(loaded.schema.fields)
    ]
    counted = loaded.agg(F.count(F.lit(1)).alias("loaded_rows"))
    return counted.select(F.inline(F.array(*entries)), "loaded_rows").select(
        F.col("ordinal").cast("int"), "column_name", "data_type", F.col("loaded_rows").cast("bigint")
    )
