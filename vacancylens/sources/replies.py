"""Recorded search replies: judge each page, unwrap its items, convert them.

A reply body is parsed once into a Variant; its ``items`` list is exploded with
each item's 0-based position, and each declared column is read from the item
by its JSON path and converted under the rules of
:mod:`vacancylens.functions.convert`.  Everything is a per-row expression, so
the work splits by scan partition with no shuffle.

Terms used throughout:

* a page is *usable* when its status is below 400 and its body is a JSON
  object whose ``items`` key holds a list (an empty list is usable: it ends a
  term);
* a *valid item* is an item of a usable page that has an id and whose every
  declared value converts to its column type.  Valid items carry the 67 store
  columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.convert import (
    READ_AS_IS,
    convert_read,
    convert_variant,
    json_integer_or_text,
    local_day,
    parse_offset_time,
    variant_at,
    variant_kind,
    variant_leaves,
    variant_text,
)
from vacancylens.schema import PUBLISHED_DATE, STRING, VACANCY_COLUMNS, field

REASON_STATUS = "status"
REASON_MALFORMED = "malformed"
REASON_NO_ITEMS = "no_items"
REASON_NO_ID = "no_id"
REASON_BAD_VALUE = "bad_value"

PAGE_KEYS = ("request_id", "term", "page")
VIOLATIONS = "array<struct<column:string,raw:string>>"

Converter = Callable[[Column], Column]


def judge_pages(pages: DataFrame) -> DataFrame:
    """Add ``is_json``, ``items`` (the list in the body, or null) and ``reason`` (null when usable)."""
    # A body is read as the first of two elements of a list, the other being its own hash: text after the
    # body would add elements, end the list early or break it.  A repeated key is valid JSON; its last value counts.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    seal = F.xxhash64("body").cast("string")
    sealed = F.concat(F.lit("["), "body", F.lit(',"'), seal, F.lit('"]'))
    bodies = F.try_variant_get(F.try_parse_json(sealed), "$", "array<variant>")
    parsed = F.transform(
        F.array(bodies),
        lambda listed: F.struct(
            F.coalesce(
                (F.size(listed) == 2) & (F.try_variant_get(F.get(listed, F.lit(1)), "$", "string") == seal), F.lit(False)
            ).alias("is_json"),
            F.try_variant_get(F.get(listed, F.lit(0)), "$.items", "array<variant>").alias("items"),
        ),
    )
    # Filters on generated columns stay above the generator, so each body is parsed once.
    judged = pages.select("*", F.inline_outer(parsed))
    is_object = F.col("body").rlike(r"^\s*\{")
    reason = (
        F.when(F.col("status") >= 400, F.lit(REASON_STATUS))
        .when(~F.col("is_json") | ~is_object, F.lit(REASON_MALFORMED))
        .when(F.col("items").isNull(), F.lit(REASON_NO_ITEMS))
    )
    return judged.withColumn("reason", reason)


def where_once(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds, working out the columns it needs only once.

    A plain filter would be pushed below the projection that computes these columns, and repeat it.
    """
    return df.select("*", F.explode_outer(F.array(condition)).alias("__keep")).where("__keep").drop("__keep")


def page_rejects(pages: DataFrame) -> DataFrame:
    """Requests whose reply carries no usable list of vacancies, with the first reason that applies."""
    return (
        judge_pages(pages)
        .where(F.col("reason").isNotNull())
        .select("request_id", "term", "page", "status", "reason")
    )


def usable_pages(pages: DataFrame) -> DataFrame:
    return judge_pages(pages).where(F.col("reason").isNull()).drop("reason")


def explode_items(pages: DataFrame, keep: tuple[str, ...] = PAGE_KEYS) -> DataFrame:
    """One row per item of a usable page: the page keys, ``position`` and the ``item`` Variant."""
    return usable_pages(pages).select(*keep, F.posexplode("items").alias("position", "item"))


def unwrap_items(pages: DataFrame) -> DataFrame:
    """Each usable reply split into its records: page keys, position, the item id as text, the item as JSON."""
    items = explode_items(pages)
    id_v = variant_at(F.col("item"), "$.id")
    return items.select(
        "request_id",
        "term",
        "page",
        "position",
        json_integer_or_text(id_v, variant_kind(id_v)).alias("item_id"),
        F.to_json("item").alias("item"),
    )


def standard(type_: str, otherwise: Callable[[Column], Column] | None = None) -> Converter:
    """The standard rule of a column type; ``otherwise`` converts the texts that this rule does not."""

    def convert(value: Column) -> Column:
        found = convert_variant(value, type_)
        return found if otherwise is None else F.coalesce(found, otherwise(F.try_variant_get(value, "$", "string")))

    return convert


def vectorized(function: Callable[[pd.Series], pd.Series], type_: str) -> Converter:
    """A converter from a pandas function over the JSON texts of many values at a time.

    A text keeps its quotes, so ``"5"`` differs from ``5``.  What does not convert is returned as null.
    """

    @F.pandas_udf(type_)
    def convert(values: pd.Series) -> pd.Series:
        present = values[values.notna()]
        found = function(present) if len(present) else present
        return found.reindex(values.index)

    return lambda value: convert(F.to_json(value))


def convert_items(
    items: DataFrame,
    keep: tuple[str, ...],
    converters: dict[str, Converter] | None = None,
    columns: tuple[str, ...] = VACANCY_COLUMNS,
) -> DataFrame:
    """Convert exploded items into ``columns`` of the store, plus ``has_id`` and ``violations``.

    ``converters`` replaces the standard rule of single columns: each gets the JSON value (a Variant) and
    returns the converted value, of any type, or null if it does not convert.  Nulls never reach it.

    ``violations`` lists (column, raw) for every present value that does not
    convert; ``has_id`` is false when the id key is missing or JSON null.
    """
    item = F.col("item")
    converters = converters or {}
    fields = [field(name) for name in columns]
    # Two passes over an item instead of several look-ups for every column.
    texts = variant_leaves(item, {("id",): "string"} | {f.path: "string" for f in fields})
    typed = variant_leaves(item, {("id",): "bigint"} | {f.path: f.type for f in fields if f.type in READ_AS_IS})
    items = items.select("*", texts.alias("__texts"), typed.alias("__typed"))
    values = []
    flags = []
    for f in fields:
        name, text = f.name, reduce(Column.getField, f.path, F.col("__texts"))
        present = text.isNotNull()
        if name in converters:
            # A pandas function sees every row, so a null is taken out of the value as well.
            value = F.when(present, converters[name](F.when(present, variant_at(item, f.json_path))))
        else:
            read = reduce(Column.getField, f.path, F.col("__typed")) if f.type in READ_AS_IS else text
            value = convert_read(text, read, f.type)
        values.append(value.alias(name))
        if f.type == STRING and name not in converters:
            continue  # every value has a text
        if name == PUBLISHED_DATE.name and "published_at" in columns and name not in converters:
            continue  # read from the same value by the same rule
        # The JSON kind is only needed to render the raw text of a violation.
        raw = variant_at(item, f.json_path)
        violation = F.when(
            present & value.isNull(),
            F.struct(F.lit(name).alias("column"), variant_text(raw, variant_kind(raw)).alias("raw")),
        )
        flags.append(violation)
    return items.select(
        *keep,
        *values,
        F.col("__texts.id").isNotNull().alias("has_id"),
        F.filter(F.array(*flags).cast(VIOLATIONS), lambda x: x.isNotNull()).alias("violations"),
    )


def converted_page_items(pages: DataFrame, keep: tuple[str, ...] = PAGE_KEYS) -> DataFrame:
    """All items of usable pages, converted, with ``has_id`` and ``violations``."""
    return convert_items(explode_items(pages, keep), keep + ("position",))


def parse_page_items(pages: DataFrame, keep: tuple[str, ...] = PAGE_KEYS) -> DataFrame:
    """Valid items: page keys, position and the 67 store columns."""
    conv = converted_page_items(pages, keep)
    return where_once(conv, F.col("has_id") & (F.size("violations") == 0)).select(
        *keep, "position", *VACANCY_COLUMNS
    )


def type_violations(pages: DataFrame) -> DataFrame:
    """Every present raw value of a usable page's item that does not convert to its column type."""
    conv = converted_page_items(pages, ("request_id",))
    listed = conv.select("request_id", "position", F.explode_outer("violations").alias("v"))
    return listed.where(F.col("v").isNotNull()).select(
        "request_id", "position", F.col("v.column").alias("column"), F.col("v.raw").alias("raw")
    )


def item_rejects(pages: DataFrame) -> DataFrame:
    """Items of usable pages that cannot be stored: no id, or a value that does not convert."""
    items = explode_items(pages, ("request_id",))
    id_v = variant_at(F.col("item"), "$.id")
    items = items.withColumn("item_id", json_integer_or_text(id_v, variant_kind(id_v)))
    conv = convert_items(items, ("request_id", "position", "item_id"))
    reason = F.when(~F.col("has_id"), F.lit(REASON_NO_ID)).when(
        F.size("violations") > 0, F.lit(REASON_BAD_VALUE)
    )
    judged = conv.select("request_id", "position", reason.alias("reason"), "item_id")
    return where_once(judged, F.col("reason").isNotNull())


def publication_times(pages: DataFrame) -> DataFrame:
    """Each item's publication time text read as a UTC instant and as its local day."""
    items = explode_items(pages, ("request_id",))
    raw_v = variant_at(F.col("item"), "$.published_at")
    kind = variant_kind(raw_v)
    raw = F.when(kind == "STRING", F.try_variant_get(raw_v, "$", "string"))
    with_raw = items.select("request_id", "position", raw.alias("raw"))
    return with_raw.select(
        "request_id",
        "position",
        "raw",
        parse_offset_time(F.col("raw")).alias("published_at"),
        local_day(F.col("raw")).alias("published_date"),
    )
