"""Null-preserving conversion of raw JSON values to the stored column types.

Values arrive as Variant (parsed reply text) or as typed struct fields (saved
items).  Every rule is a built-in Spark expression, so conversion stays inside
the JVM and runs per column, per row, with no Python in the path.

The conversion rules:

* bigint takes JSON integers, booleans (1, 0), other numbers truncated toward
  zero, and texts made of an optional sign and digits with optional
  surrounding white space;
* double takes numbers and decimal-number texts;
* string takes texts as they are, numbers and booleans as their text, and
  objects and lists as their JSON text;
* timestamp takes texts ``yyyy-MM-ddTHH:mm:ss`` followed by an offset
  ``+hhmm``, ``-hhmm``, ``+hh:mm`` or ``-hh:mm`` naming a real date and time.

A value that is present (not null) but does not convert is a violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancylens.schema import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
OFFSET_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:?[0-9]{2}$"
# Types for which Spark's cast of a Variant is used; the others are read from the text.
READ_AS_IS = (BIGINT, DOUBLE)


def parse_offset_time(text: Column) -> Column:
    """An instant from ``yyyy-MM-ddTHH:mm:ss`` plus a required UTC offset; null otherwise."""
    ts = F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
    return F.when(text.rlike(OFFSET_TIME_TEXT), ts).cast(T.TimestampType())


def local_day(text: Column) -> Column:
    """The calendar day written in an offset time text, kept in its own offset."""
    return F.when(parse_offset_time(text).isNotNull(), F.try_to_date(F.substring(text, 1, 10))).cast(
        T.DateType()
    )


def text_to_bigint(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def text_to_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


# ---------------------------------------------------------------------------
# Variant input (reply text parsed with try_parse_json)


def variant_at(v: Column, json_path: str) -> Column:
    """The sub-value at ``json_path``: SQL null when the path is absent, a Variant null for JSON null."""
    return F.try_variant_get(v, json_path, "variant")


def variant_kind(v: Column) -> Column:
    """The JSON kind of a value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def variant_text(v: Column, kind: Column) -> Column:
    """The value as text: a JSON string without quotes, anything else as its JSON text."""
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def convert_variant(v: Column, type_: str) -> Column:
    """Convert a Variant to a stored type; null when it does not convert."""
    text = F.try_variant_get(v, "$", "string")
    return convert_read(text, F.try_variant_get(v, "$", type_) if type_ in READ_AS_IS else text, type_)


def convert_read(text: Column, value: Column, type_: str) -> Column:
    """Convert a value of a Variant, given its text and, for the types ``READ_AS_IS``, Spark's own cast of it.

    Spark's own Variant casts already follow the bigint and string rules; a
    double is taken from numbers and decimal-number texts only (no booleans,
    no ``NaN`` or ``Infinity`` texts), and a timestamp from offset-time texts.
    """
    if type_ == BIGINT:
        return value
    if type_ == STRING:
        return text
    if type_ == DOUBLE:
        return F.when(text.rlike(DECIMAL_TEXT), value)
    if type_ == TIMESTAMP:
        return parse_offset_time(text)
    if type_ == DATE:
        return local_day(text)
    raise ValueError(f"unknown type {type_}")


def variant_leaves(v: Column, leaves: dict[tuple[str, ...], str]) -> Column:
    """The values at many paths of a Variant, each cast to its type, as nested structs read in one pass.

    A value that is absent, JSON null or does not cast is null, as is all below a value that is no object.
    Every other value has a text form.
    """
    tree: dict = {}
    for path, type_ in leaves.items():
        node = tree
        for key in path[:-1]:
            node = node.setdefault(key, {})
        node[path[-1]] = type_

    def declared(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        return "struct<" + ",".join(f"`{key}`:{declared(below)}" for key, below in node.items()) + ">"

    return F.try_variant_get(v, "$", declared(tree))


def json_integer_or_text(v: Column, kind: Column) -> Column:
    """An id as text: a JSON string as it is, a JSON integer as its digits, anything else null.

    Integers are decimals only beyond the range of a bigint; shorter decimals are numbers like ``5.0``.
    """
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "string"))
        .when(kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$"), F.to_json(v))
    )


# ---------------------------------------------------------------------------
# Typed input (saved items read from nested Parquet or JSON)


def convert_typed(c: Column, source: T.DataType | None, type_: str) -> Column:
    """Convert a typed column to a stored type under the same rules; a missing source gives null."""
    target = {
        BIGINT: T.LongType(),
        STRING: T.StringType(),
        DOUBLE: T.DoubleType(),
        TIMESTAMP: T.TimestampType(),
        DATE: T.DateType(),
    }[type_]
    if source is None or isinstance(source, T.NullType):
        return F.lit(None).cast(target)
    if isinstance(source, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c) if type_ == STRING else F.lit(None).cast(target)
    if type_ == BIGINT:
        if isinstance(source, T.StringType):
            return text_to_bigint(c)
        if isinstance(source, (T.BooleanType, T.IntegralType)):
            return c.cast(T.LongType())
        if isinstance(source, (T.FractionalType,)):
            return c.try_cast(T.LongType())
    elif type_ == DOUBLE:
        if isinstance(source, T.StringType):
            return text_to_double(c)
        if isinstance(source, T.NumericType):
            return c.cast(T.DoubleType())
    elif type_ == STRING:
        return c.cast(T.StringType())
    elif type_ == TIMESTAMP:
        if isinstance(source, T.StringType):
            return parse_offset_time(c)
        if isinstance(source, T.TimestampType):
            return c
    elif type_ == DATE:
        if isinstance(source, T.StringType):
            return local_day(c)
    return F.lit(None).cast(target)
