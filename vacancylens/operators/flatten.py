"""Reshaping saved nested items: flatten objects, transpose lists of objects, conform to the store.

All three are a single ``select`` built by walking the input's schema, so they
are narrow transformations evaluated per row inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancylens.functions.convert import convert_typed, local_day
from vacancylens.schema import ITEM_FIELDS


def _quote(name: str) -> str:
    return f"`{name}`"


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift nested objects of any depth to ``parent_child`` columns and drop the parents.

    When a lifted name equals an existing top-level column, the nested value
    wins and the top-level column is dropped.  Lists are left as they are.
    """
    lifted: dict[str, Column] = {}
    top: dict[str, Column] = {}

    def walk(prefix: str, col: Column, dtype: T.DataType, nested: bool) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                name = f"{prefix}{sep}{f.name}" if prefix else f.name
                walk(name, col.getField(f.name), f.dataType, True)
        elif nested:
            lifted[prefix] = col
        else:
            top[prefix] = col

    for f in df.schema.fields:
        walk(f.name, F.col(_quote(f.name)), f.dataType, False)
    cols = [c.alias(n) for n, c in top.items() if n not in lifted]
    cols += [c.alias(n) for n, c in lifted.items()]
    return df.select(*cols)


def transpose_list(col: Column, element: T.StructType) -> dict[str, Column]:
    """Parallel per-field lists of a list of objects, in order; a null element gives null entries.

    An empty or null list gives null for every field.
    """
    def getter(name: str):
        return lambda x: x.getField(name)

    out = {}
    for f in element.fields:
        out[f.name] = F.when(F.size(col) > 0, F.transform(col, getter(f.name)))
    return out


def transpose_lists(df: DataFrame, keys: tuple[str, ...] = (), sep: str = "_") -> DataFrame:
    """Replace each top-level list of objects by ``list_field`` lists; scalar lists pass, empty ones become null."""
    cols: list[Column] = [F.col(_quote(k)) for k in keys]
    for f in df.schema.fields:
        if f.name in keys:
            continue
        c = F.col(_quote(f.name))
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            for sub, value in transpose_list(c, f.dataType.elementType).items():
                cols.append(value.alias(f"{f.name}{sep}{sub}"))
        elif isinstance(f.dataType, T.ArrayType):
            cols.append(F.when(F.size(c) > 0, c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def _resolve(schema: T.StructType, path: tuple[str, ...]) -> tuple[Column | None, T.DataType | None]:
    """The column and type at a dotted path of a nested schema, or (None, None) when absent."""
    dtype: T.DataType = schema
    col: Column | None = None
    for part in path:
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return None, None
        col = F.col(_quote(part)) if col is None else col.getField(part)
        dtype = dtype[part].dataType
    return col, dtype


def conform_items(items: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Saved nested items as the 67 store columns, each read by its declared path and converted.

    Missing paths give nulls; flags become 0/1; ids given as text become
    integers when they are integer texts and null otherwise.
    """
    schema = items.schema
    cols: list[Column] = [F.col(_quote(k)) for k in keep]
    for f in ITEM_FIELDS:
        col, dtype = _resolve(schema, f.path)
        cols.append(convert_typed(col, dtype, f.type).alias(f.name))
    pub, pub_type = _resolve(schema, ("published_at",))
    if isinstance(pub_type, T.StringType):
        cols.append(local_day(pub).alias("published_date"))
    else:
        cols.append(F.lit(None).cast("date").alias("published_date"))
    return items.select(*cols)
