"""Spatial grid over a map box: cell assignment, per-cell aggregates, dense cell table.

Rows are kept strictly inside the box, each gets the index of the grid cell
that contains it (a value on an inner edge belongs to the cell that starts
there), and the per-cell aggregate is computed map-side before one small
shuffle.  The result is joined onto the full cell spine so empty cells appear.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """An open latitude/longitude box: points on its border are outside."""

    lat_lo: float
    lat_hi: float
    lng_lo: float
    lng_hi: float

    def contains(self, lat: Column, lng: Column) -> Column:
        return (lat > self.lat_lo) & (lat < self.lat_hi) & (lng > self.lng_lo) & (lng < self.lng_hi)


# The salary and vacancy map of the city.
HEATMAP_BOX = Box(lat_lo=59.7498, lat_hi=60.1357, lng_lo=30.0002, lng_hi=30.7645)
# Longitude edge count of the map grid; the latitude count follows the box's aspect.
HEATMAP_STEP = 30


def grid_edges(lo: float, hi: float, n: int) -> list[float]:
    """``n`` evenly spaced edges from ``lo`` to ``hi``, both included; the last is exactly ``hi``."""
    if n < 2:
        raise ValueError("a grid needs at least two edges")
    step = (hi - lo) / (n - 1)
    edges = [i * step + lo for i in range(n)]
    edges[-1] = hi
    return edges


def heatmap_edges(box: Box = HEATMAP_BOX, step: int = HEATMAP_STEP) -> tuple[list[float], list[float]]:
    """Latitude and longitude edges: ``step`` longitude edges, latitude edges in proportion to the box."""
    lat_n = int(step * ((box.lat_hi - box.lat_lo) / (box.lng_hi - box.lng_lo)))
    return grid_edges(box.lat_lo, box.lat_hi, lat_n), grid_edges(box.lng_lo, box.lng_hi, step)


def edge_index(x: Column, edges: list[float]) -> Column:
    """The number of edges at or below ``x``, minus 1; compared with the literal edges."""
    total = F.lit(0)
    for e in edges:
        total = total + (x >= F.lit(e)).cast("int")
    return (total - 1).cast("int")


def assign_cells(
    df: DataFrame,
    box: Box = HEATMAP_BOX,
    step: int = HEATMAP_STEP,
    lat: str = "address_lat",
    lng: str = "address_lng",
) -> DataFrame:
    """Rows strictly inside the box with their ``lat_idx`` and ``lng_idx``; null coordinates drop out."""
    lat_edges, lng_edges = heatmap_edges(box, step)
    return (
        df.where(box.contains(F.col(lat), F.col(lng)))
        .withColumn("lat_idx", edge_index(F.col(lat), lat_edges))
        .withColumn("lng_idx", edge_index(F.col(lng), lng_edges))
    )


def cell_spine(spark: SparkSession, lat_edges: list[float], lng_edges: list[float]) -> DataFrame:
    """Every cell of the grid with its bounds, one row per (lat_idx, lng_idx)."""
    n_lat, n_lng = len(lat_edges) - 1, len(lng_edges) - 1
    lat_arr = F.array(*[F.lit(e) for e in lat_edges])
    lng_arr = F.array(*[F.lit(e) for e in lng_edges])
    cells = spark.range(n_lat * n_lng, numPartitions=1).select(
        (F.col("id") / n_lng).cast("int").alias("lat_idx"),
        (F.col("id") % n_lng).cast("int").alias("lng_idx"),
    )
    return cells.select(
        "lat_idx",
        "lng_idx",
        F.element_at(lat_arr, F.col("lat_idx") + 1).alias("lat_min"),
        F.element_at(lat_arr, F.col("lat_idx") + 2).alias("lat_max"),
        F.element_at(lng_arr, F.col("lng_idx") + 1).alias("lng_min"),
        F.element_at(lng_arr, F.col("lng_idx") + 2).alias("lng_max"),
    )


def salary_grid(
    df: DataFrame,
    box: Box = HEATMAP_BOX,
    step: int = HEATMAP_STEP,
    value: str = "salary_from",
    fill: float | None = 0.0,
) -> DataFrame:
    """Per cell of the grid: vacancies, rows with a salary, and their mean salary.

    All cells are listed.  ``mean_salary`` is ``fill`` where no row states a
    salary (0 by default, or null with ``fill=None``); ``salaried`` tells such
    cells apart from a real mean.
    """
    lat_edges, lng_edges = heatmap_edges(box, step)
    per_cell = (
        assign_cells(df.select("address_lat", "address_lng", value), box, step)
        .groupBy("lat_idx", "lng_idx")
        .agg(
            F.count(F.lit(1)).alias("vacancies"),
            F.count(value).alias("salaried"),
            F.avg(value).alias("mean_salary"),
        )
    )
    spine = cell_spine(df.sparkSession, lat_edges, lng_edges)
    # At most one aggregate row per cell: the grid size bounds the broadcast side.
    joined = spine.join(F.broadcast(per_cell), ["lat_idx", "lng_idx"], "left")
    mean = F.col("mean_salary") if fill is None else F.coalesce("mean_salary", F.lit(float(fill)))
    return joined.select(
        "lat_idx",
        "lng_idx",
        "lat_min",
        "lat_max",
        "lng_min",
        "lng_max",
        F.coalesce("vacancies", F.lit(0)).cast("bigint").alias("vacancies"),
        F.coalesce("salaried", F.lit(0)).cast("bigint").alias("salaried"),
        mean.cast("double").alias("mean_salary"),
    )
