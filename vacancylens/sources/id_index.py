"""Which ids a table holds, without reading the table.

Ids are handed out in rising order, so a table's ids lie close together and are kept as bitmaps: one bit
for each of 32,768 neighbouring ids, a sixteenth of what a well-filled id column takes.  Bitmaps are
partitioned by spans of ids; a lookup reads only the spans that the ids asked for fall in.

The index is derived from the batches of its table and follows them: each lookup first adds the batches
that were completed since the last one.  It never holds an id that the table lacks, whenever a run stops,
and may be deleted at any time.
"""

from __future__ import annotations

import os
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.session import child_folders, path_exists

if TYPE_CHECKING:
    from vacancylens.sources.store import BatchTable

# Bitmaps in one span: 1,024 bitmaps cover 33 million ids.
SPAN = 1024
# The name under which the read-only rows of a table are indexed.
BASE = "__base__"


class IdIndex:
    """Bitmaps of the ids of a :class:`BatchTable`, by batch and span, under ``location``."""

    def __init__(self, table: BatchTable, location: str, span: int = SPAN):
        self.table, self.location, self.span = table, location, span
        self.known: set[str] = set()

    def _keys(self, ids: DataFrame) -> DataFrame:
        bucket = F.bitmap_bucket_number("id")
        return ids.select("*", bucket.alias("_bucket"), F.floor(bucket / self.span).alias("_span"))

    def _add(self, ids: DataFrame, batch: str) -> None:
        keyed = self._keys(ids.select("id").where("id is not null"))
        maps = keyed.groupBy("_span", "_bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"))
        maps.write.mode("overwrite").partitionBy("_span").parquet(os.path.join(self.location, f"batch={batch}"))

    def catch_up(self) -> None:
        """Add the batches of the table that are complete and not indexed yet."""
        spark = self.table.spark
        indexed = child_folders(spark, self.location) - self.known
        self.known |= {name for name in indexed if self._complete(self.location, name)}
        if self.table.base is not None and f"batch={BASE}" not in self.known:
            self._add(self.table.base, BASE)
            self.known.add(f"batch={BASE}")
        for name in sorted(child_folders(spark, self.table.location) - self.known):
            if self._complete(self.table.location, name):
                batch = name.removeprefix("batch=")
                self._add(self.table.read_batch(batch), batch)
                self.known.add(name)

    def _complete(self, location: str, name: str) -> bool:
        return path_exists(self.table.spark, os.path.join(location, name, "_SUCCESS"))

    def bitmaps(self) -> DataFrame:
        """``(_bucket, bits, batch, _span)`` of all batches indexed so far."""
        schema = "_bucket long, bits binary, batch string, _span long"
        if not child_folders(self.table.spark, self.location):
            return self.table.spark.createDataFrame([], schema)
        return self.table.spark.read.schema(schema).parquet(self.location)

    def flag(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``held``: whether the table holds the row's id.  ``rows`` is read twice.

        The spans that the ids fall in are listed first, at most one number for each 33 million ids, so
        that the scan opens no other partition.
        """
        self.catch_up()
        keyed = self._keys(rows)
        spans = [r[0] for r in keyed.select("_span").where("_span is not null").distinct().collect()]
        maps = self.bitmaps().where(F.col("_span").isin(spans))
        merged = maps.groupBy("_bucket").agg(F.bitmap_or_agg("bits").alias("_bits"))
        place = F.bitmap_bit_position("id").cast("int")
        byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
        held = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7))) == 1, F.lit(False))
        return keyed.join(merged, "_bucket", "left").withColumn("held", held).drop("_bucket", "_span", "_bits")

    def count(self) -> int:
        """How many distinct ids the table holds."""
        self.catch_up()
        merged = self.bitmaps().groupBy("_bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
        return merged.agg(F.sum(F.bitmap_count("bits"))).first()[0] or 0
