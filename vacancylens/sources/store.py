"""The vacancy store as a Parquet table that only grows by appends.

A store is an appendable location plus, optionally, a read-only base table
(an existing store that is not rewritten).  Each append writes one folder
``batch=<name>`` under the location; an append whose folder is already
complete is skipped, so re-running a batch (a retried job, a replayed
streaming micro-batch) never writes its rows twice.  Reading a batch's
"stored before" view leaves that batch's own folder out, so a batch that died
half-written is recomputed against the same state.

Rows are sorted by id within each file, and files carry a Bloom filter of their
ids, so looking up a few ids skips most files.  Which of many ids a store holds
is answered by its :class:`~vacancylens.sources.id_index.IdIndex`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancylens.schema import VACANCY_SCHEMA
from vacancylens.session import path_exists
from vacancylens.sources.id_index import IdIndex

BATCH_COLUMN = "batch"


class BatchTable:
    """Append-only table of one schema, written one idempotent ``batch=<name>`` folder at a time.

    ``base`` rows (read-only, for example an existing table) are part of every
    read.
    """

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, base: DataFrame | None = None):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.base = base

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def _appended(self, exclude_batch: str | None = None) -> DataFrame | None:
        if not path_exists(self.spark, self.location):
            return None
        schema = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
        df = self.spark.read.schema(schema).option("basePath", self.location).parquet(self.location)
        if exclude_batch is not None:
            df = df.where(F.col(BATCH_COLUMN) != F.lit(exclude_batch))
        return df.select(*self.columns)

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        """All rows; without the rows of ``exclude_batch`` if given."""
        parts = [p for p in (self.base, self._appended(exclude_batch)) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0].select(*self.columns)
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_batch(self, batch: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.batch_path(batch))

    def batch_path(self, batch: str) -> str:
        return os.path.join(self.location, f"{BATCH_COLUMN}={batch}")

    def has_batch(self, batch: str) -> bool:
        return path_exists(self.spark, os.path.join(self.batch_path(batch), "_SUCCESS"))

    def append(self, rows: DataFrame, batch: str) -> bool:
        """Write ``rows`` as batch ``batch``; False when that batch was already written completely."""
        if self.has_batch(batch):
            return False
        self._writer(rows.select(*self.columns)).mode("overwrite").parquet(self.batch_path(batch))
        return True

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write


class VacancyStore(BatchTable):
    """Append-only vacancy table: ``base`` rows (read-only) plus batches appended under ``location``."""

    def __init__(self, spark: SparkSession, location: str, base: DataFrame | None = None):
        super().__init__(spark, location, VACANCY_SCHEMA, base)
        # Spark reads no folder whose name begins with an underscore as part of a table.
        self.id_index = IdIndex(self, os.path.join(location, "_ids"))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        filtered = {"parquet.bloom.filter.enabled#id": True, "parquet.bloom.filter.adaptive.enabled": True}
        return rows.sortWithinPartitions("id").write.options(**filtered)

    def find(self, ids: list[int]) -> DataFrame:
        """The stored rows of a few ids."""
        return self.read().where(F.col("id").isin(ids))
