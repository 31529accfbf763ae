"""Stream sources over stored tables.

A table folder or file is read with Spark's file stream source, a bounded
number of files per micro-batch.  Files are taken oldest first, so a
collector that writes replies in request order yields micro-batches in that
order; every job below is also correct for any order within a micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vacancylens.session import path_exists


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path`` (a folder, or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
