"""Continuous ingest and first-seen counting with Structured Streaming.

Replies (or saved items) are read as a file stream and each micro-batch is
written in ``foreachBatch``.  Ids never expire and survive restarts, and a
micro-batch costs what its own rows cost, however many ids came before:

* ingest looks the ids of a micro-batch up in the store's index, which opens only
  the spans that these ids fall in;
* first occurrences are a streaming aggregate per id, kept in the RocksDB state
  store; an id is new if all its rows so far came in the current micro-batch;
* every output of micro-batch ``b`` of a stream goes to a folder named after both
  (the stream by the id that its checkpoint keeps) that is written whole or rewritten, and is skipped when already complete, so a
  micro-batch replayed after a stop (including a stop between writing and
  committing progress) changes nothing.

Within a micro-batch the first occurrence of an id is the one with the
smallest ``(request_id, position)`` (or ``line_id``), so the result does not
depend on row order inside a micro-batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancylens.plans.ingest import ingest_items, ingest_pages
from vacancylens.schema import API_PAGES_SCHEMA, HOME_CITY
from vacancylens.session import discard, materialize, new_work_dir
from vacancylens.sources import replies
from vacancylens.sources.store import BatchTable, VacancyStore
from vacancylens.sources.streams import read_stream
from vacancylens.sources.tables import read_vacancy, read_vacancy_items, table_path

APPENDED_PAGES_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("request_id", T.LongType()), T.StructField("position", T.IntegerType())]
)
APPENDED_LINES_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("line_id", T.LongType())])
FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("published_date", T.DateType()),
        T.StructField("schedule_name", T.StringType()),
        T.StructField("address_city", T.StringType()),
        T.StructField("address_metro_station_name", T.StringType()),
    ]
)
DAY_SCHEDULE_COUNTS = T.StructType(
    [T.StructField("published_date", T.DateType()), T.StructField("schedule_name", T.StringType()), T.StructField("n", T.LongType())]
)
STATION_COUNTS = T.StructType([T.StructField("metro_station", T.StringType()), T.StructField("amount", T.LongType())])
METRICS_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("received", "parsed", "duplicate_ids", "written", "stored")]
)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_name(df: DataFrame, batch_id: int) -> str:
    """The name of a micro-batch, unlike that of any other stream into the same store.

    A stream keeps its id in its checkpoint, so a replay after a restart finds the same name.
    """
    stream = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream}-{batch_id:012d}" if stream else f"mb-{batch_id:012d}"


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, recording progress in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Ingest


class PagesIngest:
    """``foreachBatch`` handler appending each micro-batch of replies to the store.

    The number of stored ids is counted once and then carried along, so it leaves out what another
    stream adds to the same store in the meantime.
    """

    def __init__(self, spark: SparkSession, store: VacancyStore, work_dir: str):
        self.spark = spark
        self.store = store
        self.work_dir = work_dir
        self.log = BatchTable(spark, os.path.join(work_dir, "appended"), APPENDED_PAGES_SCHEMA)
        self.metrics = BatchTable(spark, os.path.join(work_dir, "metrics"), METRICS_SCHEMA)
        self.stored: int | None = None

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        name = batch_name(df, batch_id)
        if self.store.has_batch(name):
            return
        run_dir = os.path.join(self.work_dir, "runs", name, uuid.uuid4().hex)
        result = ingest_pages(
            self.spark, df, self.store, run_dir, name, self.log, self.metrics, stored_before=self.stored
        )
        self.stored = result.metrics["stored"]
        for staged in ("parsed", "new"):
            discard(self.spark, os.path.join(run_dir, staged))


class ItemsIngest:
    """``foreachBatch`` handler appending each micro-batch of saved items to the store."""

    def __init__(self, spark: SparkSession, store: VacancyStore, work_dir: str):
        self.spark = spark
        self.store = store
        self.work_dir = work_dir
        self.log = BatchTable(spark, os.path.join(work_dir, "appended"), APPENDED_LINES_SCHEMA)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        name = batch_name(df, batch_id)
        if self.store.has_batch(name):
            return
        run_dir = os.path.join(self.work_dir, "runs", name, uuid.uuid4().hex)
        ingest_items(self.spark, df, self.store, run_dir, batch=name, log=self.log)
        for staged in ("conformed", "new"):
            discard(self.spark, os.path.join(run_dir, staged))


def ingest_pages_stream(
    spark: SparkSession, pages_path: str, store: VacancyStore, work_dir: str, max_files: int | None = None
) -> DataFrame:
    """Ingest the replies at ``pages_path`` continuously until caught up; the appended ids with their source."""
    handler = PagesIngest(spark, store, work_dir)
    run_until_caught_up(read_stream(spark, pages_path, API_PAGES_SCHEMA, max_files), handler, os.path.join(work_dir, "checkpoint"))
    return handler.log.read()


def ingest_items_stream(
    spark: SparkSession, items_path: str, store: VacancyStore, work_dir: str, max_files: int | None = None
) -> DataFrame:
    """Ingest the saved items at ``items_path`` continuously until caught up; the appended ids with their line."""
    schema = spark.read.parquet(items_path).schema
    handler = ItemsIngest(spark, store, work_dir)
    run_until_caught_up(read_stream(spark, items_path, schema, max_files), handler, os.path.join(work_dir, "checkpoint"))
    return handler.log.read()


# ---------------------------------------------------------------------------
# First occurrences and running counts


def first_occurrences(items: DataFrame) -> DataFrame:
    """A streaming aggregate of ``items``: the first row of each id by (request_id, position), and when it came.

    ``since`` and ``until`` are the times of the first and the last micro-batch that held the id.
    """
    payload = [c for c in FIRST_SEEN_SCHEMA.fieldNames() if c != "id"]
    return (
        items.select("id", F.struct(*payload).alias("row"), F.current_timestamp().alias("at"))
        .groupBy("id")
        .agg(F.min("row").alias("first"), F.min("at").alias("since"), F.max("at").alias("until"))
    )


class FirstSeen:
    """``foreachBatch`` handler that records the ids new in each micro-batch, and counts of them.

    It takes what :func:`first_occurrences` updates: the ids of the micro-batch with their whole history.
    """

    def __init__(self, spark: SparkSession, work_dir: str, city: str = HOME_CITY):
        self.spark = spark
        self.work_dir = work_dir
        self.city = city
        self.seen = BatchTable(spark, os.path.join(work_dir, "first_seen"), FIRST_SEEN_SCHEMA)
        self.day_schedule = BatchTable(spark, os.path.join(work_dir, "day_schedule_counts"), DAY_SCHEDULE_COUNTS)
        self.stations = BatchTable(spark, os.path.join(work_dir, "station_counts"), STATION_COUNTS)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        # A repeated micro-batch is worked out again, as that also writes its state; complete outputs stay.
        name = batch_name(df, batch_id)
        run_dir = os.path.join(self.work_dir, "runs", name, uuid.uuid4().hex)
        new = materialize(df.where("since = until").select("id", "first.*"), run_dir)
        self.day_schedule.append(
            new.groupBy("published_date", "schedule_name").agg(F.count(F.lit(1)).alias("n")), name
        )
        in_city = (F.col("address_city") == F.lit(self.city)) & F.col("address_metro_station_name").isNotNull()
        self.stations.append(
            new.where(in_city)
            .groupBy(F.col("address_metro_station_name").alias("metro_station"))
            .agg(F.count(F.lit(1)).alias("amount")),
            name,
        )
        self.seen.append(new, name)
        discard(self.spark, run_dir)

    def first_occurrences(self) -> DataFrame:
        return self.seen.read().select("id", "request_id", "position")

    def day_schedule_counts(self) -> DataFrame:
        """Running counts: the per-micro-batch deltas summed."""
        return self.day_schedule.read().groupBy("published_date", "schedule_name").agg(
            F.sum("n").cast("bigint").alias("n")
        )

    def station_counts(self) -> DataFrame:
        return self.stations.read().groupBy("metro_station").agg(F.sum("amount").cast("bigint").alias("amount"))


def first_seen_stream(
    spark: SparkSession, pages_path: str, work_dir: str, max_files: int | None = None, parsers: int | None = None
) -> FirstSeen:
    """Run the first-seen stream over the replies at ``pages_path`` until caught up.

    ``parsers`` deals the replies of a micro-batch to that many tasks, for files too few to keep the cluster busy.
    """
    handler = FirstSeen(spark, work_dir)
    pages = read_stream(spark, pages_path, API_PAGES_SCHEMA, max_files)
    if parsers:
        pages = pages.repartition(parsers)
    items = replies.parse_page_items(pages, ("request_id",))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)  # read when the stream starts
    try:
        run_until_caught_up(first_occurrences(items), handler, os.path.join(work_dir, "checkpoint"), "update")
    finally:
        spark.conf.set(provider, before)
    return handler


# ---------------------------------------------------------------------------
# Jobs over a tables folder


def ingest_pages_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the recorded replies into a new store location layered over the stored table."""
    work = new_work_dir(spark, "ingest-pages-stream")
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, tables_dir))
    return ingest_pages_stream(spark, table_path(tables_dir, "api_pages"), store, work)


def ingest_items_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the saved items into a new store location layered over the stored table."""
    work = new_work_dir(spark, "ingest-items-stream")
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, tables_dir))
    return ingest_items_stream(spark, table_path(tables_dir, "vacancy_items"), store, work)


def _first_seen(spark: SparkSession, tables_dir: str) -> FirstSeen:
    cores = spark.sparkContext.defaultParallelism
    return first_seen_stream(spark, table_path(tables_dir, "api_pages"), new_work_dir(spark, "first-seen"), parsers=cores)


def stream_dedup_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First occurrence of every vacancy id over the reply stream."""
    return _first_seen(spark, tables_dir).first_occurrences()


def stream_daily_schedule_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of newly seen vacancies per publication day and schedule over the reply stream."""
    return _first_seen(spark, tables_dir).day_schedule_counts()


def stream_station_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of newly seen city vacancies per metro station over the reply stream."""
    return _first_seen(spark, tables_dir).station_counts()
