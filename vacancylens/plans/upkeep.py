"""Upkeep of the store: run reports, all-or-nothing ingest, recovery of rejected items, refreshed rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.functions.convert import local_day, parse_offset_time, variant_kind
from vacancylens.functions.prefix import running_total
from vacancylens.plans import ingest
from vacancylens.schema import BIGINT, DATE, TIMESTAMP, VACANCY_COLUMNS
from vacancylens.session import materialize, new_work_dir, spread
from vacancylens.sources import replies
from vacancylens.sources.store import VacancyStore
from vacancylens.sources.tables import read_api_pages, read_vacancy, table_path

# ---------------------------------------------------------------------------
# Reports of past runs


def ingest_run_metrics(staging: DataFrame, quarantine: DataFrame, store: DataFrame) -> DataFrame:
    """Per ingest run: records received and parsed, duplicate ids, ids written, ids stored after it.

    A record is a (reply, position) of a run, however often a restart logged it.  An id is a duplicate if
    the store held it before the first run or an earlier run staged it.
    """
    record = ["run_id", "reply_no", "position"]
    logged = staging.select(*record, F.lit(1).alias("parsed")).unionByName(
        quarantine.select(*record, F.lit(0).alias("parsed"))
    )
    records = logged.groupBy(*record).agg(F.max("parsed").alias("parsed"))
    per_run = records.groupBy("run_id").agg(F.count("position").alias("received"), F.sum("parsed").alias("parsed"))

    stored = store.select("id").where(F.col("id").isNotNull()).distinct()
    run_ids = staging.select("run_id", "id").distinct()
    new_in = run_ids.join(stored, "id", "left_anti").groupBy("id").agg(F.min("run_id").alias("run_id"))
    ids_of_run = run_ids.groupBy("run_id").agg(F.count(F.lit(1)).alias("ids"))
    written = new_in.groupBy("run_id").agg(F.count(F.lit(1)).alias("written"))
    counted = per_run.join(ids_of_run, "run_id", "left").join(written, "run_id", "left").na.fill(0)
    with_total = running_total(counted, "run_id", "written", "__written_so_far")
    return with_total.select(
        "run_id",
        "received",
        "parsed",
        (F.col("ids") - F.col("written")).alias("duplicate_ids"),
        "written",
        (F.lit(stored.count()) + F.col("__written_so_far")).alias("stored_after"),
    )


# ---------------------------------------------------------------------------
# All-or-nothing ingest


class IngestFault(ValueError):
    """The first page or item that stopped a strict ingest, and how many there are."""

    def __init__(self, faults: int, request_id: int, position: int | None, reason: str):
        place = f"request {request_id}" + ("" if position is None else f", item {position}")
        super().__init__(f"{faults} faults, first at {place}: {reason}")
        self.faults, self.request_id, self.position, self.reason = faults, request_id, position, reason


def ingest_strictly(spark: SparkSession, pages: DataFrame, store: VacancyStore, work_dir: str) -> ingest.IngestResult:
    """Ingest replies only if every page is usable and every item fits; else raise :class:`IngestFault`.

    All replies are judged before the store is touched.
    """
    parsed, counts = ingest.judged_replies(pages, os.path.join(work_dir, "judged"))
    bad_pages = ingest.page_rows(parsed).where(F.col("reason").isNotNull())
    faults = bad_pages.select("request_id", F.lit(None).cast("int").alias("position"), "reason").unionByName(
        ingest.item_rejects(ingest.item_rows(parsed)).drop("violations")
    )
    found = faults.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("request_id", "position", "reason")).alias("first")).first()
    if found["n"]:
        raise IngestFault(found["n"], *found["first"])
    return ingest.ingest_judged(spark, parsed, counts, store, os.path.join(work_dir, "run"))


# ---------------------------------------------------------------------------
# Rejected items read again


def spaced_integer(text: Column) -> Column:
    """A bigint from digits with single spaces between them, as in ``50 000``."""
    return F.when(text.rlike(r"^[0-9]+( [0-9]+)*$"), F.replace(text, F.lit(" "), F.lit("")).try_cast("bigint"))


def _day_start(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(text, F.lit("T00:00:00+03:00")))


def day_as_time(text: Column) -> Column:
    """The instant at which a day written ``yyyy-MM-dd`` starts at +03:00."""
    return parse_offset_time(_day_start(text))


LENIENT_CONVERTERS: dict[str, replies.Converter] = {
    "salary_from": replies.standard(BIGINT, spaced_integer),
    "salary_to": replies.standard(BIGINT, spaced_integer),
    "published_at": replies.standard(TIMESTAMP, day_as_time),
    "created_at": replies.standard(TIMESTAMP, day_as_time),
    "published_date": replies.standard(DATE, lambda text: local_day(_day_start(text))),
}


def recover_rejected_items(pages: DataFrame, converters: dict[str, replies.Converter]) -> DataFrame:
    """Items rejected for a value that does not convert, but does with ``converters``: all 67 columns.

    Items that still fail are left out here and stay in quarantine.
    """
    items = replies.explode_items(spread(pages), ("request_id",))
    standard = replies.convert_items(items, ("request_id", "position", "item"))
    rejected = replies.where_once(standard, F.col("has_id") & (F.size("violations") > 0))
    again = replies.convert_items(rejected.select("request_id", "position", "item"), ("request_id", "position"), converters)
    return replies.where_once(again, F.size("violations") == 0).drop("has_id", "violations")


# ---------------------------------------------------------------------------
# Columns and converters of the caller's choice


def parse_columns(
    pages: DataFrame, columns: tuple[str, ...], converters: dict[str, replies.Converter], work_dir: str
) -> DataFrame:
    """``(request_id, position, *columns)`` of the items of usable pages whose values in ``columns`` all convert.

    A converter replaces the standard rule of its column.  Items with a value that does not convert go to
    ``work_dir``, with the column and the value; items without an id stay.
    """
    items = replies.explode_items(spread(pages), ("request_id",))
    read = replies.convert_items(items, ("request_id", "position"), converters, columns)
    read = materialize(read, os.path.join(work_dir, "read"))
    rejected = read.where(F.size("violations") > 0).select("request_id", "position", "violations")
    rejected.write.parquet(os.path.join(work_dir, "rejected_items"))
    return read.where(F.size("violations") == 0).select("request_id", "position", *columns)


def json_number(value: Column) -> Column:
    """A JSON number with its fraction; a text of digits is none."""
    is_number = variant_kind(value).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def leading_day(value: Column) -> Column:
    """The day at the start of a text, whatever follows it."""
    text = F.when(variant_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(text, 1, 10)))


# ---------------------------------------------------------------------------
# Latest versions

VERSION_ORDER = ("fetched_at", "request_id", "position")


def latest_versions(pages: DataFrame) -> DataFrame:
    """The last version of each recorded vacancy by (fetched_at, request_id, position), with those columns."""
    versions = replies.parse_page_items(spread(pages), ("fetched_at", "request_id"))
    last = versions.groupBy("id").agg(
        F.max(F.struct(*VERSION_ORDER, F.struct(*[c for c in VACANCY_COLUMNS if c != "id"]).alias("row"))).alias("v")
    )
    return last.select("id", *[f"v.{c}" for c in VERSION_ORDER], "v.row.*")


def stale_columns(pages: DataFrame, store: DataFrame, work_dir: str) -> DataFrame:
    """Per column but the id: how many stored vacancies hold another value than their latest recorded version.

    ``compared`` vacancies are stored and recorded; ``changed`` are those of which no stored row has the
    latest value, and ``emptied`` those of them whose latest value is null.
    """
    columns = [c for c in VACANCY_COLUMNS if c != "id"]
    latest = materialize(latest_versions(pages).select(*VACANCY_COLUMNS), os.path.join(work_dir, "latest"))
    stored = store.select("id", F.struct(*columns).alias("stored"))
    # Repeated rows of an id are combined before the shuffle: one flag per column is kept.
    held = latest.join(stored, "id").groupBy("id").agg(
        *[F.max(F.col(f"stored.{c}").eqNullSafe(F.col(c))).alias(f"{c}_held") for c in columns],
        *[F.max(F.col(c).isNull()).alias(f"{c}_null") for c in columns],
    )
    counts = held.agg(
        F.count(F.lit(1)).alias("compared"),
        *[F.count_if(~F.col(f"{c}_held")).alias(f"{c}_changed") for c in columns],
        *[F.count_if(~F.col(f"{c}_held") & F.col(f"{c}_null")).alias(f"{c}_emptied") for c in columns],
    )
    rows = [
        F.struct(F.lit(c).alias("column"), F.col("compared"), F.col(f"{c}_changed").alias("changed"), F.col(f"{c}_emptied").alias("emptied"))
        for c in columns
    ]
    return counts.select(F.inline(F.array(*rows)))


def refresh_stored_vacancies(pages: DataFrame, store: DataFrame, location: str, work_dir: str) -> DataFrame:
    """Write the store to ``location`` with each recorded vacancy in its latest version.

    The latest version is the last by (fetched_at, request_id, position); it replaces all stored rows of
    its id.  Other rows stay as they are.  Returns the latest versions with the action taken.
    """
    latest = materialize(latest_versions(pages), os.path.join(work_dir, "latest"))
    untouched = store.join(latest.select("id"), "id", "left_anti")
    untouched.select(*VACANCY_COLUMNS).unionByName(latest.select(*VACANCY_COLUMNS)).write.parquet(location)

    held = store.select("id").distinct().withColumn("held", F.lit(True))
    return latest.join(held, "id", "left").select(
        "id",
        F.when(F.col("held"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        "request_id",
        "position",
        "name",
        "salary_from",
        "salary_to",
        "published_at",
        "schedule_name",
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder


def ingest_run_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each past ingest run, from its staged and quarantined records."""
    staging, quarantine = (
        spark.read.parquet(table_path(tables_dir, name)) for name in ("ingest_staging", "ingest_quarantine")
    )
    return ingest_run_metrics(staging, quarantine, read_vacancy(spark, tables_dir))


def strict_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of an all-or-nothing ingest of the recorded replies into a new store location."""
    work = new_work_dir(spark, "strict-ingest")
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, tables_dir))
    try:
        written = ingest_strictly(spark, read_api_pages(spark, tables_dir), store, work).metrics["written"]
        verdict = (True, 0, written, None, None, None)
    except IngestFault as fault:
        verdict = (False, fault.faults, 0, fault.request_id, fault.position, fault.reason)
    columns = "passed boolean, faults bigint, appended bigint, request_id bigint, position int, reason string"
    return spark.createDataFrame([verdict], columns)


def recover_rejected_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected reply items that fit once spaced amounts and bare days are accepted."""
    return recover_rejected_items(read_api_pages(spark, tables_dir), LENIENT_CONVERTERS).select(
        "request_id", "position", "id", "salary_from", "salary_to", "published_at", "published_date"
    )


def custom_type_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids, exact salaries, schedules and days of the recorded replies, for pay studies that need fractions."""
    return parse_columns(
        read_api_pages(spark, tables_dir),
        ("id", "salary_from", "salary_to", "schedule_name", "published_date"),
        {"salary_from": json_number, "salary_to": json_number, "published_date": leading_day},
        new_work_dir(spark, "custom-parse"),
    )


def refresh_stored_vacancies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored table from the recorded replies, into a new location."""
    work = new_work_dir(spark, "refresh")
    pages, store = read_api_pages(spark, tables_dir), read_vacancy(spark, tables_dir)
    return refresh_stored_vacancies(pages, store, os.path.join(work, "store"), work)


def stale_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the stored table has fallen behind the recorded replies, column by column."""
    work = new_work_dir(spark, "stale-columns")
    return stale_columns(read_api_pages(spark, tables_dir), read_vacancy(spark, tables_dir), work)
