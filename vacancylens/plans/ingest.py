"""Ingest of recorded search replies and saved items into the vacancy store.

The flow of one run:

1. parse every reply once (status, JSON, item list, 66 typed values, checks)
   and write the parsed rows to a staging folder, which cuts lineage and lets
   every later step read them without parsing again;
2. quarantine unusable pages and rejected items, with their reason;
3. take the first item per id by ``(request_id, position)`` (a grouped minimum,
   combined map-side so one hot id does not load one task) and look the ids up
   in the store's index; only keys move until here;
4. append the columns of the new ids to the store as one idempotent batch.

Rows are counted while they are written, not by jobs of their own.  The store is
never rewritten: the first write of an id wins.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vacancylens.functions.prefix import running_total
from vacancylens.operators import ids
from vacancylens.operators.flatten import conform_items
from vacancylens.schema import VACANCY_COLUMNS
from vacancylens.session import materialize, new_work_dir, spread
from vacancylens.sources import replies
from vacancylens.sources.store import BatchTable, VacancyStore
from vacancylens.sources.tables import read_api_pages, read_vacancy, read_vacancy_items

MAX_PAGE = 19

REASON_NO_ID = "no_id"


def parsed_replies(pages: DataFrame) -> DataFrame:
    """Every reply parsed once: one row per item of a usable page, one row per page without items.

    Each row carries its page's ``reason`` (null when usable) and ``received``
    (the length of its item list, 0 when the page is not usable).  Item rows
    (``position`` not null) carry the 67 store columns, ``has_id`` and
    ``violations``.  :func:`page_rows` and :func:`item_rows` split it.
    """
    judged = replies.judge_pages(pages).select(
        "request_id",
        "term",
        "page",
        "status",
        "reason",
        F.when(F.col("reason").isNull(), F.col("items")).alias("items"),
    )
    exploded = judged.select(
        "request_id",
        "term",
        "page",
        "status",
        "reason",
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("received"),
        F.posexplode_outer("items").alias("position", "item"),
    )
    return replies.convert_items(
        exploded, ("request_id", "term", "page", "status", "reason", "received", "position")
    )


def staged_parse(pages: DataFrame) -> DataFrame:
    """The parsed replies written once to the shared folder, so page and item views do not parse twice."""
    path = os.path.join(new_work_dir(pages.sparkSession, "parsed-replies"), "parsed")
    return materialize(parsed_replies(spread(pages)), path)


def page_rows(parsed: DataFrame) -> DataFrame:
    """One row per request: its page keys, status, reason and received item count."""
    return parsed.where(F.col("position").isNull() | (F.col("position") == 0)).select(
        "request_id", "term", "page", "status", "reason", "received"
    )


def item_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("position").isNotNull()).drop("status", "reason", "received")


def is_valid() -> Column:
    return F.col("has_id") & (F.size("violations") == 0)


def valid_items(converted: DataFrame) -> DataFrame:
    return converted.where(is_valid()).drop("has_id", "violations")


def item_rejects(converted: DataFrame, keys: tuple[str, ...] = ("request_id", "position")) -> DataFrame:
    reason = F.when(~F.col("has_id"), F.lit(REASON_NO_ID)).when(F.size("violations") > 0, F.lit("bad_value"))
    return converted.select(*keys, reason.alias("reason"), "violations").where(
        F.col("reason").isNotNull()
    )


def first_per_id(items: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """One row per id: the first by ``order``, chosen with a grouped minimum (combined map-side)."""
    payload = [c for c in items.columns if c != "id" and c not in order]
    best = items.groupBy("id").agg(
        F.min(F.struct(*[F.col(c) for c in order], F.struct(*payload).alias("__p"))).alias("__b")
    )
    return best.select("id", *[F.col(f"__b.{c}").alias(c) for c in order], "__b.__p.*")


@dataclass
class IngestResult:
    """What a run appended, where its quarantine and staging went, and its counts."""

    appended: DataFrame
    metrics: dict = field(default_factory=dict)
    work_dir: str = ""


def append_new(
    rows: DataFrame, order: tuple[str, ...], store: VacancyStore, batch: str, work_dir: str, log: BatchTable | None = None
) -> tuple[DataFrame, dict]:
    """Append the first of ``rows`` by ``order`` for each id that the store lacks, as batch ``batch``.

    Returns the ids appended with their ``order`` columns, and how many distinct ids were held already
    (``duplicate_ids``) and how many were written.  With ``log`` the same keys are recorded there first,
    so a batch that is repeated after a stop finds its record.
    """
    firsts = rows.groupBy("id").agg(F.min(F.struct(*order)).alias("first")).select("id", "first.*")
    counts = Observation()
    looked_up = store.id_index.flag(firsts).observe(
        counts, F.count_if("held").alias("duplicate_ids"), F.count_if(~F.col("held")).alias("written")
    )
    new = materialize(looked_up.where(~F.col("held")).select("id", *order), os.path.join(work_dir, "new"))
    if log is not None:
        log.append(new, batch)
    chosen = first_per_id(rows.join(new, ["id", *order]), order)
    if not store.append(chosen.select(*VACANCY_COLUMNS), batch) and counts.get["written"]:
        raise ValueError(f"the store already has a batch {batch} with other rows")
    return new, counts.get


def ingest_pages(
    spark: SparkSession,
    pages: DataFrame,
    store: VacancyStore,
    work_dir: str,
    batch: str | None = None,
    log: BatchTable | None = None,
    metrics_log: BatchTable | None = None,
    stored_before: int | None = None,
) -> IngestResult:
    """Append to ``store`` every valid reply item whose id it does not hold; first by (request_id, position).

    ``work_dir`` (in the shared folder) receives the parsed replies, the
    quarantined pages and items and the keys of the new rows.  Returns the appended
    ``(id, request_id, position)`` and the run's counts.  With ``log`` the
    appended keys are also recorded there as batch ``batch``, before the store
    append, so a replayed batch finds its record; ``metrics_log`` likewise takes the counts.
    ``stored_before`` is the number of ids in the store, if known; else its index is counted.
    """
    parsed, counts = judged_replies(pages, os.path.join(work_dir, "parsed"))
    return ingest_judged(spark, parsed, counts, store, work_dir, batch, log, metrics_log, stored_before)


def judged_replies(pages: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """The parsed replies written to ``path``, and how many items they hold and how many of these are valid."""
    counts = Observation()
    first_of_page = F.col("position").isNull() | (F.col("position") == 0)
    observed = parsed_replies(spread(pages)).observe(
        counts,
        F.coalesce(F.sum(F.when(first_of_page, F.col("received"))), F.lit(0)).alias("received"),
        F.count_if(F.col("position").isNotNull() & is_valid()).alias("parsed"),
    )
    return materialize(observed, path), counts.get


def ingest_judged(
    spark: SparkSession,
    parsed: DataFrame,
    counts: dict,
    store: VacancyStore,
    work_dir: str,
    batch: str | None = None,
    log: BatchTable | None = None,
    metrics_log: BatchTable | None = None,
    stored_before: int | None = None,
) -> IngestResult:
    """:func:`ingest_pages` from what :func:`judged_replies` returned."""
    batch = batch or f"run-{uuid.uuid4().hex}"
    converted = item_rows(parsed)
    page_rows(parsed).where(F.col("reason").isNotNull()).write.parquet(os.path.join(work_dir, "rejected_pages"))
    item_rejects(converted).write.parquet(os.path.join(work_dir, "rejected_items"))
    if stored_before is None:
        stored_before = store.id_index.count()
    new, written = append_new(valid_items(converted), ("request_id", "position"), store, batch, work_dir, log)
    metrics = counts | written
    metrics["stored"] = stored_before + metrics["written"]
    if metrics_log is not None:
        metrics_log.append(spark.createDataFrame([metrics], metrics_log.schema), batch)
    return IngestResult(new, metrics, work_dir)


def ingest_items(
    spark: SparkSession,
    items: DataFrame,
    store: VacancyStore,
    work_dir: str,
    batch: str | None = None,
    log: BatchTable | None = None,
) -> IngestResult:
    """Append saved nested items whose id the store lacks, the first line per id by ``line_id``.

    Lines without a usable id (missing, or not an integer text) are quarantined.
    """
    batch = batch or f"run-{uuid.uuid4().hex}"
    counts = Observation()
    observed = conform_items(spread(items), ("line_id",)).observe(
        counts, F.count(F.lit(1)).alias("lines"), F.count("id").alias("usable")
    )
    conformed = materialize(observed, os.path.join(work_dir, "conformed"))
    conformed.where(F.col("id").isNull()).select("line_id").withColumn("reason", F.lit(REASON_NO_ID)).write.parquet(
        os.path.join(work_dir, "rejected_lines")
    )
    new, written = append_new(conformed.where(F.col("id").isNotNull()), ("line_id",), store, batch, work_dir, log)
    return IngestResult(new, counts.get | written, work_dir)


# ---------------------------------------------------------------------------
# Id sets of the incoming batch against the store


def batch_ids(pages: DataFrame) -> DataFrame:
    """Ids of the valid items of all usable replies (repeats kept)."""
    return replies.parse_page_items(spread(pages), ("request_id",)).select("request_id", "position", "id")


def batch_duplicate_ids(pages: DataFrame, store: DataFrame) -> DataFrame:
    return ids.ids_in_store(batch_ids(pages), store)


def batch_new_ids(pages: DataFrame, store: DataFrame) -> DataFrame:
    return ids.ids_not_in_store(batch_ids(pages), store)


def known_ids_after_write(pages: DataFrame, store: DataFrame) -> DataFrame:
    return ids.ids_after_write(batch_ids(pages), store)


def new_vacancies_only(pages: DataFrame, store: DataFrame) -> DataFrame:
    """Valid items whose id the store lacks, repeats within the batch included."""
    return ids.new_rows_only(batch_ids(pages), store).select("request_id", "position", "id")


def ingest_batch_metrics(pages: DataFrame, store: DataFrame) -> DataFrame:
    """Per request, in request_id order: items received and parsed, duplicate ids, rows written, ids stored.

    An item is written when its id is neither stored before the run nor carried
    by an earlier valid item in (request_id, position) order.  ``stored_after``
    is a running total computed block-wise over request ids.
    """
    parsed = staged_parse(pages)
    pages_seen, converted = page_rows(parsed), item_rows(parsed)
    valid = valid_items(converted).select("request_id", "position", "id")
    stored = store.select("id").where(F.col("id").isNotNull()).distinct()
    firsts = valid.groupBy("id").agg(F.min(F.struct("request_id", "position")).alias("first"))
    tagged = (
        valid.join(firsts, "id")
        .join(stored.withColumn("__stored", F.lit(True)), "id", "left")
        .select(
            "request_id",
            "position",
            "id",
            F.col("__stored").isNotNull().alias("stored"),
            (F.col("first.request_id") < F.col("request_id")).alias("earlier"),
            ((F.col("first.request_id") == F.col("request_id")) & (F.col("first.position") == F.col("position"))).alias(
                "is_first"
            ),
        )
    )
    per_request = tagged.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_distinct(F.when(F.col("stored") | F.col("earlier"), F.col("id"))).alias("duplicate_ids"),
        F.count(F.when(~F.col("stored") & F.col("is_first"), 1)).alias("written"),
    )
    base = stored.count()
    joined = pages_seen.select("request_id", "received").join(per_request, "request_id", "left").select(
        "request_id",
        F.col("received").cast("bigint"),
        F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
        F.coalesce("duplicate_ids", F.lit(0)).cast("bigint").alias("duplicate_ids"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
    )
    with_total = running_total(joined, "request_id", "written", "__written_so_far")
    return with_total.select(
        "request_id", "received", "parsed", "duplicate_ids", "written",
        (F.lit(base) + F.col("__written_so_far")).cast("bigint").alias("stored_after"),
    )


def term_yield(pages: DataFrame, store: DataFrame) -> DataFrame:
    """Per search term as recorded: requests, usable pages, items, valid items, distinct and new ids, cap hit."""
    parsed = staged_parse(pages)
    pages_seen, converted = page_rows(parsed), item_rows(parsed)
    usable = F.col("reason").isNull()
    per_term = pages_seen.groupBy("term").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(usable, 1)).alias("usable_pages"),
        F.coalesce(F.sum(F.when(usable, F.col("received"))), F.lit(0)).alias("items"),
        F.coalesce(F.max(F.when(usable, F.col("page"))), F.lit(0)).alias("max_page"),
        F.coalesce(F.max(usable & (F.col("page") == MAX_PAGE) & (F.col("received") > 0)), F.lit(False)).alias("capped"),
    )
    valid = valid_items(converted).select("term", "id")
    per_id = valid.groupBy("term", "id").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_id.join(store.select("id").distinct().withColumn("__stored", F.lit(True)), "id", "left")
    counts = flagged.groupBy("term").agg(
        F.sum("n").alias("valid_items"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("__stored").isNull(), 1)).alias("new_ids"),
    )
    return per_term.join(counts, "term", "left").select(
        "term",
        F.col("requests").cast("bigint"),
        F.col("usable_pages").cast("bigint"),
        F.col("items").cast("bigint"),
        F.coalesce("valid_items", F.lit(0)).cast("bigint").alias("valid_items"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
        F.col("max_page").cast("int"),
        "capped",
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder


def _pages_and_store(spark: SparkSession, tables_dir: str):
    return read_api_pages(spark, tables_dir), read_vacancy(spark, tables_dir)


def batch_duplicate_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of the recorded replies that the store already holds."""
    return batch_duplicate_ids(*_pages_and_store(spark, tables_dir))


def batch_new_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of the recorded replies that the store does not hold."""
    return batch_new_ids(*_pages_and_store(spark, tables_dir))


def known_ids_after_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids the store holds once the recorded replies are appended."""
    return known_ids_after_write(*_pages_and_store(spark, tables_dir))


def new_vacancies_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reply items whose id the store does not hold yet."""
    return new_vacancies_only(*_pages_and_store(spark, tables_dir))


def ingest_batch_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-request ingest counts of the recorded replies against the store."""
    return ingest_batch_metrics(*_pages_and_store(spark, tables_dir))


def term_yield_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term yield of the recorded replies."""
    return term_yield(*_pages_and_store(spark, tables_dir))


def ingest_pages_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the recorded replies into a new store location layered over the stored table.

    The stored table is read-only here: new rows go to a fresh location in the
    shared folder, and the result lists the appended ids with the request and
    position they came from.
    """
    work = new_work_dir(spark, "ingest-pages")
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, tables_dir))
    result = ingest_pages(spark, read_api_pages(spark, tables_dir), store, os.path.join(work, "run"))
    return result.appended


def ingest_items_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the saved nested items into a new store location layered over the stored table."""
    work = new_work_dir(spark, "ingest-items")
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, tables_dir))
    result = ingest_items(spark, read_vacancy_items(spark, tables_dir), store, os.path.join(work, "run"))
    return result.appended
