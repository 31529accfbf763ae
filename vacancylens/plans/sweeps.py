"""Whole sweeps over the search service: run one from its answers, and find terms the next can leave out."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.plans import ingest
from vacancylens.plans.collect import clean_term, last_page
from vacancylens.schema import VACANCY_COLUMNS
from vacancylens.session import materialize, new_work_dir, spread
from vacancylens.sources import replies
from vacancylens.sources.store import VacancyStore
from vacancylens.sources.tables import read_api_pages, read_search_terms, read_vacancy, table_path


def collection_sweep(
    spark: SparkSession, terms: DataFrame, answers: DataFrame, store: VacancyStore, work_dir: str
) -> ingest.IngestResult:
    """Search every profession line, read its result pages in order and append the vacancies the store lacks.

    ``answers`` holds what the service replies to each (term, page).  A term ends at its first page that
    is empty, unusable or unanswered, and after the last page allowed.  A term on several lines is
    searched once, for the first of them.  Unusable pages and rejected items go to ``work_dir``.
    """
    lines = (
        terms.select("line_no", clean_term(F.col("term")).alias("term"))
        .where(F.length("term") > 0)
        .groupBy("term")
        .agg(F.min("line_no").alias("request_id"))
    )
    asked = answers.where(F.col("page").between(1, last_page())).join(lines, "term")
    parsed = materialize(ingest.parsed_replies(spread(asked)), os.path.join(work_dir, "parsed"))

    # At most ``last_page`` pages per term: the page range bounds these lists.
    full = F.when(F.col("reason").isNull() & (F.col("received") > 0), F.col("page"))
    ends = ingest.page_rows(parsed).groupBy("request_id").agg(F.collect_set(full).alias("full")).select(
        "request_id",
        F.array_min(
            F.filter(F.sequence(F.lit(1), F.lit(last_page() + 1)), lambda p: ~F.array_contains("full", p))
        ).alias("last_fetched"),
    )
    fetched = parsed.join(ends, "request_id").where(F.col("page") <= F.col("last_fetched")).drop("last_fetched")
    pages, converted = ingest.page_rows(fetched), ingest.item_rows(fetched)
    pages.where(F.col("reason").isNotNull()).write.parquet(os.path.join(work_dir, "rejected_pages"))
    ingest.item_rejects(converted, ("request_id", "page", "position")).write.parquet(
        os.path.join(work_dir, "rejected_items")
    )

    order = ("request_id", "page", "position")
    valid = ingest.valid_items(converted).select(*order, *VACANCY_COLUMNS)
    received, accepted = pages.agg(F.sum("received")).first()[0] or 0, valid.count()
    batch = f"sweep-{uuid.uuid4().hex}"
    new, counts = ingest.append_new(valid, order, store, batch, work_dir)
    appended = new.join(store.read_batch(batch).select("id", "name", "published_at"), "id").select(
        "id", F.col("request_id").alias("line_no"), "page", "position", "name", "published_at"
    )
    metrics = {"received": received, "duplicate": accepted - counts["written"], "written": counts["written"]}
    return ingest.IngestResult(appended, metrics, work_dir)


def sweep_term_cover(pages: DataFrame, work_dir: str) -> DataFrame:
    """Terms that together return every vacancy, none of which could be left out.

    Each step keeps the terms that alone return some vacancy still open, and drops those that are not the
    largest term of any open vacancy.  Every open vacancy so retains a term, and at least one term is
    settled in each step; usually most are.
    """
    spark = pages.sparkSession
    term = F.regexp_replace("term", r"^[ \t\r]+|[ \t\r]+$", "").alias("term")
    found = replies.unwrap_items(spread(pages)).where(F.col("item_id").isNotNull()).select(term, "item_id")
    links = materialize(found.distinct(), os.path.join(work_dir, "links"))
    sizes = links.groupBy("term").agg(F.count(F.lit(1)).alias("vacancies"))
    alone = links.groupBy("item_id").agg(F.count(F.lit(1)).alias("terms"), F.first("term").alias("term"))
    exclusive = alone.where(F.col("terms") == 1).groupBy("term").agg(F.count(F.lit(1)).alias("exclusive"))

    kept = spark.createDataFrame([], "term string")
    still_open = links.join(sizes, "term")
    step = 0
    while True:
        step += 1
        per_item = still_open.groupBy("item_id").agg(
            F.count(F.lit(1)).alias("terms"), F.max(F.struct("vacancies", "term")).alias("largest")
        )
        tagged = materialize(
            still_open.join(per_item, "item_id").select(
                "term",
                "item_id",
                "vacancies",
                (F.col("terms") == 1).alias("needed"),
                (F.col("largest.term") == F.col("term")).alias("largest"),
            ),
            os.path.join(work_dir, f"step-{step}"),
        )
        if tagged.isEmpty():
            break
        needed = tagged.where("needed").select("term").distinct()
        kept = kept.unionByName(needed)
        covered = tagged.join(needed, "term", "left_semi").select("item_id").distinct()
        candidates = tagged.where("largest").select("term").distinct()
        still_open = (
            tagged.join(candidates, "term", "left_semi")
            .join(covered, "item_id", "left_anti")
            .select("term", "item_id", "vacancies")
        )

    return (
        pages.select(term)
        .distinct()
        .join(sizes, "term", "left")
        .join(exclusive, "term", "left")
        .join(kept.withColumn("keep", F.lit(True)), "term", "left")
        .select(
            "term",
            F.coalesce("vacancies", F.lit(0)).cast("bigint").alias("vacancies"),
            F.coalesce("exclusive", F.lit(0)).cast("bigint").alias("exclusive"),
            F.coalesce("keep", F.lit(False)).alias("keep"),
        )
    )


def collection_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sweep over the stored answers of the service, into a new store location over the stored table."""
    work = new_work_dir(spark, "sweep")
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, tables_dir))
    answers = spark.read.parquet(table_path(tables_dir, "service_replies"))
    return collection_sweep(spark, read_search_terms(spark, tables_dir), answers, store, os.path.join(work, "run")).appended


def sweep_term_cover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the recorded search terms the next sweep still needs."""
    return sweep_term_cover(read_api_pages(spark, tables_dir), new_work_dir(spark, "term-cover"))
