"""The labour-market report: ingest what was recorded, then write its five analyses over the grown store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.plans import analysis, ingest
from vacancylens.session import materialize, new_work_dir
from vacancylens.sources.store import VacancyStore
from vacancylens.sources.tables import read_api_pages, read_vacancy

# The report's tables: the analysis, and the column that counts stored rows.
REPORTS = {
    "salary_heatmap": (analysis.salary_heatmap, "vacancies"),
    "schedule_dynamics": (analysis.schedule_dynamics, "n"),
    "urban_suburban_salaries": (analysis.urban_suburban_salaries, "freq"),
    "top_metro_stations": (analysis.top_metro_stations, "amount"),
    "metro_station_markers": (analysis.metro_station_markers, "amount"),
}


def refresh_report(spark: SparkSession, pages: DataFrame, store: VacancyStore, location: str, work_dir: str) -> DataFrame:
    """Append the new vacancies of ``pages`` to the store and write each report table to ``location``.

    Returns per table its rows and the stored rows it counts.  The analyses start when the ingest has
    ended, so all of them read the same store.  Rejected pages and items go to ``work_dir``.
    """
    ingest.ingest_pages(spark, pages, store, work_dir)
    grown = store.read()
    summaries = []
    for name, (report, counted) in REPORTS.items():
        table = materialize(report(grown), os.path.join(location, name))
        summaries.append(
            table.agg(
                F.lit(name).alias("report"),
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("counted"),
            )
        )
    out = summaries[0]
    for summary in summaries[1:]:
        out = out.unionByName(summary)
    return out


def report_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the report up to date from the recorded replies, in a new location over the stored table."""
    work = new_work_dir(spark, "report")
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, tables_dir))
    pages = read_api_pages(spark, tables_dir)
    return refresh_report(spark, pages, store, os.path.join(work, "tables"), os.path.join(work, "run"))
