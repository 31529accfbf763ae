"""Labour-market analyses by currency, employer, role and job, beyond those of the city map."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancylens.functions.convert import json_integer_or_text, variant_at, variant_kind
from vacancylens.functions.prefix import running_total
from vacancylens.operators.grid import HEATMAP_BOX
from vacancylens.operators.histogram import equal_width_histogram
from vacancylens.operators.ranking import scalar
from vacancylens.plans.analysis import metro_station_markers
from vacancylens.session import spread
from vacancylens.sources import replies
from vacancylens.sources.tables import read_api_pages, read_vacancy, read_vacancy_items

CURRENCY_BUCKETS = 75
# Seconds by which the collector's local time is ahead of UTC.
LOCAL_OFFSET = 3 * 3600
EARTH_RADIUS_KM = 6371.0
# Vacancies whose distances to all stations are held at a time.
POINTS_TOGETHER = 2000
# The currency in which salaries of different roles are compared.
HOME_CURRENCY = "RUR"


def salary_by_currency_histogram(vacancy: DataFrame, buckets: int = CURRENCY_BUCKETS) -> DataFrame:
    """Equal-width salary histogram per currency, each over its own range; a null currency is its own group."""
    return equal_width_histogram(vacancy, "salary_from", buckets, ("salary_currency",))


def employer_schedule_mix(vacancy: DataFrame) -> DataFrame:
    """Share of each work schedule among an employer's vacancies, beside its share of the whole market."""
    pairs = vacancy.groupBy("employer_id", "schedule_name").agg(F.count(F.lit(1)).alias("n"))
    total = scalar(vacancy, F.count(F.lit(1)))
    market = vacancy.groupBy(F.col("schedule_name").alias("market_schedule")).agg(
        (F.count(F.lit(1)) / F.lit(total)).alias("market_share")
    )
    # An employer has at most one row per schedule here, so its window stays small.
    counted = pairs.withColumn("vacancies", F.sum("n").over(Window.partitionBy("employer_id")))
    return counted.join(market, F.col("schedule_name").eqNullSafe(F.col("market_schedule"))).select(
        "employer_id", "schedule_name", "n", "vacancies", (F.col("n") / F.col("vacancies")).alias("share"), "market_share"
    )


def role_demand(items: DataFrame) -> DataFrame:
    """Per professional role: vacancies, their share, hiring employers and the median salary in roubles.

    The first saved line of a vacancy speaks for it.  It counts once for each of its roles; vacancies
    without any form the role null.
    """
    firsts = items.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by(
            F.struct(
                F.col("professional_roles.name").alias("roles"),
                F.col("employer.id").alias("employer"),
                F.when(F.col("salary.currency") == HOME_CURRENCY, F.col("salary.from")).alias("salary"),
            ),
            "line_id",
        ).alias("v")
    )
    total = scalar(items, F.count_distinct("id"))
    names = F.array_distinct(F.array_compact("v.roles"))
    per = firsts.select(F.explode_outer(names).alias("role"), "v.employer", "v.salary").groupBy("role")
    return per.agg(
        F.count(F.lit(1)).alias("vacancies"),
        (F.count(F.lit(1)) / F.lit(total)).alias("share"),
        F.count_distinct("employer").alias("employers"),
        F.count("salary").alias("salaried"),
        F.median("salary").alias("median_salary"),
    )


def repeated_postings(vacancy: DataFrame) -> DataFrame:
    """Jobs (employer, title, city) posted under two or more ids, and the days they span.

    Titles are compared without regard to case and spacing, cities exactly.
    """
    title = F.trim(F.regexp_replace(F.lower("name"), r"[ \t\r\n]+", " "))
    per_job = vacancy.groupBy("employer_id", title.alias("title"), "address_city").agg(
        F.count_distinct("id").alias("postings"),
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
    )
    return per_job.where(F.col("postings") >= 2)


# ---------------------------------------------------------------------------
# Vacancies on offer


def local_date(moment: Column) -> Column:
    """The day of an instant at the collector's offset, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor((F.unix_seconds(moment) + LOCAL_OFFSET) / 86400).cast("int"))


def open_vacancy_stock(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Per calendar day: the vacancies on offer, and those first and last seen on it.

    A vacancy is on offer from the first to the last day on which a recorded reply or a saved item shows
    it, also on days between on which no search returned it.
    """
    value = variant_at(F.col("item"), "$.id")
    shown = replies.explode_items(spread(pages), ("fetched_at",)).select(
        json_integer_or_text(value, variant_kind(value)).alias("id"), "fetched_at"
    )
    sightings = shown.unionByName(items.select(F.col("id").cast("string"), "fetched_at")).where("id is not null")
    spans = sightings.select("id", local_date(F.col("fetched_at")).alias("day")).groupBy("id").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    ends = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("appeared"), F.lit(0).alias("vanished")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("appeared"), F.lit(1).alias("vanished")),
    )
    changes = spans.select(F.inline(ends)).groupBy("day").agg(F.sum("appeared").alias("appeared"), F.sum("vanished").alias("vanished"))
    # From here on there is one row per calendar day.
    days = changes.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    every = days.select(F.explode(F.sequence("a", "b")).alias("day")).join(changes, "day", "left").na.fill(0)
    keyed = every.select("*", F.unix_date("day").alias("_day"), (F.col("appeared") - F.col("vanished")).alias("_more"))
    return running_total(keyed, "_day", "_more", "_left").select(
        "day", (F.col("_left") + F.col("vanished")).alias("open"), "appeared", "vanished"
    )


# ---------------------------------------------------------------------------
# Nearest stations


def great_circle_km(lat: np.ndarray, lng: np.ndarray, to_lat: np.ndarray, to_lng: np.ndarray) -> np.ndarray:
    """Distances on a sphere between every point and every goal: one row per point."""
    lat, lng, to_lat, to_lng = (np.radians(v) for v in (lat[:, None], lng[:, None], to_lat, to_lng))
    half = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lng - lng) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def station_catchment(vacancy: DataFrame) -> DataFrame:
    """Per city metro station: the vacancies on the map that lie nearest to it, and their mean distance.

    ``unnamed`` counts those that name no station themselves.  Of equally near stations the first by name
    gets the vacancy.  The stations, one row each, pass through the driver to every task.
    """
    markers = metro_station_markers(vacancy).select("station", "lat", "lng")
    stations = sorted(markers.collect())
    if not stations:
        return markers.select(
            "station", F.lit(0).cast("long").alias("vacancies"), F.lit(0).cast("long").alias("unnamed"), F.lit(None).cast("double").alias("mean_km")
        )
    names = [r.station for r in stations]
    lats, lngs = (np.array([r[c] for r in stations]) for c in ("lat", "lng"))

    @F.pandas_udf("station int, km double")
    def nearest(lat: pd.Series, lng: pd.Series) -> pd.DataFrame:
        best, km = [np.empty(0, int)], [np.empty(0)]
        for start in range(0, len(lat), POINTS_TOGETHER):
            part = slice(start, start + POINTS_TOGETHER)
            distances = great_circle_km(lat.to_numpy()[part], lng.to_numpy()[part], lats, lngs)
            best.append(distances.argmin(1))
            km.append(distances.min(1))
        return pd.DataFrame({"station": np.concatenate(best), "km": np.concatenate(km)})

    on_map = vacancy.where(HEATMAP_BOX.contains(F.col("address_lat"), F.col("address_lng")))
    assigned = on_map.select(nearest("address_lat", "address_lng").alias("n"), F.col("address_metro_station_name").isNull().alias("unnamed"))
    counted = assigned.groupBy("n.station").agg(
        F.count(F.lit(1)).alias("vacancies"), F.count_if("unnamed").alias("unnamed"), F.avg("n.km").alias("mean_km")
    )
    listed = vacancy.sparkSession.createDataFrame(list(enumerate(names)), "index int, name string")
    return listed.join(counted, listed["index"] == counted["station"], "left").select(
        F.col("name").alias("station"),
        F.coalesce("vacancies", F.lit(0)).cast("long").alias("vacancies"),
        F.coalesce("unnamed", F.lit(0)).cast("long").alias("unnamed"),
        "mean_km",
    )


def salary_by_currency_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary histograms of the store, one per currency."""
    return salary_by_currency_histogram(read_vacancy(spark, tables_dir))


def employer_schedule_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work schedules of each employer in the store against the whole market."""
    return employer_schedule_mix(read_vacancy(spark, tables_dir))


def role_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand by professional role, from the saved search items."""
    return role_demand(read_vacancy_items(spark, tables_dir))


def repeated_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs that the store holds under several ids."""
    return repeated_postings(read_vacancy(spark, tables_dir))


def open_vacancy_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies on offer per day, from the recorded replies and the saved items."""
    return open_vacancy_stock(read_api_pages(spark, tables_dir), read_vacancy_items(spark, tables_dir))


def station_catchment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored vacancies of the map by their nearest metro station."""
    return station_catchment(read_vacancy(spark, tables_dir))
