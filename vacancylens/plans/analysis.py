"""Labour-demand analyses of the vacancy store.

Each analysis is a ``DataFrame -> DataFrame`` function of the store, plus a
``*_job(spark, tables_dir)`` that reads the store from a tables folder and
runs it.  All counts include repeated inserts ("repeats count") and compare
text exactly, as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators import grid, histogram, ids, ranking, timeseries
from vacancylens.operators.grid import Box
from vacancylens.schema import HOME_AREA, HOME_CITY
from vacancylens.sources.tables import read_vacancy

# Segments of the urban and suburban salary comparison.
URBAN_CORE = Box(lat_lo=59.5, lat_hi=60.3, lng_lo=30.2, lng_hi=30.5)
SUBURBAN_BOX = Box(lat_lo=58.0, lat_hi=61.0, lng_lo=29.0, lng_hi=31.0)
URBAN_BUCKETS = 75
SUBURBAN_BUCKETS = 35
TOP_K = 70
SALARY_BUCKETS = 75
SCHEDULE_BUCKETS = 35
# Column names of the wide daily schedule table, by schedule name.
SCHEDULE_COLUMNS = (
    ("Вахтовый метод", "fly_in_fly_out"),
    ("Гибкий график", "flexible_schedule"),
    ("Полный день", "full_day"),
    ("Сменный график", "shift_schedule"),
    ("Удаленная работа", "remote_work"),
)


def in_city(city: str = HOME_CITY):
    return F.col("address_city") == F.lit(city)


# ---------------------------------------------------------------------------
# Map grid


def salary_heatmap(vacancy: DataFrame) -> DataFrame:
    """Vacancies and mean offered salary in each cell of the city map grid (all 406 cells)."""
    return grid.salary_grid(vacancy)


def heatmap_cell_rows(vacancy: DataFrame) -> DataFrame:
    """Each vacancy inside the map box with its grid cell, for joins and drill-down."""
    return grid.assign_cells(vacancy.select("id", "address_lat", "address_lng", "salary_from")).select(
        "id", "lat_idx", "lng_idx", "salary_from"
    )


# ---------------------------------------------------------------------------
# Schedules over time


def daily_schedule_counts(vacancy: DataFrame) -> DataFrame:
    """Vacancies per publication day and work schedule, over all cities, by day."""
    return timeseries.period_counts(vacancy, "published_date", "schedule_name").orderBy("published_date")


def daily_schedule_share(vacancy: DataFrame) -> DataFrame:
    """Each schedule's fraction of the vacancies published on each day (observed pairs only)."""
    counts = timeseries.period_counts(vacancy, "published_date", "schedule_name")
    return timeseries.with_share(counts, "published_date")


def daily_schedule_wide(vacancy: DataFrame) -> DataFrame:
    """One row per day, one count column per schedule, zeros filled; unknown schedules add columns."""
    counts = timeseries.period_counts(vacancy, "published_date", "schedule_name")
    known = [name for name, _ in SCHEDULE_COLUMNS]
    others = [c for c in timeseries.observed_categories(counts, "schedule_name") if c not in known]
    columns = dict(SCHEDULE_COLUMNS) | {name: name for name in others}
    return timeseries.wide_counts(counts.withColumnRenamed("schedule_name", "category"), "published_date", columns)


def schedule_dynamics(vacancy: DataFrame) -> DataFrame:
    """Daily schedule shares over all cities, smoothed over four dates and stacked."""
    return timeseries.schedule_dynamics(vacancy)


def schedule_dynamics_city(vacancy: DataFrame, city: str = HOME_CITY) -> DataFrame:
    """Schedule shares over time for one city, smoothed and stacked."""
    return timeseries.schedule_dynamics(vacancy.where(in_city(city)))


def daily_city_counts(vacancy: DataFrame) -> DataFrame:
    """Vacancies per publication day and city; a null city forms its own group."""
    return vacancy.groupBy("published_date", "address_city").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Salary distributions


def urban_suburban_salaries(vacancy: DataFrame, exclude_core: bool = False) -> DataFrame:
    """Salary histograms of the city core (75 buckets) and the surrounding towns (35 buckets).

    The suburban segment keeps towns of the area other than the city inside the
    outer box.  As originally specified it leaves out only points on the core's
    eastern meridian; ``exclude_core`` leaves out the whole core box instead.
    """
    lat, lng = F.col("address_lat"), F.col("address_lng")
    if exclude_core:
        outside = (lng < URBAN_CORE.lng_lo) | (lng > URBAN_CORE.lng_hi) | (lat < URBAN_CORE.lat_lo) | (lat > URBAN_CORE.lat_hi)
    else:
        outside = (lng != F.lit(URBAN_CORE.lng_hi)) | (lat < URBAN_CORE.lat_lo) | (lat > URBAN_CORE.lat_hi)
    segment = F.when(in_city(), F.when(URBAN_CORE.contains(lat, lng), F.lit("urban"))).when(outside, F.lit("suburban"))
    # The outer box holds the core as well: area and box are filtered while the store is read.
    near = vacancy.where(
        (F.col("area_id") == F.lit(HOME_AREA)) & F.col("address_city").isNotNull() & SUBURBAN_BOX.contains(lat, lng)
    )
    tagged = near.select(segment.alias("segment"), "salary_from").where(F.col("segment").isNotNull())
    buckets = F.when(F.col("segment") == "urban", F.lit(URBAN_BUCKETS)).otherwise(F.lit(SUBURBAN_BUCKETS))
    return histogram.equal_width_histogram(tagged, "salary_from", buckets, ("segment",))


def salary_histogram(vacancy: DataFrame, buckets: int = SALARY_BUCKETS) -> DataFrame:
    """Equal-width histogram of the offered lower salary bound over the whole store."""
    return histogram.equal_width_histogram(vacancy, "salary_from", buckets)


def salary_histogram_by_schedule(vacancy: DataFrame, buckets: int = SCHEDULE_BUCKETS) -> DataFrame:
    """Equal-width salary histogram per work schedule, each over its own range."""
    return histogram.equal_width_histogram(
        vacancy.where(F.col("schedule_name").isNotNull()), "salary_from", buckets, ("schedule_name",)
    )


def schedule_salary_bands(vacancy: DataFrame) -> DataFrame:
    """Per work schedule: vacancies, the share stating a lower salary bound, and the mean offered band.

    Means are over rows stating that bound, all currencies as stored; a null
    schedule forms its own group.
    """
    per = vacancy.groupBy("schedule_name").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count("salary_from").alias("with_from"),
        F.avg("salary_from").alias("mean_from"),
        F.avg("salary_to").alias("mean_to"),
    )
    return per.select(
        "schedule_name",
        F.col("vacancies").cast("bigint"),
        F.col("with_from").cast("bigint"),
        (F.col("with_from") / F.col("vacancies")).alias("salaried_share"),
        "mean_from",
        "mean_to",
    )


def currency_mix(vacancy: DataFrame) -> DataFrame:
    """How stored salaries split by currency; a null currency is its own group."""
    per = vacancy.groupBy("salary_currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("salary_from").alias("with_from"),
        F.min("salary_from").alias("min_from"),
        F.max("salary_from").alias("max_from"),
    )
    total = ranking.scalar(vacancy, F.count(F.lit(1)))
    return per.select(
        "salary_currency",
        F.col("rows").cast("bigint"),
        (F.col("rows") / F.lit(total)).alias("share"),
        F.col("with_from").cast("bigint"),
        "min_from",
        "max_from",
    )


# ---------------------------------------------------------------------------
# Metro stations, employers, titles


def station_counts(vacancy: DataFrame) -> DataFrame:
    """Vacancies per metro station name across all cities."""
    return ranking.value_counts(vacancy, "address_metro_station_name", "metro_station", "amount")


def city_station_rows(vacancy: DataFrame, city: str = HOME_CITY) -> DataFrame:
    return vacancy.where(in_city(city) & F.col("address_metro_station_name").isNotNull())


def top_metro_stations(vacancy: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` city stations with most vacancies, ties by name in code-point order."""
    counts = ranking.value_counts(city_station_rows(vacancy), "address_metro_station_name", "metro_station", "amount")
    return ranking.top_k(counts, k, F.col("amount").desc(), F.col("metro_station").asc())


def metro_station_markers(vacancy: DataFrame) -> DataFrame:
    """Per city station: vacancies, and the station position of its lowest-id row."""
    rows = city_station_rows(vacancy).where(
        F.col("address_metro_lat").isNotNull() & F.col("address_metro_lng").isNotNull()
    )
    per = rows.groupBy("address_metro_station_name").agg(
        F.count(F.lit(1)).alias("amount"),
        # Lowest id first; among rows of that id, the smallest position, so the pick is repeatable.
        F.min_by(
            F.struct("address_metro_lat", "address_metro_lng"),
            F.struct("id", "address_metro_lat", "address_metro_lng"),
        ).alias("pos"),
    )
    return per.select(
        F.col("address_metro_station_name").alias("station"),
        F.col("amount").cast("bigint"),
        F.col("pos.address_metro_lat").alias("lat"),
        F.col("pos.address_metro_lng").alias("lng"),
    )


def station_salary_summary(vacancy: DataFrame) -> DataFrame:
    """Per city station: vacancies, those stating a salary, and their mean lower bound."""
    per = city_station_rows(vacancy).groupBy("address_metro_station_name").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count("salary_from").alias("salaried"),
        F.avg("salary_from").alias("mean_salary"),
    )
    return per.select(
        F.col("address_metro_station_name").alias("station"),
        F.col("vacancies").cast("bigint"),
        F.col("salaried").cast("bigint"),
        "mean_salary",
    )


def metro_line_counts(vacancy: DataFrame) -> DataFrame:
    """Per city metro line: vacancies, stations with vacancies, and the line's usual name."""
    rows = vacancy.where(in_city() & F.col("address_metro_line_id").isNotNull()).select(
        "address_metro_line_id", "address_metro_line_name", "address_metro_station_name"
    )
    per = rows.groupBy("address_metro_line_id").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count_distinct("address_metro_station_name").alias("stations"),
    )
    names = ranking.most_frequent(rows, ["address_metro_line_id"], "address_metro_line_name", "line_name")
    return per.join(names, "address_metro_line_id", "left").select(
        F.col("address_metro_line_id").alias("line_id"),
        "line_name",
        F.col("vacancies").cast("bigint"),
        F.col("stations").cast("bigint"),
    )


def top_employers(vacancy: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` employers with most vacancies (ties to the lower id), with their usual name.

    Names are looked up only for the chosen employers: the top list (at most
    ``k`` rows) is broadcast and semi-joined onto the store.
    """
    rows = vacancy.where(F.col("employer_id").isNotNull())
    counts = rows.groupBy("employer_id").agg(F.count(F.lit(1)).alias("vacancies"))
    top = ranking.top_k(counts, k, F.col("vacancies").desc(), F.col("employer_id").asc())
    chosen = rows.select("employer_id", "employer_name").join(F.broadcast(top.select("employer_id")), "employer_id", "left_semi")
    names = ranking.most_frequent(chosen, ["employer_id"], "employer_name", "employer_name")
    return top.join(names, "employer_id", "left").select(
        "employer_id", "employer_name", F.col("vacancies").cast("bigint")
    )


def top_titles(vacancy: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent titles, compared exactly, with their share of titled rows."""
    counts = ranking.value_counts(vacancy, "name", "name", "rows")
    total = ranking.scalar(vacancy, F.count("name"))
    top = ranking.top_k(counts, k, F.col("rows").desc(), F.col("name").asc())
    return top.select("name", F.col("rows").cast("bigint"), (F.col("rows") / F.lit(total)).alias("share"))


# ---------------------------------------------------------------------------
# Store key health


def stored_id_count(vacancy: DataFrame) -> DataFrame:
    return ids.id_counts(vacancy)


def duplicate_stored_ids(vacancy: DataFrame) -> DataFrame:
    return ids.repeated_ids(vacancy)


def complete_vacancies(vacancy: DataFrame) -> DataFrame:
    return ids.complete_rows(vacancy)


# ---------------------------------------------------------------------------
# Jobs over a tables folder


def _job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_vacancy(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"Read the store from ``tables_dir`` and run :func:`{fn.__name__}`."
    return job


salary_heatmap_job = _job(salary_heatmap)
heatmap_cell_rows_job = _job(heatmap_cell_rows)
daily_schedule_counts_job = _job(daily_schedule_counts)
daily_schedule_share_job = _job(daily_schedule_share)
daily_schedule_wide_job = _job(daily_schedule_wide)
schedule_dynamics_job = _job(schedule_dynamics)
schedule_dynamics_city_job = _job(schedule_dynamics_city)
daily_city_counts_job = _job(daily_city_counts)
urban_suburban_salaries_job = _job(urban_suburban_salaries)
salary_histogram_job = _job(salary_histogram)
salary_histogram_by_schedule_job = _job(salary_histogram_by_schedule)
currency_mix_job = _job(currency_mix)
schedule_salary_bands_job = _job(schedule_salary_bands)
station_counts_job = _job(station_counts)
top_metro_stations_job = _job(top_metro_stations)
metro_station_markers_job = _job(metro_station_markers)
station_salary_summary_job = _job(station_salary_summary)
metro_line_counts_job = _job(metro_line_counts)
top_employers_job = _job(top_employers)
top_titles_job = _job(top_titles)
stored_id_count_job = _job(stored_id_count)
duplicate_stored_ids_job = _job(duplicate_stored_ids)
complete_vacancies_job = _job(complete_vacancies)


def urban_suburban_exclude_core_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urban and suburban salary histograms with the whole core box left out of the suburbs."""
    return urban_suburban_salaries(read_vacancy(spark, tables_dir), exclude_core=True)
