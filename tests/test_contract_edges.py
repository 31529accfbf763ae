"""Cases at the edge of the stated rules, with expected values written by hand."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vacancylens.operators import approx, profile, timeseries
from vacancylens.operators.quantiles import exact_quantiles
from vacancylens.plans import analysis
from vacancylens.sources import replies
from vacancylens.sources.store import VacancyStore
from vacancylens.sources.tables import SchemaMismatch, read_vacancy
from vacancylens.streaming import jobs as streaming

DAY = datetime.date(2026, 1, 5)


def test_two_streams_fill_one_store(spark, tiny):
    work = tempfile.mkdtemp(prefix="two-streams-")
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, tiny))
    pages, items = (os.path.join(tiny, f"{t}.parquet") for t in ("api_pages", "vacancy_items"))
    by_page = streaming.ingest_pages_stream(spark, pages, store, os.path.join(work, "pages"))
    alone = VacancyStore(spark, os.path.join(work, "alone"), base=read_vacancy(spark, tiny))
    expected = {r.id for r in streaming.ingest_items_stream(spark, items, alone, os.path.join(work, "only")).collect()}
    expected -= {r.id for r in by_page.collect()}
    by_line = streaming.ingest_items_stream(spark, items, store, os.path.join(work, "items"))
    assert {r.id for r in by_line.collect()} == expected and expected
    before = store.read().count()
    streaming.ingest_items_stream(spark, items, store, os.path.join(work, "items"))
    streaming.ingest_pages_stream(spark, pages, store, os.path.join(work, "pages"))
    assert store.read().count() == before


def test_schedule_names_may_be_anything(spark):
    names = ["Shift", "shift", "a`b", "published_date", "x.y"]
    rows = [(DAY, n) for n in names] + [(DAY + datetime.timedelta(days=1), "Shift")]
    df = spark.createDataFrame(rows, "published_date date, schedule_name string")
    out = timeseries.schedule_dynamics(df).collect()
    assert len(out) == 10
    assert {(r.schedule_name, r.n) for r in out if r.period == DAY} == {(n, 1) for n in names}
    wide = analysis.daily_schedule_wide(df)
    assert wide.columns[6:] == sorted(names)
    assert sorted(sum(r[1:]) for r in wide.collect()) == [1, 5]


def test_bodies_and_ids(spark):
    bodies = [
        ('{"items": []} junk', "malformed"),
        ('{"items": []}, {"items": []}', "malformed"),
        ('{"items": []}]', "malformed"),
        ('{"items": []}] junk', "malformed"),
        ('{"items": []}, 5', "malformed"),
        ('{"items": [], "page": 1, "page": 2}', None),
        ('[{"items": []}]', "malformed"),
        ('{"items": [{"id": 5.0}, {"id": 5}, {"id": "5.0"}, {"id": 123456789012345678901}]}', None),
    ]
    rows = [(i, "t", 1, 200, body) for i, (body, _) in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "request_id long, term string, page int, status int, body string")
    rejects = {r.request_id: r.reason for r in replies.page_rejects(pages).collect()}
    assert rejects == {i: reason for i, (_, reason) in enumerate(bodies) if reason}
    ids = [r.item_id for r in replies.unwrap_items(pages).orderBy("position").collect()]
    assert ids == [None, "5", "5.0", "123456789012345678901"]


def test_decile_on_a_whole_position(spark):
    values = [*range(63), *[63] * 6, *range(69, 91)]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    n = len(values)
    assert exact_quantiles(df, "x", [k / 10 for k in range(11)]) == [float(values[(n - 1) * k // 10]) for k in range(11)]


def test_instants_across_a_clock_change_are_distinct(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
    try:
        # 2014-10-26, when local time 01:30 came twice.
        df = spark.createDataFrame([(1414272600,), (1414276200,)], "s long").select(F.timestamp_seconds("s").alias("at"))
        assert profile.distinct_profile(df).first()["distinct"] == 2
        assert round(approx.approx_distinct(df).first()["distinct_estimate"]) == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_heavy_hitters_keep_large_ids(spark):
    big = 9007199254740993
    df = spark.createDataFrame([(big,)] * 60 + [(None,)] * 30 + [(i,) for i in range(10)], "id long")
    assert [tuple(r) for r in approx.heavy_hitters(df, "id", 0.2).collect()] == [(big, 60)]


def test_a_store_without_a_column_is_refused(spark, tiny):
    folder = tempfile.mkdtemp(prefix="narrow-")
    read_vacancy(spark, tiny).drop("salary_from").write.parquet(os.path.join(folder, "vacancy.parquet"))
    with pytest.raises(SchemaMismatch, match="salary_from"):
        read_vacancy(spark, folder)
