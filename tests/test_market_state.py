"""Stock, catchment, stale columns and the report refresh against plain Python over whole tables."""

import datetime
import math
import os
from collections import Counter, defaultdict

import pytest

from vacancylens.operators.grid import HEATMAP_BOX
from vacancylens.plans import analysis, market, report, upkeep
from vacancylens.schema import VACANCY_COLUMNS
from vacancylens.sources import replies
from vacancylens.sources.store import VacancyStore
from vacancylens.sources.tables import read_api_pages, read_vacancy, read_vacancy_items


@pytest.fixture(params=["tiny", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_stock_equals_a_count_by_day(spark, tables):
    pages, items = read_api_pages(spark, tables), read_vacancy_items(spark, tables)
    fetched = {r.request_id: r.fetched_at for r in pages.collect()}
    seen = defaultdict(list)
    for r in replies.unwrap_items(pages).collect():
        seen[r.item_id].append(fetched[r.request_id])
    for r in items.select("id", "fetched_at").collect():
        seen[r.id].append(r.fetched_at)
    seen.pop(None, None)
    local = datetime.timedelta(hours=3)
    spans = [((min(times) + local).date(), (max(times) + local).date()) for times in seen.values()]
    found = {r.day: (r.open, r.appeared, r.vanished) for r in market.open_vacancy_stock(pages, items).collect()}
    day, last = min(a for a, _ in spans), max(b for _, b in spans)
    assert len(found) == (last - day).days + 1
    while day <= last:
        assert found[day] == (sum(a <= day <= b for a, b in spans), sum(a == day for a, _ in spans), sum(b == day for _, b in spans))
        day += datetime.timedelta(days=1)
    assert market.open_vacancy_stock(pages.limit(0), items.limit(0)).count() == 0


def test_catchment_equals_the_nearest_station_of_each_row(spark, tables):
    vacancy = read_vacancy(spark, tables)
    stations = sorted((r.station, math.radians(r.lat), math.radians(r.lng)) for r in analysis.metro_station_markers(vacancy).collect())
    want = {name: [0, 0, []] for name, _, _ in stations}
    columns = ("address_lat", "address_lng", "address_metro_station_name")
    for lat, lng, named in vacancy.where(HEATMAP_BOX.contains(vacancy.address_lat, vacancy.address_lng)).select(*columns).collect():
        a, b = math.radians(lat), math.radians(lng)
        distances = [
            2 * 6371 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))
            for _, c, d in stations
        ]
        km = min(distances)
        entry = want[stations[distances.index(km)][0]]
        entry[0], entry[1] = entry[0] + 1, entry[1] + (named is None)
        entry[2].append(km)
    found = market.station_catchment(vacancy).collect()
    assert len(found) == len(want)
    for r in found:
        vacancies, unnamed, kms = want[r.station]
        assert (r.vacancies, r.unnamed) == (vacancies, unnamed)
        assert r.mean_km == (pytest.approx(sum(kms) / vacancies) if kms else None)
    assert market.station_catchment(vacancy.limit(0)).count() == 0


def test_stale_columns_equal_a_comparison_row_by_row(spark, tables, tmp_path):
    pages, vacancy = read_api_pages(spark, tables), read_vacancy(spark, tables)
    versions = replies.parse_page_items(pages, ("fetched_at", "request_id")).collect()
    latest = {r.id: r for r in sorted(versions, key=lambda r: (r.fetched_at, r.request_id, r.position))}
    stored = defaultdict(list)
    for r in vacancy.collect():
        stored[r.id].append(r)
    both = latest.keys() & stored.keys()
    changed, emptied = Counter(), Counter()
    for i in both:
        for c in VACANCY_COLUMNS:
            if latest[i][c] not in [r[c] for r in stored[i]]:
                changed[c] += 1
                emptied[c] += latest[i][c] is None
    found = upkeep.stale_columns(pages, vacancy, str(tmp_path / "work")).collect()
    want = {(c, len(both), changed[c], emptied[c]) for c in VACANCY_COLUMNS if c != "id"}
    assert {tuple(r) for r in found} == want and len(found) == 66


def test_a_refreshed_store_has_no_stale_column(spark, tiny, tmp_path):
    pages, vacancy = read_api_pages(spark, tiny), read_vacancy(spark, tiny)
    upkeep.refresh_stored_vacancies(pages, vacancy, str(tmp_path / "store"), str(tmp_path / "a")).count()
    fresh = spark.read.parquet(str(tmp_path / "store"))
    assert {r.changed for r in upkeep.stale_columns(pages, fresh, str(tmp_path / "b")).collect()} == {0}


def test_report_counts_the_grown_store_and_a_second_run_changes_nothing(spark, tiny, tmp_path):
    pages = read_api_pages(spark, tiny)
    store = VacancyStore(spark, str(tmp_path / "store"), base=read_vacancy(spark, tiny))
    runs = []
    for run in ("first", "second"):
        location = str(tmp_path / run)
        done = report.refresh_report(spark, pages, store, os.path.join(location, "tables"), os.path.join(location, "run"))
        runs.append({tuple(r) for r in done.collect()})
    assert runs[0] == runs[1] and len(runs[0]) == 5
    grown = store.read()
    assert grown.count() > read_vacancy(spark, tiny).count()
    for name, rows, counted in runs[0]:
        analysed, column = report.REPORTS[name]
        values = [r[column] for r in analysed(grown).collect()]
        assert (len(values), sum(values)) == (rows, counted), name
