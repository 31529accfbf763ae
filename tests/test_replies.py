"""Reply parsing: page judgement, item conversion rules and quarantine reasons."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from vacancylens.schema import API_PAGES_SCHEMA, STRING, VACANCY_FIELDS
from vacancylens.sources import replies
from vacancylens.sources.tables import read_api_pages

T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)

# Made-up reply items for the test, shaped like the search service's.
SAMPLE = {
    "id": "101",
    "premium": False,
    "name": "Аналитик",
    "area": {"id": "2", "name": "Санкт-Петербург"},
    "salary": {"from": 60000, "to": None, "gross": True, "currency": "RUR"},
    "address": {
        "city": "Санкт-Петербург",
        "lat": 59.93,
        "lng": 30.36,
        "metro": {"station_name": "station_01", "lat": 59.931, "lng": 30.361},
    },
    "department": None,
    "published_at": "2022-01-30T01:30:00+0300",
    "employer": {"id": "7", "name": "employer_7", "logo_urls": {"240": "logo.png"}},
    "schedule": {"id": "full", "name": "Полный день"},
    "working_days": [{"id": "sat"}, {"id": "sun"}],
    "undeclared": 1,
}


def pages_df(spark, rows):
    data = [(i, "term", 2, i + 1, status, T0, body) for i, (status, body) in enumerate(rows)]
    return spark.createDataFrame(data, API_PAGES_SCHEMA)


def body(*items):
    return json.dumps({"items": list(items)}, ensure_ascii=False)


def test_page_reasons(spark):
    pages = pages_df(
        spark,
        [
            (400, body(SAMPLE)),
            (200, None),
            (200, '{"items": [{"id": "1"'),
            (200, "[1, 2]"),
            (200, '{"errors": []}'),
            (200, '{"items": {"id": "1"}}'),
            (200, '{"items": []}'),
            (200, body(SAMPLE)),
        ],
    )
    got = {r.request_id: r.reason for r in replies.page_rejects(pages).collect()}
    assert got == {0: "status", 1: "malformed", 2: "malformed", 3: "malformed", 4: "no_items", 5: "no_items"}


def test_sample_item_converts(spark):
    rows = replies.parse_page_items(pages_df(spark, [(200, body(SAMPLE))])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.id, r.premium, r.area_id, r.salary_gross, r.department_id) == (101, 0, 2, 1, None)
    assert r.published_at == datetime.datetime(2022, 1, 29, 22, 30, 0)
    assert r.published_date == datetime.date(2022, 1, 30)
    assert r.employer_logo_urls_240 == "logo.png"
    assert r.address_metro_station_name == "station_01"


@pytest.mark.parametrize(
    "value,expected",
    [("12", 12), (True, 1), (-12.7, -12), (" 7 ", 7), ("+5", 5), ("12.7", None), ("50 000", None), ({"a": 1}, None)],
)
def test_bigint_rule(spark, value, expected):
    item = dict(SAMPLE, salary={"from": value})
    conv = replies.converted_page_items(pages_df(spark, [(200, body(item))])).first()
    assert conv.salary_from == expected
    violated = [v.column for v in conv.violations]
    assert ("salary_from" in violated) == (expected is None)


@pytest.mark.parametrize(
    "value,expected",
    [("59.5", 59.5), (59, 59.0), (".5", 0.5), (True, None), ("NaN", None), ("5.5d", None), ("x", None)],
)
def test_double_rule(spark, value, expected):
    item = dict(SAMPLE, address={"lat": value})
    conv = replies.converted_page_items(pages_df(spark, [(200, body(item))])).first()
    assert conv.address_lat == expected
    assert ("address_lat" in [v.column for v in conv.violations]) == (expected is None)


@pytest.mark.parametrize(
    "text,instant",
    [
        ("2022-01-30T01:30:00+0300", datetime.datetime(2022, 1, 29, 22, 30)),
        ("2022-01-30T01:30:00+03:00", datetime.datetime(2022, 1, 29, 22, 30)),
        ("2022-01-30T01:30:00-0100", datetime.datetime(2022, 1, 30, 2, 30)),
        ("2022-01-30", None),
        ("2022-02-30T01:30:00+0300", None),
        ("2022-01-30T01:30:00Z", None),
        ("2022-01-30T01:30:00", None),
    ],
)
def test_timestamp_rule(spark, text, instant):
    item = dict(SAMPLE, published_at=text)
    pages = pages_df(spark, [(200, body(item))])
    t = replies.publication_times(pages).first()
    assert t.raw == text
    assert t.published_at == instant
    assert (t.published_date is None) == (instant is None)


def test_string_rule_and_raw_text(spark):
    item = dict(SAMPLE, name=12.5, employer={"id": "x7", "name": True})
    conv = replies.converted_page_items(pages_df(spark, [(200, body(item))])).first()
    assert conv.name == "12.5"
    assert conv.employer_name == "true"
    assert [(v.column, v.raw) for v in conv.violations] == [("employer_id", "x7")]


def test_all_texts_of_an_item_are_read_in_one_pass(spark):
    items = replies.explode_items(pages_df(spark, [(200, body(SAMPLE, dict(SAMPLE, employer="x", name={"a": 1})))]))
    texts = tuple(f.name for f in VACANCY_FIELDS if f.type == STRING)
    converted = replies.convert_items(items, ("position",), columns=texts)
    plan = converted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_variant_get(item") == 1
    first, second = converted.orderBy("position").collect()
    assert (first.employer_name, first.has_id, first.violations) == ("employer_7", True, [])
    assert (second.employer_name, second.name, second.violations) == (None, '{"a":1}', [])


def test_item_reasons_and_ids(spark):
    items = [
        SAMPLE,
        dict(SAMPLE, id=None),
        {k: v for k, v in SAMPLE.items() if k != "id"},
        dict(SAMPLE, id=202),
        dict(SAMPLE, id=2.5),
        dict(SAMPLE, published_at="2022-01-30"),
    ]
    pages = pages_df(spark, [(200, body(*items))])
    rejects = {r.position: (r.reason, r.item_id) for r in replies.item_rejects(pages).collect()}
    # A JSON number id converts by truncation (2.5 gives 2), though it is no integer item id.
    assert rejects == {1: ("no_id", None), 2: ("no_id", None), 5: ("bad_value", "101")}
    unwrapped = {r.position: r.item_id for r in replies.unwrap_items(pages).collect()}
    assert unwrapped[0] == "101" and unwrapped[3] == "202" and unwrapped[4] is None
    valid = sorted(r.id for r in replies.parse_page_items(pages).collect())
    assert valid == [2, 101, 202]


def test_items_split_into_rejects_and_valid(spark, sf001, odd):
    for tables in (sf001, odd):
        pages = read_api_pages(spark, tables)
        total = replies.explode_items(pages).count()
        assert total == replies.item_rejects(pages).count() + replies.parse_page_items(pages).count()
        per_page = replies.unwrap_items(pages).groupBy("request_id").count()
        lengths = replies.usable_pages(pages).select("request_id", F.size("items").alias("n"))
        mismatched = lengths.join(per_page, "request_id", "left").where(F.coalesce("count", F.lit(0)) != F.col("n"))
        assert mismatched.count() == 0
