"""Sweeps, strict ingest, recovery and refresh against plain Python over replies made up for the tests."""

import json
from datetime import datetime

import pytest

from vacancylens.plans import ingest, sweeps, upkeep
from vacancylens.schema import API_PAGES_SCHEMA, VACANCY_SCHEMA
from vacancylens.sources import replies as converter
from vacancylens.sources.store import VacancyStore

DAY = "2026-02-03T10:00:00+0300"


def item(id_, **fields):
    return {"id": str(id_), "name": f"job {id_}", "published_at": DAY} | fields


def replies(spark, rows):
    """Replies from (request_id, term, page, items or raw body), fetched one after another."""
    data = [
        (r, term, 2, page, 200, datetime(2026, 2, 4, 0, 0, r), body if isinstance(body, str) else json.dumps({"items": body}))
        for r, term, page, body in rows
    ]
    return spark.createDataFrame(data, API_PAGES_SCHEMA)


def stored(spark, *rows):
    filled = [tuple({"id": i, "name": n}.get(f) for f in VACANCY_SCHEMA.fieldNames()) for i, n in rows]
    return spark.createDataFrame(filled, VACANCY_SCHEMA)


def test_sweep_stops_terms_and_keeps_the_first_line(spark, tmp_path):
    terms = spark.createDataFrame([(1, " a\t"), (2, ""), (3, "b"), (4, "a"), (5, "never answered")], "line_no long, term string")
    bodies = [
        ("a", 1, [item(1), item(2)]), ("a", 2, []), ("a", 3, [item(9)]),
        ("b", 1, [item(2), item(3), {"name": "no id"}]), ("b", 2, [item(4)]), ("b", 4, [item(8)]), ("b", 0, [item(7)]),
    ]
    answers = spark.createDataFrame(
        [(i, t, p, 200, json.dumps({"items": b})) for i, (t, p, b) in enumerate(bodies)],
        "reply_id long, term string, page int, status int, body string",
    )
    store = VacancyStore(spark, str(tmp_path / "store"), base=stored(spark, (1, "old")))
    result = sweeps.collection_sweep(spark, terms, answers, store, str(tmp_path / "first"))
    got = {(r["id"], r["line_no"], r["page"], r["position"]) for r in result.appended.collect()}
    assert got == {(2, 1, 1, 1), (3, 3, 1, 1), (4, 3, 2, 0)}
    assert result.metrics == {"received": 6, "duplicate": 2, "written": 3}
    assert sweeps.collection_sweep(spark, terms, answers, store, str(tmp_path / "again")).metrics["written"] == 0


def test_term_cover_is_whole_and_minimal(spark, tmp_path):
    found = {"a": {1, 2}, "b": {2, 3}, "c": {3, 4}, "d": {4, 1}, "e": {5, 1}, "f": {5, 2, 3}, "g": {6}, "none": set()}
    pages = replies(spark, [(n, f" {t}\r", 1, [item(i) for i in ids]) for n, (t, ids) in enumerate(found.items())])
    rows = {r["term"]: r for r in sweeps.sweep_term_cover(pages, str(tmp_path)).collect()}
    assert {t: r["vacancies"] for t, r in rows.items()} == {t: len(v) for t, v in found.items()}
    assert {t: r["exclusive"] for t, r in rows.items() if r["exclusive"]} == {"g": 1}
    kept = [t for t, r in rows.items() if r["keep"]]
    everything = set().union(*found.values())
    assert set().union(*(found[t] for t in kept)) == everything
    for left_out in kept:
        assert set().union(*(found[t] for t in kept if t != left_out)) != everything


def test_strict_ingest_names_the_first_fault_and_stores_nothing(spark, tmp_path):
    store = VacancyStore(spark, str(tmp_path / "store"), base=stored(spark, (1, "old")))
    bad = replies(spark, [(3, "a", 1, "{"), (2, "a", 1, [item(5), item(6, salary={"from": "much"})])])
    with pytest.raises(upkeep.IngestFault) as fault:
        upkeep.ingest_strictly(spark, bad, store, str(tmp_path / "bad"))
    assert (fault.value.faults, fault.value.request_id, fault.value.position, fault.value.reason) == (2, 2, 1, "bad_value")
    assert store.read().count() == 1
    good = replies(spark, [(1, "a", 1, [item(1), item(5)])])
    assert upkeep.ingest_strictly(spark, good, store, str(tmp_path / "good")).metrics["written"] == 1
    assert store.read().count() == 2


def test_recovery_uses_the_callers_converters_for_their_columns_only(spark):
    pages = replies(spark, [(1, "a", 1, [
        item(1, salary={"from": "50 000", "to": None}),
        item(2, salary={"from": "50  000"}),
        item(3, published_at="2026-02-29"),
        item(4, published_at="2026-02-28"),
        item(5, salary={"from": "50 000"}, has_test="maybe"),
        item(6),
    ])])
    got = upkeep.recover_rejected_items(pages, upkeep.LENIENT_CONVERTERS).collect()
    assert {(r["id"], r["salary_from"], r["salary_to"], str(r["published_date"])) for r in got} == {
        (1, 50000, None, "2026-02-03"), (4, None, None, "2026-02-28"),
    }
    assert {r["published_at"] for r in got if r["id"] == 4} == {datetime(2026, 2, 27, 21)}


def test_a_converter_replaces_the_rule_of_its_column(spark, tmp_path):
    pages = replies(spark, [(1, "a", 1, [
        item(1, salary={"from": 70000.5, "to": 5}, has_test="maybe"),
        item(2, salary={"from": "50000"}),
        item(3, salary={"from": None}, published_at="2026-02-28 noon"),
        item(4, published_at="2026-02-30T10:00:00+0300"),
        {"name": "no id"},
    ])])
    columns = ("id", "salary_from", "salary_to", "published_date")
    converters = {"salary_from": upkeep.json_number, "salary_to": upkeep.json_number, "published_date": upkeep.leading_day}
    got = upkeep.parse_columns(pages, columns, converters, str(tmp_path / "a"))
    assert sorted(tuple(map(str, r)) for r in got.collect()) == [
        ("1", "0", "1", "70000.5", "5.0", "2026-02-03"), ("1", "2", "3", "None", "None", "2026-02-28"),
        ("1", "4", "None", "None", "None", "None"),
    ]
    rejected = spark.read.parquet(str(tmp_path / "a" / "rejected_items")).collect()
    assert {(r.position, v.column, v.raw) for r in rejected for v in r.violations} == {
        (1, "salary_from", "50000"), (3, "published_date", "2026-02-30T10:00:00+0300"),
    }


def test_a_pandas_converter_sees_values_only(spark, tmp_path):
    pages = replies(spark, [(1, "a", 1, [item(i, salary={"from": value}) for i, value in enumerate([3, None, "7", 1, "x"])] + [item(5)])])

    def tripled(values):
        assert values.notna().all() and not values.isin(["null"]).any()
        numbers = values.str.strip('"').where(lambda v: v.str.isdigit())
        return numbers.astype("float") * 3

    converters = {"salary_from": converter.vectorized(tripled, "double")}
    got = upkeep.parse_columns(pages, ("id", "name", "salary_from"), converters, str(tmp_path / "a"))
    assert {r.id: r.salary_from for r in got.collect()} == {0: 9.0, 1: None, 2: 21.0, 3: 3.0, 5: None}
    assert {r.name for r in got.collect()} == {f"job {i}" for i in (0, 1, 2, 3, 5)}


def test_sweeps_into_one_store_add_up(spark, tmp_path):
    store = VacancyStore(spark, str(tmp_path / "store"), base=stored(spark, (1, "old")))
    terms = spark.createDataFrame([(1, "a")], "line_no long, term string")
    for day, ids in (("mon", [1, 2]), ("tue", [2, 3]), ("wed", [3])):
        answers = replies(spark, [(1, "a", 1, [item(i) for i in ids])])
        done = sweeps.collection_sweep(spark, terms, answers.drop("request_id"), store, str(tmp_path / day / "run"))
        assert done.metrics == {"received": len(ids), "duplicate": 1, "written": len(ids) - 1}
        assert [r.id for r in done.appended.collect()] == ids[1:]
    assert sorted(r.id for r in store.read().collect()) == [1, 2, 3]


def test_counts_of_an_ingest(spark, tmp_path):
    pages = replies(spark, [
        (1, "a", 1, [item(1), item(2), item(2), {"name": "no id"}]), (2, "a", 2, [item(3, has_test="maybe"), item(4), item(1)]),
        (3, "a", 3, []), (4, "b", 1, "cut off"), (5, "b", 2, [item(2), item(5)]),
    ])
    base = stored(spark, (1, "old"), (9, "old"), (9, "again"))
    store = VacancyStore(spark, str(tmp_path / "store"), base=base)
    done = ingest.ingest_pages(spark, pages, store, str(tmp_path / "run"))
    assert done.metrics == {"received": 9, "parsed": 7, "duplicate_ids": 1, "written": 3, "stored": 5}
    per_request = ingest.ingest_batch_metrics(pages, base).orderBy("request_id").collect()
    assert [tuple(r) for r in per_request] == [
        (1, 4, 3, 1, 1, 3), (2, 3, 2, 1, 1, 4), (3, 0, 0, 0, 0, 4), (4, 0, 0, 0, 0, 4), (5, 2, 2, 1, 1, 5),
    ]


def test_refresh_replaces_all_rows_of_an_id_by_its_latest_version(spark, tmp_path):
    pages = replies(spark, [
        (1, "a", 1, [item(1, name="first"), item(3)]), (2, "b", 1, [item(1, name="second"), item(1, name=None)]),
    ])
    store = stored(spark, (1, "old"), (1, "older"), (2, "kept"), (2, "kept"))
    done = upkeep.refresh_stored_vacancies(pages, store, str(tmp_path / "store"), str(tmp_path / "work"))
    assert {(r["id"], r["action"], r["request_id"], r["position"], r["name"]) for r in done.collect()} == {
        (1, "update", 2, 1, None), (3, "insert", 1, 1, "job 3"),
    }
    rows = spark.read.parquet(str(tmp_path / "store")).select("id", "name").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, None), (2, "kept"), (2, "kept"), (3, "job 3")]
