"""Ingest laws checked against brute-force Python over the same parsed rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vacancylens.plans import ingest
from vacancylens.sources import replies
from vacancylens.sources.store import VacancyStore
from vacancylens.sources.tables import read_api_pages, read_vacancy, read_vacancy_items
from vacancylens.operators.flatten import conform_items
from vacancylens.streaming import jobs as streaming


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def brute_first_new(rows, stored, order):
    seen, out = set(stored), {}
    for r in sorted(rows, key=lambda r: tuple(r[k] for k in order)):
        if r["id"] in seen:
            continue
        seen.add(r["id"])
        out[r["id"]] = tuple(r[k] for k in order)
    return out


@pytest.fixture(scope="module")
def expected_pages(spark, sf001):
    valid = replies.parse_page_items(read_api_pages(spark, sf001), ("request_id",)).select("request_id", "position", "id")
    rows = [r.asDict() for r in valid.collect()]
    stored = {r.id for r in read_vacancy(spark, sf001).select("id").collect()}
    return rows, stored, brute_first_new(rows, stored, ("request_id", "position"))


def as_map(df, order):
    return {r.id: tuple(r[k] for k in order) for r in df.collect()}


def test_ingest_pages_first_write_wins_and_replay_adds_nothing(spark, sf001, expected_pages):
    rows, stored, expected = expected_pages
    work = scratch()
    base = read_vacancy(spark, sf001)
    store = VacancyStore(spark, os.path.join(work, "store"), base=base)
    pages = read_api_pages(spark, sf001)
    first = ingest.ingest_pages(spark, pages, store, os.path.join(work, "run1"))
    appended = as_map(first.appended, ("request_id", "position"))
    assert appended == expected
    assert first.metrics["written"] == len(expected)
    assert first.metrics["stored"] == len(stored) + len(expected)
    assert not (set(appended) & stored)
    again = ingest.ingest_pages(spark, pages, store, os.path.join(work, "run2"))
    assert again.appended.count() == 0
    assert store.read().count() == base.count() + len(expected)
    # Stored rows are never changed by a reply carrying other values.
    assert store.read().exceptAll(base).count() == len(expected)


def test_ingest_pages_in_two_runs_matches_one(spark, sf001, expected_pages):
    _, _, expected = expected_pages
    work = scratch()
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, sf001))
    pages = read_api_pages(spark, sf001)
    cut = 30
    a = ingest.ingest_pages(spark, pages.where(F.col("request_id") < cut), store, os.path.join(work, "a"))
    b = ingest.ingest_pages(spark, pages.where(F.col("request_id") >= cut), store, os.path.join(work, "b"))
    got = as_map(a.appended.unionByName(b.appended), ("request_id", "position"))
    assert got == expected


def split_pages(spark, sf001, parts):
    """The recorded replies as ``parts`` files in request order, in a new folder."""
    src = scratch()
    pages = read_api_pages(spark, sf001)
    bounds = sorted(r.request_id for r in pages.select("request_id").collect())
    step = len(bounds) // parts + 1
    files = []
    for i in range(parts):
        chunk = bounds[i * step:(i + 1) * step]
        if not chunk:
            continue
        out = os.path.join(src, f"part{i}")
        pages.where(F.col("request_id").between(chunk[0], chunk[-1])).coalesce(1).write.parquet(out)
        files.append([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")][0])
    return files


def test_ingest_pages_stream_survives_restart_and_replay(spark, sf001, expected_pages):
    _, _, expected = expected_pages
    files = split_pages(spark, sf001, 4)
    live = scratch()
    work = scratch()
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, sf001))
    # First run sees half of the files, then stops; the rest arrive before the restart.
    for f in files[:2]:
        os.link(f, os.path.join(live, os.path.basename(f) + f"-{files.index(f)}.parquet"))
    streaming.ingest_pages_stream(spark, live, store, work, max_files=1)
    for f in files[2:]:
        os.link(f, os.path.join(live, os.path.basename(f) + f"-{files.index(f)}.parquet"))
    log = streaming.ingest_pages_stream(spark, live, store, work, max_files=1)
    assert as_map(log, ("request_id", "position")) == expected
    # A stop after the last micro-batch was written and before its progress was recorded.
    rows, counted = store.read().count(), handler_metrics(spark, work)
    forget_last_commit(work)
    log = streaming.ingest_pages_stream(spark, live, store, work, max_files=1)
    assert as_map(log, ("request_id", "position")) == expected
    assert store.read().count() == rows and handler_metrics(spark, work) == counted
    # Each micro-batch carries the number of stored ids on.
    stored = len(expected_pages[1])
    for written, total in counted:
        stored += written
        assert total == stored


def handler_metrics(spark, work):
    metrics = streaming.PagesIngest(spark, None, work).metrics.read()
    return [(r.written, r.stored) for r in metrics.orderBy("stored").collect()]


def forget_last_commit(work):
    """Take back the record that a stream's last micro-batch is done, so that a restart repeats it."""
    commits = os.path.join(work, "checkpoint", "commits")
    last = str(max(int(name) for name in os.listdir(commits) if name.isdigit()))
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))


def test_first_seen_stream_counts(spark, sf001, expected_pages):
    rows, _, _ = expected_pages
    first = brute_first_new(rows, set(), ("request_id", "position"))
    files = split_pages(spark, sf001, 3)
    live = scratch()
    for i, f in enumerate(files):
        os.link(f, os.path.join(live, f"p{i}.parquet"))
    os.rename(os.path.join(live, "p2.parquet"), os.path.join(os.path.dirname(files[2]), "later.parquet"))
    work = scratch()
    streaming.first_seen_stream(spark, live, work, max_files=1)
    forget_last_commit(work)
    os.rename(os.path.join(os.path.dirname(files[2]), "later.parquet"), os.path.join(live, "p2.parquet"))
    seen = streaming.first_seen_stream(spark, live, work, max_files=1)
    assert as_map(seen.first_occurrences(), ("request_id", "position")) == first
    valid = replies.parse_page_items(read_api_pages(spark, sf001), ("request_id",))
    keyed = {(r.request_id, r.position): r for r in valid.collect()}
    counts = {}
    stations = {}
    for key in first.values():
        r = keyed[key]
        counts[(r.published_date, r.schedule_name)] = counts.get((r.published_date, r.schedule_name), 0) + 1
        if r.address_city == "Санкт-Петербург" and r.address_metro_station_name is not None:
            stations[r.address_metro_station_name] = stations.get(r.address_metro_station_name, 0) + 1
    got = {(r.published_date, r.schedule_name): r.n for r in seen.day_schedule_counts().collect()}
    assert got == counts
    assert {r.metro_station: r.amount for r in seen.station_counts().collect()} == stations


def test_ingest_batch_metrics_laws(spark, sf001, expected_pages):
    _, stored, expected = expected_pages
    pages = read_api_pages(spark, sf001)
    m = ingest.ingest_batch_metrics(pages, read_vacancy(spark, sf001)).orderBy("request_id").collect()
    assert sum(r.written for r in m) == len(expected)
    after = [r.stored_after for r in m]
    assert after == sorted(after) and after[-1] == len(stored) + len(expected)
    per_request = {}
    for _, (rid, _) in expected.items():
        per_request[rid] = per_request.get(rid, 0) + 1
    assert {r.request_id: r.written for r in m if r.written} == per_request


def test_ingest_items_batch_and_stream(spark, sf001):
    items = read_vacancy_items(spark, sf001)
    conf = conform_items(items, ("line_id",)).select("line_id", "id").where(F.col("id").isNotNull())
    stored = {r.id for r in read_vacancy(spark, sf001).select("id").collect()}
    expected = brute_first_new([r.asDict() for r in conf.collect()], stored, ("line_id",))
    work = scratch()
    store = VacancyStore(spark, os.path.join(work, "store"), base=read_vacancy(spark, sf001))
    batch = ingest.ingest_items(spark, items, store, os.path.join(work, "run"))
    assert as_map(batch.appended, ("line_id",)) == expected
    assert ingest.ingest_items(spark, items, store, os.path.join(work, "again")).appended.count() == 0
    work2 = scratch()
    store2 = VacancyStore(spark, os.path.join(work2, "store"), base=read_vacancy(spark, sf001))
    path = os.path.join(sf001, "vacancy_items.parquet")
    log = streaming.ingest_items_stream(spark, path, store2, work2)
    assert as_map(log, ("line_id",)) == expected


def test_term_yield(spark, sf001, odd):
    for tables in (sf001, odd):
        pages = read_api_pages(spark, tables)
        stored = {r.id for r in read_vacancy(spark, tables).select("id").collect()}
        want = {}
        for r in pages.select("term").collect():
            want.setdefault(r.term, dict(requests=0, usable=0, items=0, valid=0, ids=set(), max_page=0, capped=False))
            want[r.term]["requests"] += 1
        for r in replies.usable_pages(pages).select("term", "page", F.size("items").alias("n")).collect():
            w = want[r.term]
            w["usable"] += 1
            w["items"] += r.n
            w["max_page"] = max(w["max_page"], r.page)
            w["capped"] = w["capped"] or (r.page == 19 and r.n > 0)
        for r in replies.parse_page_items(pages).select("term", "id").collect():
            want[r.term]["valid"] += 1
            want[r.term]["ids"].add(r.id)
        got = {r.term: r for r in ingest.term_yield(pages, read_vacancy(spark, tables)).collect()}
        assert set(got) == set(want)
        for t, w in want.items():
            g = got[t]
            assert (g.requests, g.usable_pages, g["items"], g.valid_items, g.max_page, g.capped) == (
                w["requests"], w["usable"], w["items"], w["valid"], w["max_page"], w["capped"]
            )
            assert (g.distinct_ids, g.new_ids) == (len(w["ids"]), len(w["ids"] - stored))
