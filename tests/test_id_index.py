"""The store's id index and files: what a lookup finds, and how little it reads."""

import os
import random

import pytest
from pyspark.sql import functions as F

from vacancylens.schema import VACANCY_SCHEMA
from vacancylens.sources.id_index import IdIndex
from vacancylens.sources.store import VacancyStore
from vacancylens.sources.tables import read_vacancy


def rows_of(spark, ids):
    """Store rows that hold nothing but an id."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in VACANCY_SCHEMA.fields[1:]]
    return spark.createDataFrame([(i,) for i in ids], "id long").select("id", *columns)


def scanned(df):
    """Rows and files that the scans of an executed plan read."""
    df.collect()
    plan, found = df._jdf.queryExecution().executedPlan(), []

    def walk(node):
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if node.getClass().getSimpleName().endswith("QueryStageExec"):
            return walk(node.plan())
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            metrics = node.metrics()
            found.append((metrics.apply("numOutputRows").value(), metrics.apply("numFiles").value()))
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(plan)
    return [sum(values) for values in zip(*found, strict=True)]


def test_index_answers_like_a_set_and_follows_the_store(spark, tmp_path):
    rng = random.Random(8)
    drawn = [rng.choice([0, 1, 32768, 32769, -7, 2**40]) + rng.randint(-40, 40) for _ in range(400)]
    store = VacancyStore(spark, str(tmp_path / "store"), base=rows_of(spark, drawn[:100] + [None]))
    asked = spark.createDataFrame([(i,) for i in {*drawn, None}], "id long")
    held = set(drawn[:100])
    for step in range(1, 4):
        found = {r.id: r.held for r in store.id_index.flag(asked).collect()}
        assert found == {i: i in held for i in {*drawn, None}}
        assert store.id_index.count() == len(held)
        store.append(rows_of(spark, drawn[step * 100 : step * 100 + 100]), f"b{step}")
        held |= set(drawn[step * 100 : step * 100 + 100])
    # A batch that was never completed holds nothing.
    rows_of(spark, [77777]).write.parquet(store.batch_path("cut-off"))
    os.remove(os.path.join(store.batch_path("cut-off"), "_SUCCESS"))
    assert not store.id_index.flag(spark.createDataFrame([(77777,)], "id long")).first().held


def test_index_counts_the_stored_ids(spark, tiny, tmp_path):
    base = read_vacancy(spark, tiny)
    store = VacancyStore(spark, str(tmp_path / "store"), base=base)
    assert store.id_index.count() == base.select("id").distinct().count()
    assert VacancyStore(spark, str(tmp_path / "new")).id_index.count() == 0


def test_a_lookup_reads_only_the_spans_of_its_ids(spark, tmp_path):
    store = VacancyStore(spark, str(tmp_path / "store"))
    index = IdIndex(store, str(tmp_path / "ids"), span=1)
    store.append(rows_of(spark, range(0, 32768 * 20, 1000)), "wide")
    found = index.flag(spark.createDataFrame([(5000,), (5001,), (70_000,)], "id long"))
    assert {r.id: r.held for r in found.collect()} == {5000: True, 5001: False, 70_000: True}
    assert scanned(found)[0] == 2 and index.bitmaps().count() == 21
    assert "PartitionFilters: [_span" in found._jdf.queryExecution().executedPlan().toString()


def test_finding_a_few_rows_skips_files(spark, tmp_path):
    store = VacancyStore(spark, str(tmp_path / "store"))
    store.append(rows_of(spark, range(0, 400_000, 2)).repartition(8, "id"), "even")
    rows, _ = scanned(store.find([31_246]))
    assert [r.id for r in store.find([31_246]).collect()] == [31_246] and rows <= 200_000 / 8
    assert scanned(store.find([31_247]))[0] == 0


def test_a_batch_name_is_used_once(spark, tmp_path):
    from vacancylens.plans.ingest import append_new

    store = VacancyStore(spark, str(tmp_path / "store"))
    keyed = [rows_of(spark, ids).withColumn("line_id", F.lit(1)) for ids in ([1, 2], [2, 3])]
    _, counts = append_new(keyed[0], ("line_id",), store, "monday", str(tmp_path / "a"))
    assert counts == {"duplicate_ids": 0, "written": 2}
    with pytest.raises(ValueError, match="monday"):
        append_new(keyed[1], ("line_id",), store, "monday", str(tmp_path / "b"))
