"""Edge cases of the grid, histogram and time-series operators on small hand-made rows."""

import datetime

from pyspark.sql import functions as F

from vacancylens.operators import flatten, grid, histogram, ids, timeseries
from vacancylens.plans import analysis
from vacancylens.schema import VACANCY_FIELDS, VACANCY_SCHEMA


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0,), (1,), (10,), (None,)], "x bigint")
    rows = histogram.equal_width_histogram(df, "x", 5).orderBy("bucket").collect()
    assert [r.bin for r in rows] == [0.0, 2.0, 4.0, 6.0, 8.0]
    assert [r.freq for r in rows] == [2, 0, 0, 0, 1]
    assert rows[1].log_freq is None and rows[0].log_freq == 0.30102999566398120
    same = histogram.equal_width_histogram(spark.createDataFrame([(7,), (7,)], "x bigint"), "x", 5).collect()
    assert [(r.bucket, r.bin, r.freq) for r in same] == [(0, 7.0, 2)]
    empty = spark.createDataFrame([(None,)], "x bigint")
    assert histogram.equal_width_histogram(empty, "x", 5).count() == 0


def test_grid_borders_and_edges(spark):
    lat_edges, lng_edges = grid.heatmap_edges()
    assert len(lat_edges) == 15 and len(lng_edges) == 30 and lat_edges[-1] == 60.1357
    rows = [
        (1, 59.7498, 30.3, 100),  # on the border: outside
        (2, lat_edges[3], lng_edges[5], None),  # on inner edges: the cell starting there
        (3, 60.0, 30.3, None),
        (4, None, 30.3, 5),
    ]
    df = spark.createDataFrame(rows, "id bigint, address_lat double, address_lng double, salary_from bigint")
    cells = {r.id: (r.lat_idx, r.lng_idx) for r in analysis.heatmap_cell_rows(df).collect()}
    assert 1 not in cells and 4 not in cells
    assert cells[2] == (3, 5)
    heat = grid.salary_grid(df)
    assert heat.count() == 14 * 29
    cell = heat.where((F.col("lat_idx") == 3) & (F.col("lng_idx") == 5)).first()
    assert (cell.vacancies, cell.salaried, cell.mean_salary) == (1, 0, 0.0)


def test_rolling_share_counts_observed_dates(spark):
    d = [datetime.date(2026, 1, day) for day in (1, 5, 9, 20)]
    rows = [(d[0], "A"), (d[1], "B"), (d[2], "A"), (d[2], "B"), (d[3], "A"), (d[3], "B")]
    df = spark.createDataFrame(rows, "published_date date, schedule_name string")
    out = {(r.period, r.schedule_name): r for r in timeseries.schedule_dynamics(df).collect()}
    assert len(out) == 8
    assert [out[(x, "A")].share for x in d] == [1.0, 0.0, 0.5, 0.5]
    assert [out[(x, "A")].smoothed for x in d] == [None, None, None, 0.5]
    last_b = out[(d[3], "B")]
    assert (out[(d[3], "A")].lower, out[(d[3], "A")].upper) == (0.0, 0.5)
    assert last_b.lower == 0.5 and last_b.upper == 1.0
    assert out[(d[0], "A")].lower is None


def test_labels(spark):
    df = spark.createDataFrame([("Полный день",), ("Другой",)], "s string")
    got = [r[0] for r in df.select(timeseries.schedule_label(F.col("s"))).collect()]
    assert got == ["Full day", "Другой"]


def test_nested_objects_are_lifted_at_any_depth(spark):
    schema = "id int, a struct<b:struct<`240`:string,c:int>,d:array<int>>, a_d string, plain array<struct<x:int>>"
    row = (1, (("u", 5), [1, 2]), "hidden by the nested value", [(7,)])
    flat = flatten.flatten_structs(spark.createDataFrame([row, (2, None, "x", None)], schema))
    assert flat.columns == ["id", "plain", "a_b_240", "a_b_c", "a_d"]
    assert [tuple(r) for r in flat.orderBy("id").collect()] == [(1, [(7,)], "u", 5, [1, 2]), (2, None, None, None, None)]


def test_lists_of_objects_become_parallel_lists(spark):
    schema = "id int, stops array<struct<name:string,line:int>>, days array<string>"
    rows = [(1, [("a", 1), ("b", None), None], ["sat"]), (2, [], []), (3, None, None)]
    out = flatten.transpose_lists(spark.createDataFrame(rows, schema), keys=("id",))
    assert out.columns == ["id", "stops_name", "stops_line", "days"]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [
        (1, ["a", "b", None], [1, None, None], ["sat"]), (2, None, None, None), (3, None, None, None),
    ]


def test_only_rows_without_a_gap_are_complete(spark):
    full = {f.name: {"bigint": 1, "string": "", "double": 0.0, "timestamp": datetime.datetime(2026, 1, 5), "date": datetime.date(2026, 1, 5)}[f.type] for f in VACANCY_FIELDS}
    rows = [full, full, full | {"id": 2, "url": None}, full | {"id": 3, "address_lat": float("nan")}, full | {"id": 4}]
    store = spark.createDataFrame([tuple(r.values()) for r in rows], VACANCY_SCHEMA)
    assert sorted(tuple(r) for r in ids.complete_rows(store).collect()) == [(1, 2), (4, 1)]


def test_id_sets_are_exact_and_skip_nulls(spark):
    batch, store = (spark.createDataFrame([(i,) for i in rows], "id long") for rows in ([1, 1, 2, None, 5], [2, 3, 3, None]))

    def values(df):
        return sorted((r.id for r in df.collect()), key=str)

    assert values(ids.ids_in_store(batch, store)) == [2]
    assert values(ids.ids_not_in_store(batch, store)) == [1, 5]
    assert values(ids.ids_after_write(batch, store)) == [1, 2, 3, 5]
    assert values(ids.keep_ids(batch, store)) == [2]
    assert values(ids.new_rows_only(batch, store)) == [1, 1, 5, None]


def test_groups_may_have_their_own_number_of_buckets(spark):
    df = spark.createDataFrame([("a", i) for i in range(11)] + [(None, i) for i in (0, 9)], "g string, x int")
    rows = histogram.equal_width_histogram(df, "x", F.when(F.col("g") == "a", 2).otherwise(3), ("g",)).collect()
    assert {(r.g, r.bucket, r.bin, r.freq) for r in rows} == {
        ("a", 0, 0.0, 5), ("a", 1, 5.0, 6), (None, 0, 0.0, 1), (None, 1, 3.0, 0), (None, 2, 6.0, 1),
    }
