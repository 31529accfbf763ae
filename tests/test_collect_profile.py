"""Collection planning and column profiles against brute-force Python."""

import math
import re

import pyarrow.parquet as pq
import pytest

from vacancylens.operators import approx, profile
from vacancylens.plans import profiling
from vacancylens.sources.tables import  read_vacancy, table_path


def strip(s):
    return re.sub(r"^\s+|\s+$", "", s)


def frame(tables):
    return pq.read_table(table_path(tables, "vacancy")).to_pandas()


def test_column_profile_matches_pandas(spark, sf001, odd):
    for tables in (sf001, odd):
        pdf = frame(tables)
        vac = read_vacancy(spark, tables)
        got = {r.column: r for r in profiling.column_profile_job(spark, tables).collect()}
        nulls = {r.column: r.nulls for r in profile.null_profile(vac).collect()}
        distinct = {r.column: r.distinct for r in profile.distinct_profile(vac).collect()}
        modes = {r.column: (r.mode, r.mode_count) for r in profile.mode_profile(vac).collect()}
        assert len(got) == 67
        for name in pdf.columns:
            s = pdf[name]
            missing = int(s.isna().sum())
            present = s.dropna()
            assert got[name].nulls == missing == nulls[name], name
            assert got[name].rows == len(pdf)
            if got[name].type == "date":
                texts = present.map(lambda d: d.isoformat())
            elif got[name].type == "bigint":
                texts = present.map(lambda v: str(int(v)))
            else:
                texts = present.map(str)
            assert got[name].distinct == texts.nunique() == distinct[name], name
            if got[name].type in ("string", "bigint", "date"):
                if len(texts):
                    vc = texts.value_counts()
                    top = vc.max()
                    mode = min(v for v, n in vc.items() if n == top)
                    assert modes[name] == (mode, top), name
                    assert got[name].mode == mode
                else:
                    assert modes[name] == (None, 0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_modal_bin(spark, sf001, odd, which):
    tables = {"sf001": sf001, "odd": odd}[which]
    pdf = frame(tables)
    got = {r.column: r for r in profiling.profile_modal_bin_job(spark, tables).collect()}
    for name in profiling.BINNED_COLUMNS:
        vals = sorted(float(v) for v in pdf[name].dropna() if v == v)
        n = len(vals)
        edges = []
        for k in range(11):
            pos = (n - 1) * k / 10
            lo = math.floor(pos)
            hi = min(lo + 1, n - 1)
            edges.append(vals[lo] + (vals[hi] - vals[lo]) * (pos - lo))
        merged = sorted(set(edges))
        counts = [0] * (len(merged) - 1)
        for v in vals:
            j = max(sum(1 for e in merged if v > e) - 1, 0)
            counts[j] += 1
        best = max(range(len(counts)), key=lambda j: (counts[j], -j))
        r = got[name]
        assert (r["count"], pytest.approx(r.low), pytest.approx(r.high)) == (counts[best], merged[best], merged[best + 1])


def test_heavy_hitters_needs_enough_counters(spark, sf001):
    with pytest.raises(ValueError):
        approx.heavy_hitters(read_vacancy(spark, sf001), "employer_id", 0.01, capacity=50)


def test_approximations_within_stated_errors(spark, sf001):
    vac = read_vacancy(spark, sf001)
    exact = {r.column: r.distinct for r in profile.distinct_profile(vac).collect()}
    for r in approx.approx_distinct(vac).collect():
        e = exact[r.column]
        assert abs(r.distinct_estimate - e) <= (1 if e < 20 else 0.05 * e), r.column
    pdf = frame(sf001)
    sal = sorted(pdf["salary_from"].dropna())
    n = len(sal)
    for r in approx.approx_deciles(vac, "salary_from").collect():
        below = sum(1 for v in sal if v < r.value)
        at_or_below = sum(1 for v in sal if v <= r.value)
        assert below <= r.decile * n / 10 + n / 100 and at_or_below >= r.decile * n / 10 - n / 100
    rows = len(pdf)
    true = pdf["employer_id"].dropna().value_counts()
    got = {r.employer_id: r.rows_estimate for r in approx.heavy_hitters(vac, "employer_id", 0.01).collect()}
    for emp, cnt in true.items():
        if cnt >= 0.01 * rows:
            assert emp in got
        if cnt < 0.005 * rows:
            assert emp not in got
        if emp in got:
            assert abs(cnt - got[emp]) <= rows / 1000


def test_exact_quantiles_small_and_skewed(spark):
    import random

    from vacancylens.operators.quantiles import exact_quantiles

    rng = random.Random(7)
    # A third of the rows share one value; the rest spread out, with nulls mixed in.
    values = [5.0] * 300 + [rng.uniform(-100, 100) for _ in range(600)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0, 0.1, 0.25, 0.5, 0.9, 1]
    got = exact_quantiles(df, "x", probs, ranges=16)
    vals = sorted(v for v in values if v is not None)
    n = len(vals)
    for p, g in zip(probs, got):
        pos = (n - 1) * p
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        assert g == pytest.approx(vals[lo] + (vals[hi] - vals[lo]) * (pos - lo))
    assert exact_quantiles(df.where("x is null"), "x", probs) is None
