"""Physical plans: filters and column pruning reach the scan, and analyses stay in the JVM."""

import pytest

from vacancylens.plans import analysis as A


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_heatmap_pushes_box_filter_and_prunes_columns(spark, sf001):
    plan = plan_text(A.salary_heatmap_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(address_lat), IsNotNull(address_lng), GreaterThan(address_lat,59.7498)" in plan
    assert "ReadSchema: struct<salary_from:bigint,address_lat:double,address_lng:double>" in plan


def test_city_station_filter_reaches_scan(spark, sf001):
    plan = plan_text(A.top_metro_stations_job(spark, sf001))
    assert "EqualTo(address_city,Санкт-Петербург)" in plan
    assert "ReadSchema: struct<address_city:string,address_metro_station_name:string>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [A.salary_heatmap_job, A.schedule_dynamics_job, A.urban_suburban_salaries_job, A.top_employers_job, A.currency_mix_job],
)
def test_analyses_run_without_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("job", [A.urban_suburban_salaries_job, A.salary_histogram_job, A.salary_histogram_by_schedule_job])
def test_histograms_read_the_store_once(spark, sf001, job):
    assert plan_text(job(spark, sf001)).count("FileScan parquet") == 1


def test_area_and_box_filters_of_the_salary_segments_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_text(A.urban_suburban_salaries_job(spark, sf001))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(area_id,2)" in plan and "GreaterThan(address_lat,58.0)" in plan and "LessThan(address_lng,31.0)" in plan
