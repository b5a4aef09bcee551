"""Plan shape and properties: pushdown, no Python in the hot path, bounded windows, partition independence."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smogline.functions.index import index_category, sub_index
from smogline.plans import evaluation, features, index, profiles, reports
from smogline.sources.tables import read_raw_readings
from smogline.standard import CONCENTRATION_BANDS, bands_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = {
    "air_quality_index": lambda s, d: index.index_from_raw(read_raw_readings(s, d)),
    "build_labelled_features": lambda s, d: features.features_from_raw(read_raw_readings(s, d)),
    "drop_outliers": profiles.drop_outliers_query,
    "daily_means": profiles.daily_means_query,
    "outage_gaps": profiles.outage_gaps_query,
    "pollution_episodes": reports.pollution_episodes,
    "top_polluted_hours": reports.top_polluted_hours,
    "stratified_folds": evaluation.stratified_folds,
    "rule_predictions": evaluation.rule_predictions,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_unpartitioned_window(spark, small_dir, name):
    plan = _plan(QUERIES[name](spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    # Every Window operator names a partitioning: "Window [..], [keys], [order]".
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(index.index_from_raw(read_raw_readings(spark, small_dir)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [" in scan and "In(variable" in scan and "GreaterThanOrEqual(value,0.0)" in scan
    assert "fetched_at" not in scan.split("ReadSchema:")[1]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = read_raw_readings(spark, small_dir)
    a = index.index_from_raw(raw).collect()
    b = index.index_from_raw(raw.repartition(13, "variable")).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=3000, allow_nan=False), min_size=1, max_size=40))
def test_sub_indices_stay_in_range_and_rise_when_truncated(spark, values):
    df = spark.createDataFrame([(float(v),) for v in sorted(values)], "x double")
    for column in CONCENTRATION_BANDS:
        bands = bands_for(column)
        zero = df.select(sub_index(F.col("x"), bands).alias("s")).collect()
        cut = df.select(F.col("x"), sub_index(F.col("x"), bands, gaps="truncate").alias("s")).collect()
        assert all(0 <= r.s <= 500 for r in zero)
        seq = [r.s for r in cut]
        assert seq == sorted(seq), column


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=600, allow_nan=False)), min_size=1, max_size=30))
def test_category_limits(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "aqi double")
    for r in df.select("aqi", index_category(F.col("aqi")).alias("c")).collect():
        expected = 4 if r.aqi is None else sum(r.aqi > limit for limit in (50, 100, 150, 200))
        assert r.c == expected
