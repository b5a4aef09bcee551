"""Laws of whole jobs on the small and odd tables, checked against brute force where there is no SQL."""

from __future__ import annotations

import math
import posixpath

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogline.plans import evaluation, features, index, profiles, reports
from smogline.sources.tables import read_raw_readings


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_row_audit_laws(spark, data_dir):
    n = {r.stage: r.n for r in profiles.row_audit(spark, data_dir).collect()}
    assert n["extracted"] >= n["pollutant"] >= n["valid"] >= n["cleaned"]
    assert n["labelled"] <= n["wide"] and n["labelled"] <= n["index"]
    assert n["extracted"] == read_raw_readings(spark, data_dir).count()


def test_quarantine_accounts_for_every_row(spark, data_dir, scratch_dir):
    bad = profiles.invalid_readings_quarantine(spark, data_dir, scratch_dir)
    kept = profiles.drop_outliers_query(spark, data_dir)
    assert bad.count() + kept.count() == read_raw_readings(spark, data_dir).count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "not_pollutant", "missing", "nan", "negative", "outlier"
    }


def test_preview_is_the_first_ten_rows_formatted(spark, data_dir):
    rows = features.preview_features(spark, data_dir).collect()
    assert len(rows) == 10
    assert all("_" not in r.station_text and len(r.ts_text) == 16 for r in rows)
    assert [(r.ts_text, r.station_text) for r in rows] == sorted((r.ts_text, r.station_text) for r in rows)
    assert all(round(r.pm10_z, 3) == r.pm10_z for r in rows)


def test_exploration_writes_side_tables(spark, small_dir, scratch_dir):
    counts = profiles.exploration_profiles(spark, small_dir, out_dir=scratch_dir).orderBy("order").collect()
    assert [r.order for r in counts] == list(range(1, len(counts) + 1))
    assert [r.n for r in counts] == sorted(r.n for r in counts)
    rates = spark.read.parquet(posixpath.join(scratch_dir, "missing_rates")).collect()
    assert [r.missing_pct for r in rates] == sorted(r.missing_pct for r in rates)
    series = spark.read.parquet(posixpath.join(scratch_dir, "daily_series"))
    assert {(r.station, r.variable) for r in series.select("station", "variable").distinct().collect()} <= {
        ("centro_valmira", "PM2.5")
    }
    empty = profiles.exploration_profiles(spark, small_dir, station="nowhere", out_dir=posixpath.join(scratch_dir, "e"))
    assert empty.count() == len(counts)
    assert spark.read.parquet(posixpath.join(scratch_dir, "e", "daily_series")).count() == 0


def test_index_reports_agree_with_the_index(spark, data_dir):
    idx = index.air_quality_index(spark, data_dir).toPandas()
    counts = {r.category: r.n for r in index.category_counts(spark, data_dir).collect()}
    assert sum(counts.values()) == len(idx)
    shares = reports.monthly_category_shares(spark, data_dir).groupBy("station", "month").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in shares.collect())
    for r in reports.station_aqi_percentiles_approx(spark, data_dir).collect():
        values = np.sort(idx.loc[(idx.station == r.station) & idx.aqi.notna(), "aqi"].to_numpy())
        assert r.n == len(values) and r.p50 <= r.p90 <= r.p99
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.nonzero(values == got)[0] + 1
            assert len(ranks) and min(abs(ranks - math.ceil(p * r.n))) <= max(1, 0.01 * r.n)
    episodes = reports.pollution_episodes(spark, data_dir).agg(F.sum("hours")).first()[0] or 0
    assert episodes == int((idx.category >= 2).sum())


def test_split_spreads_over_stations_and_time(spark, small_dir):
    split = evaluation.stratified_split(spark, small_dir).where("split = 'test'").toPandas()
    assert split.station.nunique() > 1
    assert split.ts.dt.to_period("M").nunique() > 1
