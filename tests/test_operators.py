"""Operators on small hand-built tables with answers worked out by hand."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from builders import hour, raw
from smogline.functions.index import index_category, sub_index
from smogline.operators import index_reports, profile, stations
from smogline.operators.cleaning import drop_outliers, iqr_fences, iqr_fences_approx, quarantine, valid_readings
from smogline.operators.reshape import to_wide
from smogline.operators.windows import period_means
from smogline.plans.features import features_from_raw, labelled_from_raw, scaler_stats, standardize, with_calendar
from smogline.plans.index import index_from_raw, index_from_sub_indices, sub_indices
from smogline.sources.tables import read_raw_readings
from smogline.standard import PERIODS, bands_for


def test_valid_readings_keeps_exact_pollutants_with_usable_values(spark):
    df = raw(spark, [
        (0, "a", "PM10", 1), (0, "a", "pm10", 1), (0, "a", "PM10 ", 1), (0, "a", "PM₂.₅", 1),
        (0, "a", "PM10", None), (0, "a", "PM10", float("nan")), (0, "a", "PM10", -0.5), (0, "a", "PM10", 0),
        (0, "a", "Temperatura", 14),
    ])
    got = sorted(r.value for r in valid_readings(df).collect())
    assert got == [0.0, 1.0]


def test_iqr_fences_examples(spark):
    rows = [(i, "a", "PM10", v) for i, v in enumerate([-1, None, float("nan"), 1, 2, 3, 4, 5, 100])]
    rows += [(i, "a", "NO2", v) for i, v in enumerate([1, 2, 3, 4, 5, 12.25])]
    rows += [(i, "a", "SO2", v) for i, v in enumerate([5, 5, 5, 5, 6])]
    rows += [(0, "a", "CO", 0), (0, "a", "Temperatura", 14)]
    valid = valid_readings(raw(spark, rows))
    fences = {r.variable: r for r in iqr_fences(valid).collect()}
    assert set(fences) == {"PM10", "NO2", "SO2", "CO"}
    assert (fences["PM10"].q1, fences["PM10"].q3, fences["PM10"].lo, fences["PM10"].hi) == (2.25, 4.75, -5.25, 12.25)
    assert (fences["SO2"].lo, fences["SO2"].hi) == (5.0, 5.0)
    assert (fences["CO"].n, fences["CO"].q1, fences["CO"].iqr, fences["CO"].hi) == (1, 0.0, 0.0, 0.0)
    kept = drop_outliers(valid).groupBy("variable").agg(F.sort_array(F.collect_list("value")).alias("v"))
    kept = {r.variable: r.v for r in kept.collect()}
    assert kept["PM10"] == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert kept["NO2"] == [1.0, 2.0, 3.0, 4.0, 5.0, 12.25]
    assert kept["SO2"] == [5.0, 5.0, 5.0, 5.0]
    assert kept["CO"] == [0.0]


def test_approximate_fences_pick_values_near_the_exact_rank(spark):
    rows = [(i % 24, "a", "PM10", float(i)) for i in range(1, 2001)]
    approx = iqr_fences_approx(valid_readings(raw(spark, rows))).first()
    n = 2000
    assert approx.n == n and approx.q1 <= approx.q3
    assert abs(approx.q1 - math.ceil(0.25 * n)) <= max(1, 0.001 * n)
    assert abs(approx.q3 - math.ceil(0.75 * n)) <= max(1, 0.001 * n)


def test_quarantine_and_cleaned_rows_cover_every_raw_row_once(spark):
    df = raw(spark, [
        (0, "a", "PM10", 1), (1, "a", "PM10", 2), (2, "a", "PM10", 3), (3, "a", "PM10", 100), (4, "a", "PM10", 4),
        (0, "a", "HR", 50), (0, "a", "CO", None), (1, "a", "CO", float("nan")), (2, "a", "CO", -1), (3, "a", "CO", 5),
    ])
    valid = valid_readings(df)
    bad = quarantine(df, iqr_fences(valid))
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["missing", "nan", "negative", "not_pollutant", "outlier"]
    assert bad.count() + drop_outliers(valid).count() == df.count()


def test_wide_rows_average_copies_and_skip_empty_hours(spark):
    df = raw(spark, [(0, "a", "PM10", 10), (0, "a", "PM10", 20), (0, "a", "CO", 3), (1, "b", "NO", 1)])
    rows = {(r.ts, r.station): r for r in to_wide(valid_readings(df)).collect()}
    assert rows[(hour(0), "a")].pm10 == 15.0 and rows[(hour(0), "a")].co == 3.0 and rows[(hour(0), "a")].pm25 is None
    assert rows[(hour(1), "b")].no == 1.0
    assert len(rows) == 2


def test_trailing_means_count_rows_or_clock_hours(spark):
    values = [(0, 10), (1, None), (2, 20), (10, 30), (11, None), (12, None), (13, None)]
    wide = spark.createDataFrame(
        [(hour(h), "a", None if v is None else float(v)) for h, v in values], "ts timestamp_ntz, station string, pm10 double"
    )
    from smogline.standard import Period

    p = (Period("pm10", "m", 3),)
    by_rows = [r.m for r in period_means(wide, p).orderBy("ts").collect()]
    by_time = [r.m for r in period_means(wide, p, frame="time").orderBy("ts").collect()]
    assert by_rows == [10, 10, 15, 25, 25, 30, None]
    assert by_time == [10, 10, 15, 30, 30, 30, None]


PM25_TABLE = [
    (None, None, 4), (0, 0, 0), (6, 25, 0), (12, 50, 0), (12.5, 0, 0), (13, 51, 1), (25, 75.5, 1), (37, 100, 1),
    (37.5, 0, 0), (38, 101, 2), (55, 150, 2), (56, 151, 3), (150, 200, 3), (151, 201, 4), (500, 500, 4), (501, 500, 4),
]


def test_pm25_sub_index_and_category(spark):
    df = spark.createDataFrame([(float(x) if x is not None else None,) for x, _, _ in PM25_TABLE], "x double")
    si = sub_index(F.col("x"), bands_for("pm25_24"))
    got = df.select(si.alias("si"), index_category(si).alias("cat")).collect()
    for (x, want_si, want_cat), r in zip(PM25_TABLE, got):
        if want_si is None:
            assert r.si is None
        else:
            assert r.si == pytest.approx(want_si, abs=1e-9), x
        assert r.cat == want_cat, x


def test_truncated_gaps_and_null_category(spark):
    df = spark.createDataFrame([(12.5,), (37.5,), (None,)], "x double")
    si = sub_index(F.col("x"), bands_for("pm25_24"), gaps="truncate")
    got = df.select(si.alias("si"), index_category(si, on_null=None).alias("cat")).collect()
    assert [r.si for r in got[:2]] == [50.0, 100.0]
    assert got[2].si is None and got[2].cat is None


def test_index_combines_sub_indices(spark):
    wide = spark.createDataFrame(
        [(hour(0), "a", 54.0, 25.0, None, None, None, None, None), (hour(0), "b", None, None, 5094.0, None, None, None, None)],
        "ts timestamp_ntz, station string, pm10 double, pm25 double, co double, o3 double, no double, no2 double, so2 double",
    )
    rows = {r.station: r for r in index_from_sub_indices(sub_indices(period_means(wide))).collect()}
    assert rows["a"].aqi == pytest.approx(75.5) and rows["a"].category == 1
    assert rows["b"].aqi == pytest.approx(50.0, abs=1e-9)


def test_labels_use_unfiltered_readings_but_features_do_not(spark):
    df = raw(spark, [(h, "a", "PM10", v) for h, v in enumerate([1, 2, 3, 100, 4, 5])])
    index = index_from_raw(df)
    labelled = labelled_from_raw(df)
    assert index.count() == 6 and labelled.count() == 5
    assert hour(3) not in {r.ts for r in labelled.collect()}
    means = {r.ts: r.pm10_24 for r in period_means(to_wide(valid_readings(df))).collect()}
    assert means[hour(4)] == pytest.approx(22.0)


def test_standardization_and_encodings(spark):
    wide = spark.createDataFrame(
        [(datetime(2024, 3, 1, 6), "a", None, 7.0), (datetime(2024, 12, 1, 0), "b", 2.0, 7.0), (datetime(2024, 3, 1, 7), "c", 4.0, 7.0)],
        "ts timestamp_ntz, station string, pm10 double, pm25 double",
    )
    for c in ("co", "o3", "no", "no2", "so2"):
        wide = wide.withColumn(c, F.lit(None).cast("double"))
    wide = with_calendar(wide)
    z = {r.station: r for r in standardize(wide, scaler_stats(wide)).collect()}
    assert [round(z[s].pm10_z, 6) for s in "abc"] == [-1.224745, 0.0, 1.224745]
    assert [z[s].pm25_z for s in "abc"] == [0.0, 0.0, 0.0]
    assert z["a"].hour_sin == pytest.approx(1, abs=1e-12) and z["a"].hour_cos == pytest.approx(0, abs=1e-12)
    assert z["a"].month_sin == pytest.approx(1, abs=1e-12) and z["a"].month_cos == pytest.approx(0, abs=1e-12)
    assert z["b"].hour_sin == pytest.approx(0, abs=1e-12) and z["b"].month_cos == pytest.approx(1, abs=1e-12)


def test_profiles_fixture(spark):
    df = raw(spark, [
        (datetime(2024, 1, 1, 1), "a", "PM10", 10), (datetime(2024, 1, 1, 1), "b", "CO", 1),
        (datetime(2024, 1, 3, 1), "a", "PM10", -5), (datetime(2024, 1, 3, 1), "a", "CO", None),
        (datetime(2024, 1, 3, 2), "a", "SO2", None),
    ])
    assert {r.station: r.n for r in profile.station_counts(df).collect()} == {"a": 4, "b": 1}
    rates = profile.missing_rates(profile.network_means(profile.present_pollutant_rows(df)))
    assert {r.variable: r.missing_pct for r in rates.collect()} == {"PM10": 0.0, "CO": 50.0}
    daily = profile.daily_means(df).where("station = 'a' AND variable = 'PM10'").orderBy("day")
    assert [r.mean for r in daily.collect()] == [10.0, None, -5.0]


def test_outage_gaps_and_episodes(spark):
    df = raw(spark, [(0, "a", "PM10", 1), (1, "a", "PM10", 1), (5, "a", "HR", 1), (6, "a", "PM10", None)])
    gaps = profile.outage_gaps(df).collect()
    assert [(g.gap_start, g.gap_end, g.missing_hours) for g in gaps] == [(hour(2), hour(4), 3)]
    index = spark.createDataFrame(
        [(hour(h), "a", a, c) for h, a, c in [(0, 120.0, 2), (1, 160.0, 3), (2, 40.0, 0), (3, 110.0, 2), (5, None, 4)]],
        "ts timestamp_ntz, station string, aqi double, category int",
    )
    eps = sorted((e.start_ts, e.hours, e.peak_aqi, e.worst_category) for e in index_reports.pollution_episodes(index).collect())
    assert eps == [(hour(0), 2, 160.0, 3), (hour(3), 1, 110.0, 2), (hour(5), 1, None, 4)]
    changes = index_reports.category_change_events(index).orderBy("ts").collect()
    assert [(c.previous_category, c.category, c.hours_since_previous) for c in changes] == [
        (2, 3, 1), (3, 0, 1), (0, 2, 1), (2, 4, 2)
    ]


def test_latest_values_mix_rows(spark):
    df = spark.createDataFrame(
        [(hour(1), "a", 0.5, 40.0), (hour(2), "a", 0.7, None)], "ts timestamp_ntz, station string, pm25_z double, aqi double"
    )
    r = stations.latest_per_station(df, columns=("pm25_z", "aqi")).first()
    assert (r.ts, r.pm25_z, r.aqi) == (hour(2), 0.7, 40.0)


def test_display_names_and_search(spark):
    df = spark.createDataFrame(
        [("movil_3ra",), ("villa_-_tarevi",), ("alto_tema_0005",), ("ñuñoa_é",)], "station string"
    )
    names = {r.station: r.name for r in stations.display_names(df).collect()}
    assert names["movil_3ra"] == "Movil 3Ra"
    assert names["villa_-_tarevi"] == "Villa - Tarevi"
    assert names["alto_tema_0005"] == "Alto Tema 0005"
    assert names["ñuñoa_é"] == "Ñuñoa É"
    found = lambda t: sorted(r.station for r in stations.search_stations(stations.display_names(df), t).collect())
    assert found("VILLA") == found("villa") == ["villa_-_tarevi"]
    assert found("") == sorted(names)
    assert found(".") == [] and found("é") == ["ñuñoa_é"] and found("e") == ["alto_tema_0005", "villa_-_tarevi"]


def test_features_keep_one_row_per_station_hour(spark, small_dir):
    from smogline.sources.tables import read_raw_readings

    feats = features_from_raw(read_raw_readings(spark, small_dir))
    assert feats.count() == feats.select("ts", "station").distinct().count()
    stats = {r.feature: r for r in scaler_stats(feats.select(*[F.col(f"{c}_z").alias(c) for c in ("pm10", "pm25", "co", "o3", "no", "no2", "so2")])).collect()}
    for s in stats.values():
        assert abs(s.mean) < 1e-9 and (abs(s.sd - 1) < 1e-9 or s.sd == 0)
    assert [p.column for p in PERIODS][:2] == ["pm10_24", "pm25_24"]


def _wide(spark, rows):
    cols = ("pm10", "pm25", "co", "o3", "no", "no2", "so2")
    data = [(ts, st) + tuple(vals.get(c) for c in cols) for ts, st, vals in rows]
    return spark.createDataFrame(data, "ts timestamp_ntz, station string, " + ", ".join(f"{c} double" for c in cols))


def test_hour_completeness_splits_the_span_by_month(spark):
    from smogline.plans.quality import hour_completeness

    full = {c: 1.0 for c in ("pm10", "pm25", "co", "o3", "no", "no2", "so2")}
    wide = _wide(spark, [
        (datetime(2024, 1, 31, 22), "a", {"pm10": 1.0}),
        (datetime(2024, 1, 31, 23), "a", full),
        (datetime(2024, 2, 1, 1), "a", {"co": 2.0}),
    ])
    got = {r.month.month: (r.span_hours, r.reported_hours, r.complete_hours) for r in hour_completeness(wide).collect()}
    assert got == {1: (2, 2, 1), 2: (2, 1, 0)}


def test_frame_sensitivity_counts_hours_changed_by_gaps(spark):
    from smogline.plans.quality import frame_sensitivity

    wide = _wide(spark, [(hour(0), "a", {"pm25": 100.0}), (hour(30), "a", {"pm25": 10.0})])
    r = frame_sensitivity(wide).first()
    assert (r.hours, r.differing_hours, r.worse_by_rows) == (2, 1, 1)


def test_hour_arithmetic_ignores_the_session_zone(spark):
    from smogline.functions.time import epoch_micros, hours_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 3)), (datetime(2024, 11, 3, 0), datetime(2024, 11, 3, 2))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        rows = df.select(hours_between(F.col("b"), F.col("a")).alias("h"), epoch_micros(F.col("a")).alias("m")).collect()
        assert [r.h for r in rows] == [2.0, 2.0]
        assert rows[0].m == int((datetime(2024, 3, 10, 1) - datetime(1970, 1, 1)).total_seconds()) * 1_000_000
        wide = spark.createDataFrame(
            [(datetime(2024, 3, 10, h), "a", float(v)) for h, v in [(0, 10), (1, 20), (2, 30), (3, 40)]],
            "ts timestamp_ntz, station string, pm10 double",
        )
        from smogline.standard import Period

        means = [r.m for r in period_means(wide, (Period("pm10", "m", 2),), frame="time").orderBy("ts").collect()]
        assert means == [10.0, 15.0, 25.0, 35.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_duplicates_report_deals_rows_by_hour_once(spark, small_dir):
    report = profile.duplicate_readings_report(read_raw_readings(spark, small_dir))
    plan = report._jdf.queryExecution().executedPlan().toString()
    by_hour = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ts#" in line]
    assert len(by_hour) == 1
