"""Units, dominant pollutants, missing station-days and the nightly bulletin, on rows made up for the tests."""

from __future__ import annotations

import datetime
import json
import posixpath

import pytest
from pyspark.sql import functions as F

from smogline.operators.units import in_standard_units
from smogline.plans import bulletin, index
from smogline.sources.tables import CHANNEL_UNITS_SCHEMA, REPORT_PAGES_SCHEMA

DAY = datetime.date


def _hour(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2024, 1, day, hour)


def test_each_reading_takes_the_unit_of_its_day(spark):
    log = spark.createDataFrame([
        (1, "a", "NO2", " PPB ", DAY(2024, 1, 3)), (2, "a", "NO2", "ug/m3", DAY(2024, 1, 5)), (3, "a", "NO2", None, DAY(2024, 1, 7)),
        (5, "a", "NO2", "UG/M3", DAY(2024, 1, 9)), (4, "a", "NO2", "ppb", DAY(2024, 1, 9)),
        (6, "a", "PM10", "ppb", DAY(2024, 1, 1)), (7, "a", "CO", "mV", DAY(2024, 1, 1)),
    ], CHANNEL_UNITS_SCHEMA)
    rows = [(_hour(d, 23), "a", "NO2", 10.0) for d in (2, 3, 4, 5, 6, 7, 8, 9)]
    rows += [(_hour(4), "a", "NO2", 10.0)] * 2 + [(_hour(4), "a", "PM10", 1.0), (_hour(4), "a", "CO", 1.0), (_hour(4), "b", "NO2", 1.0)]
    found = in_standard_units(spark.createDataFrame(rows, "ts timestamp_ntz, station string, variable string, value double"), log).collect()
    assert len(found) == len(rows)
    by_day = {r.ts.day: None if r.value is None else (r.unit, round(r.value, 3)) for r in found if r.variable == "NO2" and r.ts.hour}
    assert by_day == {2: None, 3: ("ppb", 18.818), 4: ("ppb", 18.818), 5: ("ug/m3", 10), 6: ("ug/m3", 10), 7: None, 8: None, 9: ("ug/m3", 10)}
    assert all(r.value is None for r in found if r.variable != "NO2" or r.station == "b")


def test_converted_readings_and_those_set_aside_make_up_all(spark, small_dir, tmp_path):
    from smogline.operators.cleaning import valid_readings
    from smogline.sources.tables import read_raw_readings

    converted = index.readings_in_standard_units(spark, small_dir, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "readings"))
    valid = valid_readings(read_raw_readings(spark, small_dir)).select("ts", "station", "variable", F.col("value").alias("source_value"))
    assert 0 < converted.count() < stored.count()
    assert valid.exceptAll(stored.select(*valid.columns)).isEmpty() and stored.count() == valid.count()


def test_shares_of_dominant_pollutants(spark, small_dir):
    months = index.dominant_pollutants(spark, small_dir).groupBy("station", "month").agg(F.sum("share").alias("share"), F.max("hours").alias("hours")).collect()
    assert months and all(r.share >= 1 - 1e-9 and r.hours > 0 for r in months)


def _page(tables: dict[str, list]) -> str:
    """A report page with one table for each station and one channel in it."""
    payload = lambda values: json.dumps([{"DATE_TIME": f"2024-01-01 0{i}:00", "PM2.5": v} for i, v in enumerate(values)]).replace('"', "&quot;")
    return "<html>" + "".join(f'<table class="r" id="talbe_{s}"><tr><td><input type="checkbox" onclick="seleccionar({payload(v)}, 1)"></td></tr></table>' for s, v in tables.items()) + "</html>"


def test_bulletin_marks_what_changed(spark, tmp_path):
    high, low = [300.0] * 3, [5.0] * 3
    pages = [(1, DAY(2024, 1, 1), _hour(2), _page({"a": low, "b": low})), (2, DAY(2024, 1, 1), _hour(5), _page({"a": high, "c_ñandú": low, "unregistered": low}))]
    data = str(tmp_path / "data")
    spark.createDataFrame(pages, REPORT_PAGES_SCHEMA).write.parquet(posixpath.join(data, "report_pages.parquet"))
    spark.createDataFrame([(s, 1.0, 2.0) for s in ("a", "b", "c_ñandú", "silent")], "station string, lat double, lon double").write.parquet(posixpath.join(data, "stations.parquet"))
    out = tmp_path / "out"
    found = {r.station: r for r in bulletin.nightly_station_bulletin(spark, data, _hour(3), str(out)).collect()}
    assert {s: (r.previous_category, r.changed) for s, r in found.items()} == {"a": (0, True), "b": (0, False), "c_ñandú": (None, True)}
    assert found["a"].category == 4 and found["b"].ts == _hour(1, 2)
    text = "".join(x.read_text(encoding="utf-8") for x in (out / "bulletin_json").glob("part-*"))
    assert "c_ñandú" in text
    later = {r.station: r for r in bulletin.nightly_station_bulletin(spark, data, _hour(9), str(tmp_path / "later")).collect()}
    assert not any(r.changed for r in later.values())
    assert {s: (r.ts, r.aqi, r.category) for s, r in later.items()} == {s: (r.ts, r.aqi, r.category) for s, r in found.items()}
