"""CSV interchange and the day-partitioned export."""

from __future__ import annotations

import math
import os
import posixpath
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from builders import raw
from smogline.sources.files import read_readings_csv, write_readings_csv
from smogline.streaming.store import DayTable


def _norm(rows):
    """Rows as a sorted list, NaN read as NULL; sorting puts NULLs first."""
    clean = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]
    return sorted(clean, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def test_csv_round_trip_keeps_text_and_turns_nan_into_null(spark, scratch_dir):
    # Made-up station and channel names with commas, quotes, spaces and accents.
    df = raw(spark, [
        (0, "a,b", 'say "hi"', 1.5), (1, "villa", "PM10 ", float("nan")), (2, "villa", "Radiación Solar", None),
        (3, "villa", "PM₂.₅", -9999.0), (4, "", "CO", 2.0),
    ])
    for compression in (None, "gzip"):
        path = posixpath.join(scratch_dir, f"csv_{compression}")
        write_readings_csv(df, path, compression)
        back = read_readings_csv(spark, path)
        assert back.columns == ["ts", "station", "variable", "value"]
        assert _norm(back.collect()) == _norm(df.select("ts", "station", "variable", "value").collect())
    header = spark.read.text(posixpath.join(scratch_dir, "csv_None")).first()[0]
    assert header == "fecha_hora,estacion,contaminante,valor"


def test_csv_keeps_hours_that_a_clock_change_skips(spark, scratch_dir):
    df = raw(spark, [(datetime(2024, 3, 10, hour), "villa", "CO", 1.0) for hour in (2, 3)])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_readings_csv(df, posixpath.join(scratch_dir, "zone"))
        assert {r.ts.hour for r in read_readings_csv(spark, posixpath.join(scratch_dir, "zone")).collect()} == {2, 3}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_snapshot_records_export_json_with_accents_unescaped(spark, scratch_dir):
    from smogline.operators.stations import latest_row_category, snapshot_records, station_means
    from smogline.sources.files import export_json

    # Made-up labelled rows for two registered stations and one unregistered one.
    cols = "ts timestamp_ntz, station string, " + ", ".join(
        f"{c}_z double" for c in ("pm10", "pm25", "co", "o3", "no", "no2", "so2")
    ) + ", aqi double, category int"
    rows = [
        (datetime(2024, 1, 1, 0), "villa_-_sol", 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 120.0, 2),
        (datetime(2024, 1, 1, 1), "villa_-_sol", 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 170.0, 3),
        (datetime(2024, 1, 1, 0), "alto_2da", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, 4),
        (datetime(2024, 1, 1, 0), "ghost", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 10.0, 0),
    ]
    labelled = spark.createDataFrame(rows, cols)
    registry = spark.createDataFrame([("villa_-_sol", 4.6, -74.1), ("alto_2da", 4.7, -74.0)], "station string, lat double, lon double")
    summary = station_means(labelled).join(latest_row_category(labelled), "station")
    records = {r.station: r for r in snapshot_records(summary, registry).collect()}
    assert set(records) == {"villa_-_sol", "alto_2da"}
    sol = records["villa_-_sol"]
    assert (sol.name, sol.category, sol.category_name, sol.color) == ("Villa - Sol", 3, "Dañina", "#e74c3c")
    assert sol.aqi_mean == 145.0 and sol.pm25_z == 0.3 and sol.o3_z == 0.5
    assert records["alto_2da"].aqi_mean is None and records["alto_2da"].name == "Alto 2Da"
    path = posixpath.join(scratch_dir, "snapshot_json")
    export_json(snapshot_records(summary, registry), path)
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    assert "Dañina" in text and "\\u00f1" not in text


def test_day_table_combines_only_with_stored_days(spark, scratch_dir):
    table = DayTable(spark, posixpath.join(scratch_dir, "days"), "station string, n long, day date")
    combined = []

    def largest(rows):
        combined.append(rows.count())
        return rows.groupBy("station", "day").agg(F.max("n").alias("n")).select("station", "n", "day")

    first, second = datetime(2024, 1, 1).date(), datetime(2024, 1, 2).date()
    batch = lambda *rows: spark.createDataFrame(rows, table.schema)
    assert table.merge(batch(("a", 1, first), ("b", 5, first)), largest) == [first]
    assert table.merge(batch(("a", 2, second)), largest) == [second]
    assert combined == []
    assert sorted(table.merge(batch(("a", 3, first), ("b", 4, first), ("a", 1, second)), largest)) == [first, second]
    assert combined == [6]
    assert sorted(map(tuple, table.read().collect())) == [("a", 2, second), ("a", 3, first), ("b", 5, first)]


def test_a_year_of_days_takes_a_partition_for_each_month(spark, scratch_dir):
    path = posixpath.join(scratch_dir, "days")
    table = DayTable(spark, path, "station string, n long, day date")
    days = [datetime(2024, 1, 1).date() + timedelta(days=i) for i in range(366)]
    rows = lambda n, days: spark.createDataFrame([("a", n, day) for day in days], table.schema)
    table.merge(rows(1, days), lambda d: d)
    assert len([name for name in os.listdir(path) if "=" in name]) == 12
    # Days that are replaced or merged leave the others of their months as they are.
    table.replace(rows(2, days[40:42]))
    assert table.merge(rows(5, days[50:51]), lambda d: d.groupBy("station", "day").agg(F.sum("n").alias("n"))) == days[50:51]
    wanted = {day: 1 for day in days} | {day: 2 for day in days[40:42]} | {days[50]: 6}
    assert {r.day: r.n for r in table.read().collect()} == wanted and table.read().count() == 366
    assert {r.day for r in table.read(days[30:33]).collect()} == set(days[30:33])
    assert {r.day for r in table.read(since=days[300]).collect()} == set(days[300:])
