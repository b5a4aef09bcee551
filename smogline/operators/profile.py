"""Profiles of the raw readings: counts, coverage, gaps, delays and repeats.

All of these are grouped aggregates that Spark computes partially on each
input split before shuffling, so a station holding a large share of the rows
costs one partial row per split, not a hot task. Gap finding runs a window
over a station's distinct hours only, which the covered span bounds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.time import hours_between
from smogline.operators.cleaning import is_pollutant
from smogline.operators.reshape import network_means
from smogline.sources.tables import nan_as_null
from smogline.standard import WIDE_COLUMNS


def station_counts(raw: DataFrame) -> DataFrame:
    """Rows per station over the unfiltered readings."""
    return raw.groupBy("station").agg(F.count(F.lit(1)).alias("n"))


def present_pollutant_rows(raw: DataFrame) -> DataFrame:
    """Pollutant rows carrying a value that is neither NULL nor NaN; negatives count."""
    value = F.col("value")
    return raw.where(is_pollutant() & value.isNotNull() & ~F.isnan(value)).select("ts", "station", "variable", "value")


def missing_rates(means: DataFrame, columns: Mapping[str, str] = WIDE_COLUMNS) -> DataFrame:
    """Per pollutant, the percentage of network hours where it is missing.

    Pollutants never reported have no row.
    """
    aggs = []
    for v, c in columns.items():
        aggs.append(F.count(F.col(c)).alias(f"{c}__present"))
    totals = means.agg(F.count(F.lit(1)).alias("hours"), *aggs)
    pairs = ", ".join(f"'{v}', `{c}__present`" for v, c in columns.items())
    long = totals.selectExpr("hours", f"stack({len(columns)}, {pairs}) AS (variable, present)")
    return long.where(F.col("present") > 0).select(
        "variable",
        (F.lit(100.0) * (F.col("hours") - F.col("present")) / F.col("hours")).alias("missing_pct"),
    )


def station_missing_rates(present: DataFrame) -> DataFrame:
    """Per station and pollutant, the share of the station's hours lacking it.

    Two small aggregates: distinct (station, ts, variable) counted per
    (station, variable), and station-hours per station; joined on station.
    """
    per_hour = present.select("station", "ts", "variable").distinct()
    per_var = per_hour.groupBy("station", "variable").agg(F.count(F.lit(1)).alias("with_value"))
    hours = per_hour.select("station", "ts").distinct().groupBy("station").agg(F.count(F.lit(1)).alias("hours"))
    return per_var.join(hours, "station").select(
        "station",
        "variable",
        "hours",
        (F.lit(100.0) * (F.col("hours") - F.col("with_value")) / F.col("hours")).alias("missing_pct"),
    )


def daily_means(raw: DataFrame) -> DataFrame:
    """Daily mean per station and pollutant, with empty days inside a series as NULL.

    Day means are one grouped aggregate; each series' calendar is generated
    from its first and last day with ``sequence`` and left-joined to them.
    """
    rows = raw.where(is_pollutant()).select(
        "station", "variable", F.to_date("ts").alias("day"), nan_as_null("value").alias("value")
    )
    means = rows.groupBy("station", "variable", "day").agg(F.avg("value").alias("mean"))
    spans = means.groupBy("station", "variable").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("station", "variable", F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(means, ["station", "variable", "day"], "left").select("station", "variable", "day", "mean")


def hourly_coverage(valid: DataFrame) -> DataFrame:
    """Per station and day: hours with a valid reading, rows, and pollutants seen."""
    return valid.groupBy("station", F.to_date("ts").alias("day")).agg(
        F.count_distinct("ts").cast("int").alias("hours_covered"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("variable").cast("int").alias("pollutants"),
    )


def outage_gaps(raw: DataFrame) -> DataFrame:
    """Runs of missing hours between two reported hours of a station."""
    value = F.col("value")
    hours = raw.where(value.isNotNull() & ~F.isnan(value)).select("station", "ts").distinct()
    w = Window.partitionBy("station").orderBy("ts")
    paired = hours.select("station", F.col("ts").alias("later"), F.lag("ts").over(w).alias("earlier"))
    span = hours_between(F.col("later"), F.col("earlier"))
    return paired.where(F.col("earlier").isNotNull() & (span > 1)).select(
        "station",
        (F.col("earlier") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("later") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (F.ceil(span) - 1).cast("long").alias("missing_hours"),
    )


def diurnal_profiles(cleaned: DataFrame) -> DataFrame:
    """Mean cleaned value per station, pollutant and hour of day."""
    return cleaned.groupBy("station", "variable", F.hour("ts").cast("int").alias("hour")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def late_arrival_report(raw: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """Per station: rows, rows fetched more than ``late_hours`` after their hour, worst delay."""
    delay = hours_between(F.col("fetched_at"), F.col("ts"))
    return (
        raw.select("station", "fetched_at", delay.alias("delay"))
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > F.lit(late_hours)).alias("late_rows"),
            F.max("delay").alias("max_delay_hours"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .select(
            "station", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"),
            "max_delay_hours", "last_fetched_at",
        )
    )


def duplicate_readings_report(raw: DataFrame) -> DataFrame:
    """Per station and variable: repeats, refetched hours and conflicting hours.

    Two aggregation levels: per (station, variable, ts) first, which counts
    whole-row repeats and tells whether the hour has two different values or
    fetch times (its minimum differs from its maximum, so no distinct count
    is needed), then per (station, variable). Hardly any row repeats whole, so
    rows are dealt out by hour once, which serves both groupings by hour.
    """
    rows = raw.select("ts", "station", "variable", nan_as_null("value").alias("value"), "fetched_at")
    whole = rows.repartition("station", "variable", "ts").groupBy("ts", "station", "variable", "value", "fetched_at").agg(F.count(F.lit(1)).alias("copies"))
    per_hour = whole.groupBy("station", "variable", "ts").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.min("value") < F.max("value")).alias("conflicting"),
        (F.min("fetched_at") < F.max("fetched_at")).alias("refetched"),
    )
    return per_hour.groupBy("station", "variable").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("hours"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("exact_duplicates"),
        F.count_if(F.col("conflicting")).alias("conflicting_hours"),
        F.count_if(F.col("refetched")).alias("refetched_hours"),
    )


def unregistered_stations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Reporting stations missing from the registry, with their rows and time span.

    Readings are aggregated per station first; the anti join then runs on one
    row per station.
    """
    per_station = raw.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_station.join(stations.select("station"), "station", "left_anti")


__all__ = [
    "daily_means",
    "diurnal_profiles",
    "duplicate_readings_report",
    "hourly_coverage",
    "late_arrival_report",
    "missing_rates",
    "network_means",
    "outage_gaps",
    "present_pollutant_rows",
    "station_counts",
    "station_missing_rates",
    "unregistered_stations",
]
