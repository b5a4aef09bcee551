"""Profiling and audit jobs over the raw readings."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.operators import profile
from smogline.operators.cleaning import (
    drop_outliers,
    iqr_fences,
    iqr_fences_approx,
    is_pollutant,
    quarantine,
    select_series,
    valid_readings,
)
from smogline.operators.reshape import network_means
from smogline.plans.features import features_from_raw
from smogline.plans.index import index_from_raw
from smogline.operators.stations import latest_row_category, snapshot_records, station_means
from smogline.session import work_dir
from smogline.sources.files import materialize, write_table
from smogline.sources.tables import read_raw_readings, read_stations


def _raw(spark, data_dir):
    return read_raw_readings(spark, data_dir)


def valid_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutant readings with a usable, non-negative value."""
    return valid_readings(_raw(spark, data_dir))


def iqr_fences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and outlier fences per pollutant."""
    return iqr_fences(valid_readings(_raw(spark, data_dir)))


def iqr_fences_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier fences from approximate quartiles."""
    return iqr_fences_approx(valid_readings(_raw(spark, data_dir)))


def drop_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings inside their pollutant's fences."""
    return drop_outliers(valid_readings(_raw(spark, data_dir)))


def invalid_readings_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every rejected raw row with the first check it fails."""
    raw = _raw(spark, data_dir)
    fences = iqr_fences(valid_readings(raw))
    out = posixpath.join(out_dir or work_dir(spark, "quarantine"), "quarantine")
    return materialize(quarantine(raw, fences), out)


def network_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network mean of each pollutant per hour, uncleaned."""
    return network_means(profile.present_pollutant_rows(_raw(spark, data_dir)))


def missing_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide missing percentage per pollutant."""
    return profile.missing_rates(network_means_query(spark, data_dir))


def station_missing_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and pollutant, percentage of station-hours lacking it."""
    return profile.station_missing_rates(profile.present_pollutant_rows(_raw(spark, data_dir)))


def station_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfiltered rows per station."""
    return profile.station_counts(_raw(spark, data_dir))


def daily_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of every station's pollutant series, empty days as NULL."""
    return profile.daily_means(_raw(spark, data_dir))


def hourly_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours covered per station and day."""
    return profile.hourly_coverage(valid_readings(_raw(spark, data_dir)))


def outage_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting gaps per station."""
    return profile.outage_gaps(_raw(spark, data_dir))


def diurnal_profiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned value by hour of day per station and pollutant."""
    return profile.diurnal_profiles(drop_outliers(valid_readings(_raw(spark, data_dir))))


def late_arrival_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows and worst delay per station."""
    return profile.late_arrival_report(_raw(spark, data_dir))


def duplicate_readings_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, refetches and conflicts per station and variable."""
    return profile.duplicate_readings_report(_raw(spark, data_dir))


def unregistered_stations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting stations missing from the registry."""
    return profile.unregistered_stations(_raw(spark, data_dir), read_stations(spark, data_dir))


def exploration_profiles(
    spark: SparkSession,
    data_dir: str,
    station: str = "centro_valmira",
    variable: str = "PM2.5",
    out_dir: str | None = None,
) -> DataFrame:
    """The profiling job: station counts with their order, plus two side tables.

    Writes the missing rates (sorted ascending) and the daily series of one
    station and pollutant; returns station counts numbered by ascending count.
    """
    raw = _raw(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "exploration_profiles")
    rates = profile.missing_rates(network_means(profile.present_pollutant_rows(raw)))
    write_table(rates.orderBy("missing_pct", "variable").coalesce(1), posixpath.join(out_dir, "missing_rates"))
    series = profile.daily_means(select_series(raw, station, variable))
    write_table(series, posixpath.join(out_dir, "daily_series"))
    counts = profile.station_counts(raw)
    # One row per station: the ordering window holds the station list only.
    w = Window.orderBy("n", "station")
    return counts.select("station", "n", F.row_number().over(w).cast("int").alias("order"))


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage, from raw readings to exported stations.

    Intermediate tables are stored once and counted from storage, so each
    stage is computed a single time.
    """
    raw = _raw(spark, data_dir)
    out_dir = work_dir(spark, "row_audit")
    valid = materialize(valid_readings(raw), posixpath.join(out_dir, "valid"))
    fences = iqr_fences(valid)
    features = materialize(features_from_raw(raw), posixpath.join(out_dir, "features"))
    index = materialize(index_from_raw(raw), posixpath.join(out_dir, "index"))
    labelled = materialize(features.join(index, ["ts", "station"]), posixpath.join(out_dir, "labelled"))
    summary = station_means(labelled).join(latest_row_category(labelled), "station")
    exported = snapshot_records(summary, read_stations(spark, data_dir))
    stages = [
        ("extracted", raw),
        ("pollutant", raw.where(is_pollutant())),
        ("valid", valid),
        ("cleaned", drop_outliers(valid, fences)),
        ("wide", features),
        ("index", index),
        ("labelled", labelled),
        ("stations_exported", exported),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n") for name, df in stages]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result



# Reference SQL (DuckDB dialect over views named after the tables) stating what
# the queries above return; the tests compare the Spark plans with it.
POLLUTANT_LIST_SQL = "('PM10','PM2.5','CO','OZONO','NO','NO2','SO2')"

VALID_READINGS_SQL = f"""
SELECT ts, station, variable, value FROM raw_readings
WHERE variable IN {POLLUTANT_LIST_SQL} AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
"""

IQR_FENCES_SQL = f"""
WITH q AS (
  SELECT variable, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM ({VALID_READINGS_SQL}) GROUP BY variable
)
SELECT variable, n, q1, q3, q3 - q1 AS iqr, q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM q
"""

DROP_OUTLIERS_SQL = f"""
SELECT v.ts, v.station, v.variable, v.value
FROM ({VALID_READINGS_SQL}) v JOIN ({IQR_FENCES_SQL}) f USING (variable)
WHERE v.value >= f.lo AND v.value <= f.hi
"""

PRESENT_POLLUTANT_SQL = f"""
SELECT ts, station, variable, value FROM raw_readings
WHERE variable IN {POLLUTANT_LIST_SQL} AND value IS NOT NULL AND NOT isnan(value)
"""

NETWORK_MEANS_SQL = f"""
SELECT ts,
  avg(CASE WHEN variable = 'PM10' THEN value END) AS pm10,
  avg(CASE WHEN variable = 'PM2.5' THEN value END) AS pm25,
  avg(CASE WHEN variable = 'CO' THEN value END) AS co,
  avg(CASE WHEN variable = 'OZONO' THEN value END) AS o3,
  avg(CASE WHEN variable = 'NO' THEN value END) AS no,
  avg(CASE WHEN variable = 'NO2' THEN value END) AS no2,
  avg(CASE WHEN variable = 'SO2' THEN value END) AS so2
FROM ({PRESENT_POLLUTANT_SQL}) GROUP BY ts
"""

MISSING_RATES_SQL = f"""
WITH m AS ({NETWORK_MEANS_SQL}), l AS (
  SELECT 'PM10' AS variable, count(pm10) AS present, count(*) AS hours FROM m
  UNION ALL SELECT 'PM2.5', count(pm25), count(*) FROM m
  UNION ALL SELECT 'CO', count(co), count(*) FROM m
  UNION ALL SELECT 'OZONO', count(o3), count(*) FROM m
  UNION ALL SELECT 'NO', count(no), count(*) FROM m
  UNION ALL SELECT 'NO2', count(no2), count(*) FROM m
  UNION ALL SELECT 'SO2', count(so2), count(*) FROM m
)
SELECT variable, 100.0 * (hours - present) / hours AS missing_pct FROM l WHERE present > 0
"""

STATION_MISSING_RATES_SQL = f"""
WITH p AS (SELECT DISTINCT station, ts, variable FROM ({PRESENT_POLLUTANT_SQL})),
h AS (SELECT station, count(DISTINCT ts) AS hours FROM p GROUP BY station),
v AS (SELECT station, variable, count(*) AS with_value FROM p GROUP BY station, variable)
SELECT v.station, v.variable, h.hours, 100.0 * (h.hours - v.with_value) / h.hours AS missing_pct
FROM v JOIN h USING (station)
"""

STATION_COUNTS_SQL = "SELECT station, count(*) AS n FROM raw_readings GROUP BY station"

DAILY_MEANS_SQL = f"""
WITH r AS (
  SELECT station, variable, CAST(ts AS DATE) AS day, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM raw_readings WHERE variable IN {POLLUTANT_LIST_SQL}
), m AS (SELECT station, variable, day, avg(value) AS mean FROM r GROUP BY station, variable, day),
s AS (SELECT station, variable, min(day) AS first, max(day) AS last FROM m GROUP BY station, variable),
d AS (
  SELECT station, variable, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM s
)
SELECT d.station, d.variable, d.day, m.mean FROM d LEFT JOIN m USING (station, variable, day)
"""

HOURLY_COVERAGE_SQL = f"""
SELECT station, CAST(ts AS DATE) AS day, CAST(count(DISTINCT ts) AS INTEGER) AS hours_covered,
  count(*) AS readings, CAST(count(DISTINCT variable) AS INTEGER) AS pollutants
FROM ({VALID_READINGS_SQL}) GROUP BY station, CAST(ts AS DATE)
"""

OUTAGE_GAPS_SQL = """
WITH h AS (SELECT DISTINCT station, ts FROM raw_readings WHERE value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT station, ts, lag(ts) OVER (PARTITION BY station ORDER BY ts) AS prev FROM h)
SELECT station, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
  CAST(ceil((epoch_us(ts) - epoch_us(prev)) / 3600000000.0) - 1 AS BIGINT) AS missing_hours
FROM p WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 3600000000
"""

DIURNAL_PROFILES_SQL = f"""
SELECT station, variable, CAST(hour(ts) AS INTEGER) AS hour, avg(value) AS mean, count(*) AS n
FROM ({DROP_OUTLIERS_SQL}) GROUP BY station, variable, hour(ts)
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT station, fetched_at, (epoch_us(fetched_at) - epoch_us(ts)) / 3600000000.0 AS delay FROM raw_readings)
SELECT station, count(*) AS rows, count(*) FILTER (WHERE delay > 72) AS late_rows,
  count(*) FILTER (WHERE delay > 72) / count(*) AS late_share, max(delay) AS max_delay_hours,
  max(fetched_at) AS last_fetched_at
FROM d GROUP BY station
"""

DUPLICATE_READINGS_REPORT_SQL = """
WITH r AS (
  SELECT ts, station, variable, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at FROM raw_readings
), w AS (SELECT ts, station, variable, value, fetched_at, count(*) AS copies FROM r GROUP BY ALL),
h AS (
  SELECT station, variable, ts, sum(copies) AS rows, count(*) AS distinct_rows,
    count(DISTINCT value) AS vals, count(DISTINCT fetched_at) AS fetches
  FROM w GROUP BY station, variable, ts
)
SELECT station, variable, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS hours,
  CAST(sum(rows) - sum(distinct_rows) AS BIGINT) AS exact_duplicates,
  count(*) FILTER (WHERE vals >= 2) AS conflicting_hours, count(*) FILTER (WHERE fetches >= 2) AS refetched_hours
FROM h GROUP BY station, variable
"""

UNREGISTERED_STATIONS_SQL = """
SELECT station, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM raw_readings
WHERE station NOT IN (SELECT station FROM stations) GROUP BY station
"""
