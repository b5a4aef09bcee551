"""Standardized hourly features and the labelled training table.

Plan: cleaned readings -> wide (shuffle on ts, station) -> calendar encodings
-> zero-fill -> global mean and population deviation (one partial aggregate,
seven pairs of numbers, inlined as literals) -> z-scores. The labelled table
joins features to the index on (ts, station); both sides come from
aggregates on those keys, so the join is one-to-one.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.calendar import calendar_columns
from smogline.functions.text import round_half
from smogline.functions.time import format_time
from smogline.operators.cleaning import drop_outliers, iqr_fences, valid_readings
from smogline.operators.reshape import to_wide
from smogline.plans.index import AIR_QUALITY_INDEX_SQL, index_from_raw
from smogline.session import work_dir
from smogline.sources.files import materialize
from smogline.sources.tables import read_raw_readings
from smogline.standard import ENCODING_COLUMNS, POLLUTANT_COLUMNS, Z_COLUMNS


def wide_readings(raw: DataFrame, filtered: bool = True) -> DataFrame:
    """Wide station-hours from cleaned (``filtered``) or merely valid readings."""
    valid = valid_readings(raw)
    return to_wide(drop_outliers(valid) if filtered else valid)


def with_calendar(wide: DataFrame) -> DataFrame:
    """Add hour, month and their sine and cosine encodings."""
    return wide.select("*", *calendar_columns(F.col("ts")))


def scaler_stats(wide: DataFrame, cols=POLLUTANT_COLUMNS) -> DataFrame:
    """Mean and population deviation of each zero-filled column, one row per column."""
    filled = [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    stats = wide.agg(
        *[F.avg(x).alias(f"{c}__mean") for x, c in zip(filled, cols)],
        *[F.stddev_pop(x).alias(f"{c}__sd") for x, c in zip(filled, cols)],
    )
    pairs = ", ".join(f"'{c}', `{c}__mean`, `{c}__sd`" for c in cols)
    return stats.selectExpr(f"stack({len(cols)}, {pairs}) AS (feature, mean, sd)").select(
        "feature", F.coalesce("mean", F.lit(0.0)).alias("mean"), F.coalesce("sd", F.lit(0.0)).alias("sd")
    )


def standardize(wide: DataFrame, stats: DataFrame, cols=POLLUTANT_COLUMNS) -> DataFrame:
    """z = (x - mean) / sd after zero-filling; 0 where sd is 0.

    The statistics are one row per column (seven rows), collected once and
    inlined as literals, so the projection needs no join.
    """
    by_feature = {r["feature"]: (r["mean"], r["sd"]) for r in stats.collect()}
    zs = []
    for c in cols:
        mean, sd = by_feature[c]
        x = F.coalesce(F.col(c), F.lit(0.0))
        z = F.lit(0.0) if sd == 0 else (x - F.lit(mean)) / F.lit(sd)
        zs.append(z.alias(f"{c}_z"))
    return wide.select("ts", "station", *zs, "hour", "month", *ENCODING_COLUMNS)


def features_from_raw(raw: DataFrame) -> DataFrame:
    """The feature table: cleaned wide rows, encodings and z-scores."""
    wide = with_calendar(wide_readings(raw, filtered=True))
    return standardize(wide, scaler_stats(wide))


def attach_labels(features: DataFrame, index: DataFrame) -> DataFrame:
    """Inner join of features and index on (ts, station).

    Both sides are aggregates keyed on (ts, station), so the join is
    one-to-one and Spark co-partitions both sides on those keys.
    """
    return features.join(index.select("ts", "station", "aqi", "category"), ["ts", "station"], "inner")


def labelled_from_raw(raw: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Features joined one-to-one with the index of unfiltered readings."""
    features = features_from_raw(raw) if features is None else features
    return attach_labels(features, index_from_raw(raw))


def wide_readings_query(spark: SparkSession, data_dir: str, filtered: bool = True) -> DataFrame:
    """Wide station-hours of the seven pollutants."""
    return wide_readings(read_raw_readings(spark, data_dir), filtered)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, month and cyclical encodings of each cleaned station-hour."""
    wide = wide_readings(read_raw_readings(spark, data_dir))
    return with_calendar(wide.select("ts", "station"))


def scaler_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler statistics of the cleaned wide table."""
    return scaler_stats(wide_readings(read_raw_readings(spark, data_dir)))


def stored_features(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write fences, scaler statistics and features of these readings under ``out_dir``; return the features."""
    valid = valid_readings(raw)
    fences = materialize(iqr_fences(valid), posixpath.join(out_dir, "fences"))
    wide = with_calendar(to_wide(drop_outliers(valid, fences)))
    wide = materialize(wide, posixpath.join(out_dir, "wide"))
    stats = materialize(scaler_stats(wide), posixpath.join(out_dir, "scaler_stats"))
    return materialize(standardize(wide, stats), posixpath.join(out_dir, "features"))


def stored_labelled(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the labelled table of these readings, and what ``stored_features`` writes, under ``out_dir``."""
    features = stored_features(raw, posixpath.join(out_dir, "features"))
    return materialize(attach_labels(features, index_from_raw(raw)), posixpath.join(out_dir, "labelled"))


def new_features(raw: DataFrame, out_dir: str) -> DataFrame:
    """Features of further readings by the fences and scaler statistics stored under ``out_dir``; nothing is fitted anew."""
    stored = lambda name: raw.sparkSession.read.parquet(posixpath.join(out_dir, name))
    wide = with_calendar(to_wide(drop_outliers(valid_readings(raw), stored("fences"))))
    return standardize(wide, stored("scaler_stats"))


def build_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The preprocessing job: write features, fences and scaler statistics; return the features."""
    return stored_features(read_raw_readings(spark, data_dir), out_dir or work_dir(spark, "build_features"))


def build_labelled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the labelled table the models train and are scored on."""
    return stored_labelled(read_raw_readings(spark, data_dir), out_dir or work_dir(spark, "build_labelled"))


def preview(features: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows by (ts, station), formatted for reading.

    ``orderBy().limit()`` plans as a per-partition top-k merged on the driver,
    so only ``n`` rows per partition move.
    """
    top = features.orderBy("ts", "station").limit(n)
    return top.select(
        format_time(F.col("ts")).alias("ts_text"),
        F.replace(F.col("station"), F.lit("_"), F.lit(" ")).alias("station_text"),
        *[round_half(F.col(c), 3).alias(c) for c in Z_COLUMNS + ENCODING_COLUMNS],
    )


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten first feature rows, formatted."""
    return preview(features_from_raw(read_raw_readings(spark, data_dir)))




# Reference SQL (DuckDB) of the cleaned wide table and the feature table.
WIDE_READINGS_SQL = """
WITH valid AS (
  SELECT ts, station, variable, value FROM raw_readings
  WHERE variable IN ('PM10','PM2.5','CO','OZONO','NO','NO2','SO2')
    AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
), q AS (
  SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM valid GROUP BY variable
), cleaned AS (
  SELECT v.* FROM valid v JOIN q USING (variable)
  WHERE v.value >= q.q1 - 3 * (q.q3 - q.q1) AND v.value <= q.q3 + 3 * (q.q3 - q.q1)
)
SELECT ts, station,
  avg(CASE WHEN variable = 'PM10' THEN value END) AS pm10,
  avg(CASE WHEN variable = 'PM2.5' THEN value END) AS pm25,
  avg(CASE WHEN variable = 'CO' THEN value END) AS co,
  avg(CASE WHEN variable = 'OZONO' THEN value END) AS o3,
  avg(CASE WHEN variable = 'NO' THEN value END) AS no,
  avg(CASE WHEN variable = 'NO2' THEN value END) AS no2,
  avg(CASE WHEN variable = 'SO2' THEN value END) AS so2
FROM cleaned GROUP BY ts, station
"""

_Z = ",\n  ".join(
    f"CASE WHEN s.{c}_sd = 0 THEN 0.0 ELSE (coalesce(w.{c}, 0) - s.{c}_mean) / s.{c}_sd END AS {c}_z"
    for c in POLLUTANT_COLUMNS
)
_STATS = ",\n    ".join(
    f"avg(coalesce({c}, 0)) AS {c}_mean, stddev_pop(coalesce({c}, 0)) AS {c}_sd" for c in POLLUTANT_COLUMNS
)

BUILD_FEATURES_SQL = f"""
WITH w AS ({WIDE_READINGS_SQL}), s AS (SELECT
    {_STATS}
  FROM w)
SELECT w.ts, w.station,
  {_Z},
  CAST(hour(w.ts) AS INTEGER) AS hour, CAST(month(w.ts) AS INTEGER) AS month,
  sin(2 * pi() * hour(w.ts) / 24) AS hour_sin, cos(2 * pi() * hour(w.ts) / 24) AS hour_cos,
  sin(2 * pi() * month(w.ts) / 12) AS month_sin, cos(2 * pi() * month(w.ts) / 12) AS month_cos
FROM w, s
"""

BUILD_LABELLED_SQL = f"""
SELECT f.*, i.aqi, i.category
FROM ({BUILD_FEATURES_SQL}) f JOIN ({AIR_QUALITY_INDEX_SQL}) i USING (ts, station)
"""
