"""Station-level jobs: latest values, means, names, ranking and snapshot records."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import stations as st
from smogline.plans.features import BUILD_LABELLED_SQL, labelled_from_raw
from smogline.session import work_dir
from smogline.sources.files import export_json, materialize
from smogline.sources.tables import read_raw_readings, read_stations


def _labelled(spark, data_dir):
    return labelled_from_raw(read_raw_readings(spark, data_dir))


def latest_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known value of every feature, the index and the category per station."""
    return st.latest_per_station(_labelled(spark, data_dir))


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mean index and z-scores per station."""
    return st.station_means(_labelled(spark, data_dir))


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every registered station."""
    return st.display_names(read_stations(spark, data_dir))


def search_stations(spark: SparkSession, data_dir: str, text: str = "VILLA") -> DataFrame:
    """Registered stations whose display name contains ``text``, ignoring case."""
    return st.search_stations(st.display_names(read_stations(spark, data_dir)), text)


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered stations by mean index, worst first."""
    return st.station_ranking(st.station_means(_labelled(spark, data_dir)), read_stations(spark, data_dir))


def snapshot_from_labelled(labelled: DataFrame, stations: DataFrame, categories: DataFrame) -> DataFrame:
    """Snapshot records, with each station's category given by ``categories``."""
    summary = st.station_means(labelled).join(categories, "station", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit(0))
    )
    return st.snapshot_records(summary, stations)


def station_snapshot_rule_based(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot whose category is the station's latest labelled category; exported as JSON."""
    labelled = _labelled(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "station_snapshot_rule_based")
    records = snapshot_from_labelled(labelled, read_stations(spark, data_dir), st.latest_row_category(labelled))
    records = materialize(records, posixpath.join(out_dir, "snapshot"))
    export_json(records, posixpath.join(out_dir, "snapshot_json"))
    return records


# Reference SQL (DuckDB) of the per-station summaries over the labelled table.
_LABELLED = f"({BUILD_LABELLED_SQL})"
_Z = ("pm10_z", "pm25_z", "co_z", "o3_z", "no_z", "no2_z", "so2_z")
_ENC = ("hour_sin", "hour_cos", "month_sin", "month_cos")

STATION_MEANS_SQL = f"""
SELECT station, count(*) AS rows, avg(aqi) AS aqi_mean, {", ".join(f"avg({c}) AS {c}_mean" for c in _Z)}
FROM {_LABELLED} GROUP BY station
"""

LATEST_PER_STATION_SQL = f"""
SELECT station, max(ts) AS ts,
  {", ".join(f"arg_max({c}, ts) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _Z + _ENC + ("aqi", "category"))}
FROM {_LABELLED} GROUP BY station
"""
