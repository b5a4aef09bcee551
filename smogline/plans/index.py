"""Hourly air-quality index per station.

Plan: valid readings -> wide (shuffle on ts, station) -> trailing means (one
shuffle on station, one Window operator) -> sub-indices, overall index and
category as projections in the same generated-code stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.index import index_category, overall_index, sub_index
from smogline.operators.cleaning import valid_readings
from smogline.operators.reshape import to_wide
from smogline.operators.units import in_standard_units
from smogline.operators.windows import period_means
from smogline.session import work_dir
from smogline.sources.files import materialize, write_table
from smogline.sources.tables import read_channel_units, read_raw_readings
from smogline.standard import PERIODS, SUB_INDEX_COLUMNS, WIDE_COLUMNS, bands_for

# Sub-indices this close to each other count as equal.
TIE = 1e-9


def sub_indices(periods: DataFrame, gaps: str = "zero") -> DataFrame:
    """Sub-index of each period mean by its pollutant's bands."""
    cols = [
        sub_index(F.col(p.column), bands_for(p.column), gaps).alias(SUB_INDEX_COLUMNS[p.column]) for p in PERIODS
    ]
    return periods.select("ts", "station", *cols)


def index_from_sub_indices(subs: DataFrame, on_null: int | None = 4) -> DataFrame:
    """Overall index (largest sub-index) and its category."""
    aqi = overall_index([F.col(SUB_INDEX_COLUMNS[p.column]) for p in PERIODS])
    return subs.select("ts", "station", aqi.alias("aqi")).withColumn("category", index_category(F.col("aqi"), on_null))


def index_from_raw(raw: DataFrame, frame: str = "rows", gaps: str = "zero", on_null: int | None = 4) -> DataFrame:
    """The index from raw readings: valid values, no outlier removal."""
    wide = to_wide(valid_readings(raw))
    return index_from_sub_indices(sub_indices(period_means(wide, frame=frame), gaps), on_null)


def period_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing row-counted means of the unfiltered wide readings."""
    return period_means(to_wide(valid_readings(read_raw_readings(spark, data_dir))))


def sub_indices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-indices of the row-counted period means."""
    return sub_indices(period_means_query(spark, data_dir))


def air_quality_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly index and category per station, as the project defines it, written as a table.

    Periods count rows, a mean between two bands scores 0, and a missing index
    gets the worst category.
    """
    path = posixpath.join(out_dir or work_dir(spark, "air_quality_index"), "index")
    return materialize(index_from_raw(read_raw_readings(spark, data_dir)), path)


def air_quality_index_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index with clock-time periods, truncated band gaps and NULL kept NULL."""
    return index_from_raw(read_raw_readings(spark, data_dir), frame="time", gaps="truncate", on_null=None)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours per index category, in code order."""
    return air_quality_index(spark, data_dir).groupBy("category").agg(F.count(F.lit(1)).alias("n")).orderBy("category")


def readings_in_standard_units(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid readings in micrograms per cubic metre, as the index bands assume.

    Readings without a usable unit are set aside in the part ``usable=false`` of
    the same table.
    """
    path = posixpath.join(out_dir or work_dir(spark, "readings_in_standard_units"), "readings")
    converted = in_standard_units(valid_readings(read_raw_readings(spark, data_dir)), read_channel_units(spark, data_dir))
    write_table(converted.withColumn("usable", F.col("value").isNotNull()), path, ("usable",))
    return spark.read.schema(converted.schema.add("usable", "boolean")).parquet(path).where("usable").drop("usable")


def dominant_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month, the hours in which each pollutant set the index, and their share.

    Pollutants whose sub-indices tie for the largest each get the hour.
    """
    subs = sub_indices_query(spark, data_dir)
    source = {column: pollutant for pollutant, column in WIDE_COLUMNS.items()}
    names = {source[p.source]: SUB_INDEX_COLUMNS[p.column] for p in PERIODS}
    aqi = overall_index([F.col(c) for c in names.values()])
    hours = subs.withColumns({"aqi": aqi, "month": F.trunc("ts", "month")}).where("aqi IS NOT NULL")
    sets = lambda c: F.count_if(F.abs(F.col(c) - F.col("aqi")) <= TIE)
    counts = hours.groupBy("station", "month").agg(F.count(F.lit(1)).alias("all"), F.array(*(F.struct(F.lit(name).alias("variable"), sets(c).alias("hours")) for name, c in names.items())).alias("sets"))
    found = counts.select("station", "month", "all", F.inline("sets")).where("hours > 0")
    return found.select("station", "month", "variable", "hours", (F.col("hours") / F.col("all")).alias("share"))


# Reference SQL for the index, used by the tests as an independent check.
AIR_QUALITY_INDEX_SQL = """
WITH valid AS (
  SELECT ts, station, variable, value FROM raw_readings
  WHERE variable IN ('PM10','PM2.5','CO','OZONO','NO','NO2','SO2')
    AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
), wide AS (
  SELECT ts, station,
    avg(CASE WHEN variable = 'PM10' THEN value END) AS pm10,
    avg(CASE WHEN variable = 'PM2.5' THEN value END) AS pm25,
    avg(CASE WHEN variable = 'CO' THEN value END) AS co,
    avg(CASE WHEN variable = 'OZONO' THEN value END) AS o3,
    avg(CASE WHEN variable = 'SO2' THEN value END) AS so2,
    avg(CASE WHEN variable = 'NO2' THEN value END) AS no2
  FROM valid GROUP BY ts, station
), pm AS (
  SELECT ts, station,
    avg(pm10) OVER w24 AS pm10_24, avg(pm25) OVER w24 AS pm25_24,
    avg(co) OVER w8 AS co_8, avg(o3) OVER w8 AS o3_8, so2 AS so2_1, no2 AS no2_1
  FROM wide
  WINDOW w24 AS (PARTITION BY station ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
         w8 AS (PARTITION BY station ORDER BY ts ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
), si AS (
  SELECT ts, station,
    CASE WHEN pm10_24 IS NULL THEN NULL WHEN pm10_24 > 604 THEN 500.0
      WHEN pm10_24 BETWEEN 0 AND 54 THEN (50.0/54.0)*(pm10_24-0)+0
      WHEN pm10_24 BETWEEN 55 AND 154 THEN (49.0/99.0)*(pm10_24-55)+51
      WHEN pm10_24 BETWEEN 155 AND 254 THEN (49.0/99.0)*(pm10_24-155)+101
      WHEN pm10_24 BETWEEN 255 AND 354 THEN (49.0/99.0)*(pm10_24-255)+151
      WHEN pm10_24 BETWEEN 355 AND 424 THEN (99.0/69.0)*(pm10_24-355)+201
      WHEN pm10_24 BETWEEN 425 AND 604 THEN (199.0/179.0)*(pm10_24-425)+301
      ELSE 0.0 END AS si_pm10,
    CASE WHEN pm25_24 IS NULL THEN NULL WHEN pm25_24 > 500 THEN 500.0
      WHEN pm25_24 BETWEEN 0 AND 12 THEN (50.0/12.0)*(pm25_24-0)+0
      WHEN pm25_24 BETWEEN 13 AND 37 THEN (49.0/24.0)*(pm25_24-13)+51
      WHEN pm25_24 BETWEEN 38 AND 55 THEN (49.0/17.0)*(pm25_24-38)+101
      WHEN pm25_24 BETWEEN 56 AND 150 THEN (49.0/94.0)*(pm25_24-56)+151
      WHEN pm25_24 BETWEEN 151 AND 250 THEN (99.0/99.0)*(pm25_24-151)+201
      WHEN pm25_24 BETWEEN 251 AND 500 THEN (199.0/249.0)*(pm25_24-251)+301
      ELSE 0.0 END AS si_pm25,
    CASE WHEN co_8 IS NULL THEN NULL WHEN co_8 > 57703 THEN 500.0
      WHEN co_8 BETWEEN 0 AND 5094 THEN (50.0/5094.0)*(co_8-0)+0
      WHEN co_8 BETWEEN 5095 AND 10819 THEN (49.0/5724.0)*(co_8-5095)+51
      WHEN co_8 BETWEEN 10820 AND 14254 THEN (49.0/3434.0)*(co_8-10820)+101
      WHEN co_8 BETWEEN 14255 AND 17688 THEN (49.0/3433.0)*(co_8-14255)+151
      WHEN co_8 BETWEEN 17689 AND 34862 THEN (99.0/17173.0)*(co_8-17689)+201
      WHEN co_8 BETWEEN 34863 AND 57703 THEN (199.0/22840.0)*(co_8-34863)+301
      ELSE 0.0 END AS si_co,
    CASE WHEN o3_8 IS NULL THEN NULL WHEN o3_8 > 1185 THEN 500.0
      WHEN o3_8 BETWEEN 0 AND 106 THEN (50.0/106.0)*(o3_8-0)+0
      WHEN o3_8 BETWEEN 107 AND 138 THEN (49.0/31.0)*(o3_8-107)+51
      WHEN o3_8 BETWEEN 139 AND 167 THEN (49.0/28.0)*(o3_8-139)+101
      WHEN o3_8 BETWEEN 168 AND 207 THEN (49.0/39.0)*(o3_8-168)+151
      WHEN o3_8 BETWEEN 208 AND 393 THEN (99.0/185.0)*(o3_8-208)+201
      WHEN o3_8 BETWEEN 394 AND 1185 THEN (199.0/791.0)*(o3_8-394)+301
      ELSE 0.0 END AS si_o3,
    CASE WHEN so2_1 IS NULL THEN NULL WHEN so2_1 > 2629 THEN 500.0
      WHEN so2_1 BETWEEN 0 AND 93 THEN (50.0/93.0)*(so2_1-0)+0
      WHEN so2_1 BETWEEN 94 AND 197 THEN (49.0/103.0)*(so2_1-94)+51
      WHEN so2_1 BETWEEN 198 AND 486 THEN (49.0/288.0)*(so2_1-198)+101
      WHEN so2_1 BETWEEN 487 AND 797 THEN (49.0/310.0)*(so2_1-487)+151
      WHEN so2_1 BETWEEN 798 AND 1583 THEN (99.0/785.0)*(so2_1-798)+201
      WHEN so2_1 BETWEEN 1584 AND 2629 THEN (199.0/1045.0)*(so2_1-1584)+301
      ELSE 0.0 END AS si_so2,
    CASE WHEN no2_1 IS NULL THEN NULL WHEN no2_1 > 3853 THEN 500.0
      WHEN no2_1 BETWEEN 0 AND 100 THEN (50.0/100.0)*(no2_1-0)+0
      WHEN no2_1 BETWEEN 101 AND 189 THEN (49.0/88.0)*(no2_1-101)+51
      WHEN no2_1 BETWEEN 190 AND 677 THEN (49.0/487.0)*(no2_1-190)+101
      WHEN no2_1 BETWEEN 678 AND 1221 THEN (49.0/543.0)*(no2_1-678)+151
      WHEN no2_1 BETWEEN 1222 AND 2349 THEN (99.0/1127.0)*(no2_1-1222)+201
      WHEN no2_1 BETWEEN 2350 AND 3853 THEN (199.0/1503.0)*(no2_1-2350)+301
      ELSE 0.0 END AS si_no2
  FROM pm
)
SELECT ts, station, greatest(si_pm10, si_pm25, si_co, si_o3, si_so2, si_no2) AS aqi,
  CASE WHEN greatest(si_pm10, si_pm25, si_co, si_o3, si_so2, si_no2) <= 50 THEN 0
       WHEN greatest(si_pm10, si_pm25, si_co, si_o3, si_so2, si_no2) <= 100 THEN 1
       WHEN greatest(si_pm10, si_pm25, si_co, si_o3, si_so2, si_no2) <= 150 THEN 2
       WHEN greatest(si_pm10, si_pm25, si_co, si_o3, si_so2, si_no2) <= 200 THEN 3
       ELSE 4 END AS category
FROM si
"""
