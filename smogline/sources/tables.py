"""Readers for the three raw tables, with declared schemas.

Each reader names only the columns it declares, so Catalyst prunes the Parquet
scan to what a query uses and pushes its filters into the reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_READINGS_SCHEMA = StructType([
    StructField("ts", TimestampNTZType()),
    StructField("station", StringType()),
    StructField("variable", StringType()),
    StructField("value", DoubleType()),
    StructField("fetched_at", TimestampNTZType()),
])

REPORT_PAGES_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("report_date", DateType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("html", StringType()),
])

STATIONS_SCHEMA = StructType([
    StructField("station", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
])

STATION_PERIODS_SCHEMA = StructType([
    StructField("station", StringType()),
    StructField("active_from", DateType()),
    StructField("active_to", DateType()),
])

CHANNEL_UNITS_SCHEMA = StructType([
    StructField("record_id", LongType()),
    StructField("station", StringType()),
    StructField("variable", StringType()),
    StructField("unit", StringType()),
    StructField("valid_from", DateType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of one named table inside a data folder."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long raw readings: one row per downloaded hourly value, unchecked."""
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(table_path(data_dir, "raw_readings"))


def read_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved daily report pages, one row per download."""
    return spark.read.schema(REPORT_PAGES_SCHEMA).parquet(table_path(data_dir, "report_pages"))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station registry: code, latitude and longitude."""
    return spark.read.schema(STATIONS_SCHEMA).parquet(table_path(data_dir, "stations"))


def nan_as_null(c: Column | str) -> Column:
    """A double column with NaN read as NULL, as the source's missing marker."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def read_station_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days between which each registered station was meant to report."""
    return spark.read.schema(STATION_PERIODS_SCHEMA).parquet(table_path(data_dir, "station_periods"))


def read_channel_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of the units in which stations' channels report."""
    return spark.read.schema(CHANNEL_UNITS_SCHEMA).parquet(table_path(data_dir, "channel_units"))
