"""The nightly run: new report pages in, current categories of all stations out.

Readings and index are stored tables. A run merges what the new pages give into
the readings and scores only the stations that these pages mention; the index of
all others is carried over.
"""

from __future__ import annotations

import datetime
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.text import display_name
from smogline.functions.time import ntz_literal
from smogline.operators.current import latest_page_values
from smogline.operators.reshape import append_batches
from smogline.operators.stations import category_columns
from smogline.plans.index import index_from_raw
from smogline.session import work_dir
from smogline.sources.files import export_json, materialize
from smogline.sources.pages import extract_readings
from smogline.sources.tables import read_report_pages, read_stations


def take_in(pages: DataFrame, out_dir: str, readings: DataFrame | None = None, index: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Current readings and hourly index after these pages, written under ``out_dir``.

    ``readings`` and ``index`` are what earlier runs stored. Of several pages that
    give a value for the same hour, the one fetched last counts.
    """
    new = materialize(latest_page_values(extract_readings(pages, keep_fetched_at=True)), posixpath.join(out_dir, "new"))
    merged = new if readings is None else latest_page_values(append_batches([readings, new]))
    merged = materialize(merged, posixpath.join(out_dir, "readings"))
    touched = new.select("station").distinct()
    scored = index_from_raw(merged.join(touched, "station", "left_semi"))
    if index is not None:
        scored = append_batches([index.join(touched, "station", "left_anti"), scored])
    return merged, materialize(scored, posixpath.join(out_dir, "index"))


def station_states(index: DataFrame) -> DataFrame:
    """Each station's latest index row."""
    latest = F.max_by(F.struct("ts", "aqi", "category"), "ts").alias("state")
    return index.groupBy("station").agg(latest).select("station", "state.*")


def nightly_station_bulletin(spark: SparkSession, data_dir: str, since: datetime.datetime = datetime.datetime(2025, 1, 1), out_dir: str | None = None) -> DataFrame:
    """Every registered station's current category after the pages fetched later than ``since``, and whether it changed.

    Pages up to ``since`` count as published by earlier runs. The records are
    exported as JSON.
    """
    out_dir = out_dir or work_dir(spark, "nightly_station_bulletin")
    pages, new = read_report_pages(spark, data_dir), F.col("fetched_at") > ntz_literal(since)
    readings, index = take_in(pages.where(~new), posixpath.join(out_dir, "earlier"))
    _, current = take_in(pages.where(new), posixpath.join(out_dir, "now"), readings, index)
    previous = station_states(index).select("station", F.col("category").alias("previous_category"))
    states = station_states(current).join(read_stations(spark, data_dir).select("station"), "station").join(previous, "station", "left")
    changed = ~F.col("category").eqNullSafe(F.col("previous_category"))
    records = states.select(
        "station", display_name(F.col("station")).alias("name"), "ts", "aqi", F.col("category").cast("int").alias("category"),
        *category_columns(F.col("category")), F.col("previous_category").cast("int").alias("previous_category"), changed.alias("changed"),
    )
    records = materialize(records, posixpath.join(out_dir, "bulletin"))
    export_json(records, posixpath.join(out_dir, "bulletin_json"))
    return records
