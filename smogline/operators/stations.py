"""Per-station summaries: latest values, all-time means, names, snapshot records.

Latest values and means come out of one ``groupBy("station")``: ``max_by``
keyed on the hour of each non-NULL value replaces a sort, and partial
aggregation keeps a hot station to one partial row per task. The registry
join is left to adaptive execution, which broadcasts it only when its
measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.text import contains_ignore_case, display_name, round_half
from smogline.standard import CATEGORIES, ENCODING_COLUMNS, Z_COLUMNS

LATEST_COLUMNS = Z_COLUMNS + ENCODING_COLUMNS + ("aqi", "category")


def _latest(c: str) -> Column:
    # Value of the row with the greatest ts among rows where c is not NULL.
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ts"))).alias(c)


def latest_per_station(labelled: DataFrame, columns=LATEST_COLUMNS) -> DataFrame:
    """Greatest ts and, per column, its latest non-NULL value; values may mix rows."""
    return labelled.groupBy("station").agg(F.max("ts").alias("ts"), *[_latest(c) for c in columns])


def station_means(labelled: DataFrame) -> DataFrame:
    """Labelled rows, mean index and mean of each z column per station."""
    return labelled.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("aqi").alias("aqi_mean"),
        *[F.avg(c).alias(f"{c}_mean") for c in Z_COLUMNS],
    )


def display_names(stations: DataFrame) -> DataFrame:
    """Readable name of every registered station."""
    return stations.select("station", display_name(F.col("station")).alias("name"))


def search_stations(names: DataFrame, text: str = "VILLA") -> DataFrame:
    """Stations whose display name contains ``text``, ignoring case; '' matches all."""
    return names.where(contains_ignore_case(F.col("name"), text))


def _lookup(mapping: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])[key]


CATEGORY_NAMES = {code: name for code, name, _ in CATEGORIES}
CATEGORY_COLORS = {code: color for code, _, color in CATEGORIES}


def category_columns(category: Column) -> list[Column]:
    """Name and map colour of a category."""
    return [_lookup(CATEGORY_NAMES, category).alias("category_name"), _lookup(CATEGORY_COLORS, category).alias("color")]


def snapshot_records(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Station records for the map: name, place, category with name and colour, means.

    ``summary`` holds station, category and station_means' columns. Stations
    missing from the registry are dropped by the inner join.
    """
    joined = summary.join(stations.select("station", "lat", "lon"), "station", "inner")
    category = F.col("category")
    z_out = ("pm25", "pm10", "co", "no2", "so2", "o3")
    return joined.select(
        "station",
        display_name(F.col("station")).alias("name"),
        "lat",
        "lon",
        category.cast("int").alias("category"),
        *category_columns(category),
        round_half(F.col("aqi_mean"), 1).alias("aqi_mean"),
        *[round_half(F.col(f"{p}_z_mean"), 3).alias(f"{p}_z") for p in z_out],
    )


def latest_row_category(labelled: DataFrame) -> DataFrame:
    """Category of each station's latest labelled row (greatest ts)."""
    return labelled.groupBy("station").agg(F.max_by("category", "ts").alias("category"))


def station_ranking(means: DataFrame, stations: DataFrame) -> DataFrame:
    """Registered stations ranked by mean index, worst first; equal means share a rank."""
    ranked = means.join(stations.select("station"), "station", "inner").select(
        "station", display_name(F.col("station")).alias("name"), "aqi_mean"
    )
    # One row per registered station: a single ordered partition is bounded
    # by the size of the registry, not by the readings.
    w = Window.orderBy(F.col("aqi_mean").desc_nulls_last())
    return ranked.select("station", "name", "aqi_mean", F.dense_rank().over(w).cast("int").alias("rank"))


__all__ = [
    "category_columns",
    "display_names",
    "latest_per_station",
    "latest_row_category",
    "search_stations",
    "snapshot_records",
    "station_means",
    "station_ranking",
]
