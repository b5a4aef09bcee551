"""Reports over the hourly index: daily worst hours, episodes, changes, rankings.

Windows here partition by station over index rows, of which a station has at
most one per hour; the covered span bounds every window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.time import hour_number


def daily_worst_category(index: DataFrame, unhealthy_from: int = 2) -> DataFrame:
    """Per station and day: worst index, worst category and unhealthy hours."""
    return index.groupBy("station", F.to_date("ts").alias("day")).agg(
        F.max("aqi").alias("max_aqi"),
        F.max("category").alias("worst_category"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("category") >= unhealthy_from).alias("unhealthy_hours"),
    )


def pollution_episodes(index: DataFrame, from_category: int = 2) -> DataFrame:
    """Maximal runs of consecutive hours at ``from_category`` or worse, per station.

    Gaps-and-islands: within a station's qualifying hours, hour number minus
    row number is constant along a run of consecutive hours.
    """
    bad = index.where(F.col("category") >= from_category).select(
        "station", "ts", "aqi", "category", hour_number(F.col("ts")).alias("h")
    )
    w = Window.partitionBy("station").orderBy("ts")
    runs = bad.withColumn("run", F.col("h") - F.row_number().over(w))
    return runs.groupBy("station", "run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("hours"),
        F.max("aqi").alias("peak_aqi"),
        F.max("category").alias("worst_category"),
    ).drop("run")


def category_change_events(index: DataFrame) -> DataFrame:
    """Index rows whose category differs from the station's previous index row."""
    w = Window.partitionBy("station").orderBy("ts")
    prev = index.select(
        "ts",
        "station",
        "category",
        F.lag("category").over(w).alias("previous_category"),
        F.lag("ts").over(w).alias("previous_ts"),
    )
    return prev.where(
        F.col("previous_ts").isNotNull() & ~F.col("category").eqNullSafe(F.col("previous_category"))
    ).select(
        "ts",
        "station",
        "previous_category",
        "category",
        (hour_number(F.col("ts")) - hour_number(F.col("previous_ts"))).alias("hours_since_previous"),
    )


def top_polluted_hours(index: DataFrame, n: int = 10) -> DataFrame:
    """Per station, the ``n`` hours with the largest index, ties by earlier hour.

    The ranking window is filtered to ``rank <= n``, which Spark plans as a
    per-partition group limit before the shuffle, so each task forwards at
    most ``n`` rows per station.
    """
    w = Window.partitionBy("station").orderBy(F.col("aqi").desc(), F.col("ts").asc())
    ranked = index.where(F.col("aqi").isNotNull()).select(
        "station", F.row_number().over(w).alias("rank"), "ts", "aqi", "category"
    )
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def monthly_category_shares(index: DataFrame) -> DataFrame:
    """Per station and month, each category's share of the index hours."""
    per_cat = index.groupBy("station", F.trunc("ts", "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("hours")
    )
    totals = per_cat.groupBy("station", "month").agg(F.sum("hours").alias("total"))
    return per_cat.join(totals, ["station", "month"]).select(
        "station", "month", "category", "hours", (F.col("hours") / F.col("total")).alias("share")
    )


def station_aqi_percentiles(index: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each station's index.

    ``percentile_approx`` keeps a mergeable sketch per station, so partial
    aggregates combine across tasks and memory stays bounded by ``accuracy``.
    """
    return index.where(F.col("aqi").isNotNull()).groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("aqi", [0.5, 0.9, 0.99], accuracy).alias("p"),
    ).select("station", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))
