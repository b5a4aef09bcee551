"""Data-quality reports that size how gaps in the record affect the index.

Both build on one-row-per-station-hour tables, so their shuffles and windows
stay bounded per station by the covered span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.time import MICROS_PER_HOUR, epoch_micros
from smogline.operators.cleaning import valid_readings
from smogline.operators.reshape import to_wide
from smogline.operators.windows import period_means
from smogline.plans.index import index_from_sub_indices, sub_indices
from smogline.sources.tables import read_raw_readings
from smogline.standard import POLLUTANT_COLUMNS


def hour_completeness(wide: DataFrame) -> DataFrame:
    """Per station and month: clock hours in the station's span, hours reported, hours with all pollutants.

    The span runs from the station's first to its last reported hour; each
    month gets the part of it that falls inside the month, computed from the
    bounds without listing hours.
    """
    complete = F.lit(True)
    for c in POLLUTANT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    per_month = wide.groupBy("station", F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reported_hours"), F.count_if(complete).alias("complete_hours")
    )
    spans = wide.groupBy("station").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    months = spans.select(
        "station", "first", "last",
        F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    start = F.greatest(F.col("first"), F.col("month").cast("timestamp_ntz"))
    end = F.least(F.col("last"), F.add_months(F.col("month"), 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"))
    span_hours = F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(MICROS_PER_HOUR)).cast("long") + F.lit(1)
    calendar = months.select("station", "month", span_hours.alias("span_hours"))
    return calendar.join(per_month, ["station", "month"], "left").select(
        "station",
        "month",
        "span_hours",
        F.coalesce("reported_hours", F.lit(0)).alias("reported_hours"),
        F.coalesce("complete_hours", F.lit(0)).alias("complete_hours"),
        (F.coalesce("reported_hours", F.lit(0)) / F.col("span_hours")).alias("reported_share"),
    )


def station_hour_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hour completeness of each station's valid pollutant record."""
    return hour_completeness(to_wide(valid_readings(read_raw_readings(spark, data_dir))))


def frame_sensitivity(wide: DataFrame) -> DataFrame:
    """Per station: index hours whose category differs between row-counted and clock-time periods.

    Both indices use the same band rule and missing-index category, so any
    difference comes from trailing frames reaching back past gaps.
    """
    by_rows = index_from_sub_indices(sub_indices(period_means(wide, frame="rows")))
    by_time = index_from_sub_indices(sub_indices(period_means(wide, frame="time")))
    pairs = by_rows.select("ts", "station", F.col("category").alias("rows_category")).join(
        by_time.select("ts", "station", F.col("category").alias("time_category")), ["ts", "station"]
    )
    differs = F.col("rows_category") != F.col("time_category")
    return pairs.groupBy("station").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(differs).alias("differing_hours"),
        F.count_if(F.col("rows_category") > F.col("time_category")).alias("worse_by_rows"),
    ).withColumn("differing_share", F.col("differing_hours") / F.col("hours"))


def index_frame_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours change category when periods count clock hours instead of rows."""
    return frame_sensitivity(to_wide(valid_readings(read_raw_readings(spark, data_dir))))
