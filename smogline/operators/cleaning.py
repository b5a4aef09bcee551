"""Filtering raw readings down to usable pollutant values.

Cleaning runs in two steps: a row-local validity filter that Spark pushes into
the Parquet scan, and an outlier filter against per-pollutant interquartile
fences. The fences come from a two-stage aggregate: value counts first (spread
over the cluster by value), then exact percentiles over the counted values, so
no task ever holds more than one pollutant's distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.standard import POLLUTANTS

READING_COLUMNS = ("ts", "station", "variable", "value")


def is_pollutant(variables: Sequence[str] = POLLUTANTS):
    """Exact, case-sensitive test of the variable name."""
    return F.col("variable").isin(list(variables))


def is_valid(variables: Sequence[str] = POLLUTANTS):
    """A pollutant row whose value is present, not NaN and at least zero."""
    value = F.col("value")
    return is_pollutant(variables) & value.isNotNull() & ~F.isnan(value) & (value >= 0)


def valid_readings(raw: DataFrame, variables: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Pollutant rows whose value is present, not NaN and at least zero.

    Nothing is deduplicated: repeated rows and refetched copies all stay.
    """
    return raw.where(is_valid(variables)).select(*READING_COLUMNS)


def select_series(readings: DataFrame, station: str, variable: str) -> DataFrame:
    """One station's readings of one variable, by exact equality on both."""
    return readings.where((F.col("station") == F.lit(station)) & (F.col("variable") == F.lit(variable)))


def _fence_columns(k: float) -> list:
    iqr = F.col("q3") - F.col("q1")
    return [
        "variable",
        "n",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lo"),
        (F.col("q3") + F.lit(k) * iqr).alias("hi"),
    ]


def iqr_fences(valid: DataFrame, k: float = 3.0, by: str = "variable") -> DataFrame:
    """Exact, linearly interpolated quartiles per group and fences ``k`` IQRs out.

    Values are counted per (group, value) first, which both spreads a hot
    group over many tasks and shrinks it to its distinct values; the exact
    percentile then runs over those weighted values.
    """
    counted = valid.groupBy(by, "value").agg(F.count(F.lit(1)).alias("w"))
    quartiles = counted.groupBy(by).agg(
        F.sum("w").alias("n"),
        F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.75)), F.col("w")).alias("q"),
    )
    return quartiles.select(
        F.col(by).alias("variable"), "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
    ).select(*_fence_columns(k))


def iqr_fences_approx(valid: DataFrame, k: float = 3.0, accuracy: int = 10000, by: str = "variable") -> DataFrame:
    """Fences from mergeable quantile sketches, for groups with very many distinct values.

    ``percentile_approx`` returns actual values whose rank error is at most
    n / ``accuracy``.
    """
    quartiles = valid.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"),
    )
    return quartiles.select(
        F.col(by).alias("variable"), "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
    ).select(*_fence_columns(k))


def attach_fences(readings: DataFrame, fences: DataFrame) -> DataFrame:
    """Give each reading its pollutant's fences.

    The fence table has one row per pollutant (seven by default), a proven
    small bound, so it is broadcast and the readings are never shuffled.
    """
    return readings.join(F.broadcast(fences.select("variable", "lo", "hi")), "variable", "inner")


def drop_outliers(valid: DataFrame, fences: DataFrame | None = None, k: float = 3.0) -> DataFrame:
    """Keep valid readings with lo <= value <= hi of their pollutant's fences."""
    fences = iqr_fences(valid, k) if fences is None else fences
    return (
        attach_fences(valid, fences)
        .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        .select(*READING_COLUMNS)
    )


def quarantine(raw: DataFrame, fences: DataFrame, variables: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Every raw row that cleaning rejects, with the first check it fails.

    Checks in order: not_pollutant, missing, nan, negative, outlier. Together
    with ``drop_outliers`` this accounts for every raw row exactly once.
    """
    value = F.col("value")
    joined = raw.join(F.broadcast(fences.select("variable", "lo", "hi")), "variable", "left")
    reason = (
        F.when(~is_pollutant(variables), F.lit("not_pollutant"))
        .when(value.isNull(), F.lit("missing"))
        .when(F.isnan(value), F.lit("nan"))
        .when(value < 0, F.lit("negative"))
        .when(F.col("lo").isNull() | (value < F.col("lo")) | (value > F.col("hi")), F.lit("outlier"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("ts", "station", "variable", "value", "fetched_at", "reason")
    )
