"""Trailing averages per station.

Frames run over a station's wide rows in time order. A station has at most
one wide row per hour, so a window partition holds at most the hours of the
covered span (about 8,800 a year) however many raw rows or copies feed it;
the hot station cannot make one task grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.time import MICROS_PER_HOUR, epoch_micros
from smogline.standard import PERIODS, Period



def trailing_mean(col: str, length: int, frame: str = "rows", by: str = "station") -> Column:
    """Mean of the non-NULL values in the current and preceding rows.

    ``frame="rows"`` counts ``length`` rows, so after an outage the frame
    reaches back past it. ``frame="time"`` covers clock time (ts - length h, ts].
    """
    if frame == "rows":
        w = Window.partitionBy(by).orderBy("ts").rowsBetween(1 - length, 0)
    elif frame == "time":
        w = Window.partitionBy(by).orderBy(epoch_micros(F.col("ts"))).rangeBetween(1 - length * MICROS_PER_HOUR, 0)
    else:
        raise ValueError(f"frame must be 'rows' or 'time', not {frame!r}")
    return F.avg(col).over(w)


def period_means(
    wide: DataFrame,
    periods: Sequence[Period] = PERIODS,
    frame: str = "rows",
    digits: int | None = None,
) -> DataFrame:
    """Trailing means over each pollutant's averaging period, in one window pass.

    All frames share one partitioning and ordering, so Catalyst evaluates them
    in a single Window operator after one shuffle on station. A period of one
    row passes the value through. ``digits`` optionally rounds the means.
    """
    cols = []
    for p in periods:
        c = F.col(p.source) if p.length == 1 else trailing_mean(p.source, p.length, frame)
        if digits is not None:
            c = F.round(c, digits)
        cols.append(c.cast("double").alias(p.column))
    return wide.select("ts", "station", *cols)
