"""Calendar parts and their cyclical encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def cyclical(x: Column, period: int) -> tuple[Column, Column]:
    """sin and cos of 2*pi*x/period. The input is used as it is, not shifted."""
    angle = F.lit(2.0 * math.pi) * x.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_columns(ts: Column) -> list[Column]:
    """hour, month and the four sine/cosine encodings of a timestamp."""
    hour = F.hour(ts)
    month = F.month(ts)
    hour_sin, hour_cos = cyclical(hour, 24)
    month_sin, month_cos = cyclical(month, 12)
    return [
        hour.cast("int").alias("hour"),
        month.cast("int").alias("month"),
        hour_sin.alias("hour_sin"),
        hour_cos.alias("hour_cos"),
        month_sin.alias("month_sin"),
        month_cos.alias("month_cos"),
    ]
