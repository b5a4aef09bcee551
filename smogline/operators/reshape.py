"""Long-to-wide pivots of pollutant readings."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.standard import WIDE_COLUMNS


def to_wide(
    readings: DataFrame,
    keys: Sequence[str] = ("ts", "station"),
    columns: Mapping[str, str] = WIDE_COLUMNS,
) -> DataFrame:
    """One row per key with the mean of each pollutant, every copy counting.

    Written as conditional averages rather than ``pivot`` so the value list is
    fixed, no extra job discovers it, and the aggregate is computed partially
    before the shuffle on the keys. A row exists only where some pollutant has
    a non-NULL value; times are neither truncated nor gap-filled.
    """
    value = F.col("value")
    aggs = [F.avg(F.when(F.col("variable") == F.lit(v), value)).alias(c) for v, c in columns.items()]
    present = F.count(F.when(F.col("variable").isin(list(columns)), value)).alias("_present")
    wide = readings.groupBy(*keys).agg(*aggs, present)
    return wide.where(F.col("_present") > 0).drop("_present")


def network_means(readings: DataFrame) -> DataFrame:
    """Mean of each pollutant over all stations and copies, per hour."""
    return to_wide(readings, keys=("ts",))


def append_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """Union of batches by column name, keeping every row, duplicates included."""
    return functools.reduce(lambda a, b: a.unionByName(b), frames)
