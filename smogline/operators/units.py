"""Converting readings to the unit that the index bands assume.

Stations log from which day on a channel reports in which unit. The log is cut
into periods, so that each reading meets exactly one entry in an equality join
on station and channel with the day as a further condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.standard import MOLAR_MASSES, MOLAR_VOLUME

STANDARD_UNIT, PARTS_PER_BILLION = "ug/m3", "ppb"


def unit_periods(log: DataFrame) -> DataFrame:
    """The unit of each station's channel from ``valid_from`` up to the day before ``valid_to``, null if it still holds.

    Of entries for the same day the one logged last counts. A unit may be null:
    the channel then has no known unit in that period.
    """
    channel = ("station", "variable")
    unit = F.lower(F.regexp_replace("unit", r"^\s+|\s+$", ""))
    last = log.groupBy(*channel, "valid_from").agg(F.max_by(F.struct(unit.alias("unit")), "record_id").alias("entry"))
    following = F.lead("valid_from").over(Window.partitionBy(*channel).orderBy("valid_from"))
    return last.select(*channel, "valid_from", following.alias("valid_to"), "entry.unit")


def in_standard_units(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Every reading with its ``unit`` and its value in micrograms per cubic metre.

    ``value`` is null where the unit is unknown or can't be converted, and
    ``source_value`` is the value as it came. Rows are neither lost nor repeated.
    """
    day, held = F.to_date("r.ts"), unit_periods(log).alias("u")
    same = (F.col("r.station") == F.col("u.station")) & (F.col("r.variable") == F.col("u.variable"))
    valid = (day >= F.col("u.valid_from")) & (F.col("u.valid_to").isNull() | (day < F.col("u.valid_to")))
    mass = F.create_map(*(F.lit(x) for pair in MOLAR_MASSES.items() for x in pair))[F.col("r.variable")]
    value = F.when(F.col("u.unit") == STANDARD_UNIT, F.col("r.value")).when(F.col("u.unit") == PARTS_PER_BILLION, F.col("r.value") * mass / MOLAR_VOLUME)
    return readings.alias("r").join(held, same & valid, "left").select("r.ts", "r.station", "r.variable", F.col("r.value").alias("source_value"), "u.unit", value.alias("value"))
