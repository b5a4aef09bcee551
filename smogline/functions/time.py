"""Zoneless time: parsing, formatting and exact arithmetic on wall-clock timestamps.

Readings carry local wall-clock time without a zone. Converting them to
instants would make hour arithmetic depend on the session's zone (a clock
change would add or drop an hour), so durations are computed from the
zone-free parts of the timestamp instead.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Minute text of a reading hour, as report pages and CSV files write it.
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
DAY_FORMAT = "yyyy-MM-dd"


def format_time(ts: Column, fmt: str = MINUTE_FORMAT) -> Column:
    """Zoneless timestamp to minute or day text.

    Both formats are beginnings of the standard text. Formatting through an
    instant would shift hours that the session zone's clock changes skip.
    """
    return F.substring(ts.cast("string"), 1, len(fmt))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp, whatever the session zone."""
    days = F.unix_date(ts.cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts)
    return (
        days * F.lit(_MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact hours from ``earlier`` to ``later`` as a double."""
    return (epoch_micros(later) - epoch_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def hour_number(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")


def ntz_literal(value: datetime.datetime) -> Column:
    """A zoneless timestamp literal with the same wall-clock reading as ``value``."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def from_epoch_micros(micros: int) -> datetime.datetime:
    """The wall-clock datetime ``micros`` microseconds after 1970-01-01 00:00."""
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=int(micros))
