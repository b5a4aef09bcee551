"""Small hand-built tables for unit tests; every row here is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from smogline.sources.tables import RAW_READINGS_SCHEMA

BASE = datetime(2024, 1, 1)


def hour(h: float) -> datetime:
    return BASE + timedelta(hours=h)


def raw(spark, rows):
    """rows: (hour offset or datetime, station, variable, value[, fetched_at])."""
    out = []
    for r in rows:
        ts = r[0] if isinstance(r[0], datetime) else hour(r[0])
        fetched = r[4] if len(r) > 4 else ts + timedelta(hours=2)
        fetched = fetched if isinstance(fetched, datetime) else hour(fetched)
        value = None if r[3] is None else float(r[3])
        out.append((ts, r[1], r[2], value, fetched))
    return spark.createDataFrame(out, RAW_READINGS_SCHEMA)
