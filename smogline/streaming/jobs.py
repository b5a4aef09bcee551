"""Streaming jobs: raw readings arrive as files and are folded into stored tables.

Every job reads ``raw_readings`` with the file stream source and handles each
micro-batch in ``foreachBatch`` by merging it into a stored table. Merges
are either maxima (idempotent by nature) or per-batch partial aggregates
keyed by the batch id (a replayed batch replaces its own partials), so the
final tables do not depend on batch boundaries, arrival order or restarts.
Each job also accepts any stream of raw readings in place of the table's
file, with the same output folder resuming where an earlier run stopped.
Lateness is judged per row from its own fetch delay, never from what else
has arrived, which keeps the result independent of arrival order.
"""

from __future__ import annotations

import datetime
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.time import MICROS_PER_HOUR, epoch_micros
from smogline.operators.cleaning import is_valid, valid_readings
from smogline.operators.current import latest_fetch
from smogline.operators.windows import period_means
from smogline.plans.index import index_from_sub_indices, sub_indices
from smogline.session import work_dir
from smogline.sources.tables import RAW_READINGS_SCHEMA, nan_as_null
from smogline.standard import WIDE_COLUMNS
from smogline.streaming.store import DayTable, SnapshotTable, fold_partials, run_stream

LATE_HOURS = 72


def raw_stream(spark: SparkSession, data_dir: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """raw_readings as a stream of files; the pattern matches exactly that table's file or folder.

    Every batch has a fixed cost and may rewrite all days that it touches, so
    batches are cut by the size of their files and not by how many there are.
    """
    pattern = posixpath.join(data_dir, "raw_reading[s].parquet")
    return spark.readStream.schema(RAW_READINGS_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def _micros(c):
    return epoch_micros(F.col(c))


def in_time(df: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Rows fetched at most ``late_hours`` after their hour."""
    return df.where(_micros("fetched_at") - _micros("ts") <= F.lit(late_hours * MICROS_PER_HOUR))


# ---- daily statistics --------------------------------------------------------

DAILY_PARTIALS = "station string, variable string, day date, batch long, total double, n long, lo double, hi double"


def daily_partials(batch: DataFrame, batch_id: int) -> DataFrame:
    """Per-batch sums, counts and extremes of valid, in-time rows per station, pollutant and day."""
    rows = valid_readings(in_time(batch))
    return rows.groupBy("station", "variable", F.to_date("ts").alias("day")).agg(
        F.lit(batch_id).cast("long").alias("batch"),
        F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )


def streaming_daily_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Daily mean, count, min and max per station and pollutant, from a stream."""
    out_dir = out_dir or work_dir(spark, "streaming_daily_means")
    table = DayTable(spark, posixpath.join(out_dir, "daily_partials"), DAILY_PARTIALS)
    keys = ("station", "variable", "day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            daily_partials(batch, batch_id),
            lambda df: fold_partials(df, keys, batch_id, sums=("total", "n"), mins=("lo",), maxs=("hi",)),
        )

    source = stream if stream is not None else raw_stream(spark, data_dir)
    run_stream(source, handle, posixpath.join(out_dir, "checkpoint"))
    return table.read().groupBy(*keys).agg(
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.sum("n").cast("long").alias("n"),
        F.min("lo").alias("min"),
        F.max("hi").alias("max"),
    )


# ---- latest valid value per station and pollutant ----------------------------

LATEST_SCHEMA = "station string, variable string, latest_ts timestamp_ntz, value double, fetched_at timestamp_ntz"


def latest_values(rows: DataFrame) -> DataFrame:
    """Per (station, variable): greatest ts, then greatest fetched_at, then largest value."""
    best = F.max(F.struct(F.col("latest_ts"), F.col("fetched_at"), F.col("value"))).alias("best")
    return rows.groupBy("station", "variable").agg(best).select(
        "station", "variable", "best.latest_ts", "best.value", "best.fetched_at"
    )


def streaming_latest_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Latest valid value of every station and pollutant, maintained from a stream.

    The table holds one row per (station, pollutant), bounded by the registry
    and the channel list, so each batch writes a new small version.
    """
    out_dir = out_dir or work_dir(spark, "streaming_latest_values")
    table = SnapshotTable(spark, posixpath.join(out_dir, "latest"), LATEST_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(is_valid()).select("station", "variable", F.col("ts").alias("latest_ts"), "value", "fetched_at")
        table.write(latest_values(table.read().unionByName(new)), batch_id)

    source = stream if stream is not None else raw_stream(spark, data_dir)
    run_stream(source, handle, posixpath.join(out_dir, "checkpoint"))
    return table.read()


# ---- activity sessions --------------------------------------------------------

HOURS_SCHEMA = "station string, ts timestamp_ntz, day date, batch long, rows long"


def session_table(hours: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Sessions of each station: maximal runs of hours at most ``gap_hours`` apart.

    Runs over one row per station-hour, so a station's window partition is
    bounded by the hours of the covered span.
    """
    w = Window.partitionBy("station").orderBy("ts")
    gap = _micros("ts") - F.lag(_micros("ts")).over(w)
    starts = hours.withColumn("new", F.when(gap.isNull() | (gap > F.lit(gap_hours * MICROS_PER_HOUR)), 1).otherwise(0))
    sessions = starts.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("station", "session").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("hours"),
    ).drop("session")


def streaming_activity_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Activity sessions per station from a stream, split by gaps of more than six hours."""
    out_dir = out_dir or work_dir(spark, "streaming_activity_sessions")
    table = DayTable(spark, posixpath.join(out_dir, "station_hours"), HOURS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = in_time(batch).where(F.col("value").isNotNull() & ~F.isnan("value"))
        partial = rows.groupBy("station", "ts", F.to_date("ts").alias("day")).agg(
            F.lit(batch_id).cast("long").alias("batch"),
            F.count(F.lit(1)).alias("rows"),
        )
        table.merge(partial, lambda df: fold_partials(df, ("station", "ts", "day"), batch_id, sums=("rows",)))

    source = stream if stream is not None else raw_stream(spark, data_dir)
    run_stream(source, handle, posixpath.join(out_dir, "checkpoint"))
    hours = table.read().groupBy("station", "ts").agg(F.sum("rows").alias("rows"))
    return session_table(hours)


# ---- current readings ---------------------------------------------------------

CURRENT_SCHEMA = "ts timestamp_ntz, station string, variable string, value double, fetched_at timestamp_ntz, day date"


def _current_merge(df: DataFrame) -> DataFrame:
    return latest_fetch(df).withColumn("day", F.to_date("ts"))


def streaming_readings_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Merge a stream of raw readings, batch by batch, into the one-value-per-key table."""
    out_dir = out_dir or work_dir(spark, "streaming_readings_merge")
    table = DayTable(spark, posixpath.join(out_dir, "current"), CURRENT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ts", "station", "variable", nan_as_null("value").alias("value"), "fetched_at")
        table.merge(_current_merge(rows), _current_merge)

    source = stream if stream is not None else raw_stream(spark, data_dir)
    run_stream(source, handle, posixpath.join(out_dir, "checkpoint"))
    return table.read().drop("day")


# ---- hourly index ---------------------------------------------------------------

_POLLUTANT_PARTIALS = ", ".join(f"{c}_sum double, {c}_n long" for c in WIDE_COLUMNS.values())
WIDE_PARTIALS = f"station string, ts timestamp_ntz, day date, batch long, {_POLLUTANT_PARTIALS}"
INDEX_SCHEMA = "ts timestamp_ntz, station string, aqi double, category int, day date"


def wide_partials(rows: DataFrame, batch_id: int) -> DataFrame:
    """Per-batch sums and counts of each pollutant per station-hour."""
    aggs = []
    for v, c in WIDE_COLUMNS.items():
        x = F.when(F.col("variable") == F.lit(v), F.col("value"))
        aggs += [F.sum(x).alias(f"{c}_sum"), F.count(x).alias(f"{c}_n")]
    return rows.groupBy("station", "ts", F.to_date("ts").alias("day")).agg(
        F.lit(batch_id).cast("long").alias("batch"), *aggs
    )


def fold_wide_partials(df: DataFrame, batch_id: int) -> DataFrame:
    """Fold stored station-hour partials of earlier batches; keep the current batch's rows."""
    sums = [f"{c}_{part}" for c in WIDE_COLUMNS.values() for part in ("sum", "n")]
    return fold_partials(df, ("station", "ts", "day"), batch_id, sums=sums)


def wide_from_partials(partials: DataFrame) -> DataFrame:
    """Wide station-hours (means per pollutant) from stored partials."""
    aggs = [(F.sum(f"{c}_sum") / F.sum(f"{c}_n")).alias(c) for c in WIDE_COLUMNS.values()]
    return partials.groupBy("ts", "station").agg(*aggs)


def _shift_days(days, delta):
    return {d + datetime.timedelta(days=delta) for d in days}


def streaming_hourly_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Hourly index with clock-time periods kept current from a stream; too-late rows ignored.

    Each batch merges its station-hour partials, then recomputes the index of
    the days the batch can affect (a 24-hour period reaches into the next
    day) from the stored hours of those days and the day before.
    """
    out_dir = out_dir or work_dir(spark, "streaming_hourly_index")
    wide = DayTable(spark, posixpath.join(out_dir, "wide_partials"), WIDE_PARTIALS)
    index = DayTable(spark, posixpath.join(out_dir, "index"), INDEX_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = valid_readings(in_time(batch))
        days = set(wide.merge(wide_partials(rows, batch_id), lambda df: fold_wide_partials(df, batch_id)))
        if not days:
            return
        affected = days | _shift_days(days, 1)
        context = affected | _shift_days(affected, -1)
        hours = wide_from_partials(wide.read(context))
        subs = sub_indices(period_means(hours, frame="time"), gaps="truncate")
        fresh = index_from_sub_indices(subs, on_null=None).withColumn("day", F.to_date("ts"))
        index.replace(fresh.where(F.col("day").isin(list(affected))))

    source = stream if stream is not None else raw_stream(spark, data_dir)
    run_stream(source, handle, posixpath.join(out_dir, "checkpoint"))
    return index.read().drop("day")


# Reference SQL (DuckDB) of the final daily statistics once every row has arrived.
STREAMING_DAILY_MEANS_SQL = """
SELECT station, variable, CAST(ts AS DATE) AS day, avg(value) AS mean, count(*) AS n, min(value) AS min,
  max(value) AS max
FROM raw_readings
WHERE variable IN ('PM10','PM2.5','CO','OZONO','NO','NO2','SO2')
  AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
  AND epoch_us(fetched_at) - epoch_us(ts) <= 72 * 3600000000
GROUP BY ALL
"""

STREAMING_LATEST_VALUES_SQL = """
SELECT station, variable, ts AS latest_ts, value, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station, variable ORDER BY ts DESC, fetched_at DESC, value DESC) AS rn
  FROM raw_readings
  WHERE variable IN ('PM10','PM2.5','CO','OZONO','NO','NO2','SO2')
    AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
) WHERE rn = 1
"""

STREAMING_ACTIVITY_SESSIONS_SQL = """
WITH h AS (
  SELECT station, ts, count(*) AS rows FROM raw_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND epoch_us(fetched_at) - epoch_us(ts) <= 72 * 3600000000
  GROUP BY ALL
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 6 * 3600000000
    THEN 1 ELSE 0 END AS new
  FROM h WINDOW w AS (PARTITION BY station ORDER BY ts)
), s AS (SELECT *, sum(new) OVER (PARTITION BY station ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT station, min(ts) AS session_start, max(ts) AS session_end, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS hours
FROM s GROUP BY station, session
"""
