"""Incremental refresh of the stored hourly index as raw readings arrive in batches.

Each run has a cutoff and takes the rows fetched after the previous run's
cutoff and at or before its own. Their station-hour partials are merged into
a stored wide table (keyed by the run, so a restarted run replaces its own
partials). With row-counted periods a late hour changes the means of the
rows after it, so for each station touched by the run the index is
recomputed from the first new hour on, using the stored hours from a short
lookback before it (widened only when an outage puts the preceding rows
further back), and those rows replace the old ones in the days they fall in.
A run's cutoff is noted before it merges anything and recorded as done last. A
run stopped in between is finished first by the next one, whatever its cutoff,
so no row is merged twice.
"""

from __future__ import annotations

import datetime
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.time import epoch_micros, from_epoch_micros, ntz_literal
from smogline.operators.cleaning import valid_readings
from smogline.operators.windows import period_means
from smogline.plans.index import index_from_sub_indices, sub_indices
from smogline.session import work_dir
from smogline.sources.files import materialize
from smogline.sources.tables import read_raw_readings
from smogline.standard import PERIODS
from smogline.streaming.jobs import INDEX_SCHEMA, WIDE_PARTIALS, fold_wide_partials, wide_from_partials, wide_partials
from smogline.streaming.store import DayTable, SnapshotTable

CUTOFF_SCHEMA = "cutoff timestamp_ntz"
FIRST_HOURS_SCHEMA = "station string, first_ts timestamp_ntz"
# Rows before an hour that its longest trailing period can reach.
CONTEXT_ROWS = max(p.length for p in PERIODS) - 1
# First lookback when reading stored hours before the earliest new hour.
LOOKBACK_DAYS = 7
EPOCH = datetime.datetime(1970, 1, 1)


def _micros(c):
    return epoch_micros(F.col(c))


class IndexRefresher:
    """A stored hourly index kept equal to the index of all rows fetched up to the last cutoff."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.wide = DayTable(spark, posixpath.join(root, "wide_partials"), WIDE_PARTIALS)
        self.index = DayTable(spark, posixpath.join(root, "index"), INDEX_SCHEMA)
        self.log = SnapshotTable(spark, posixpath.join(root, "cutoffs"), CUTOFF_SCHEMA)
        self.begun = SnapshotTable(spark, posixpath.join(root, "begun"), CUTOFF_SCHEMA)
        self.first_hours = SnapshotTable(spark, posixpath.join(root, "first_hours"), FIRST_HOURS_SCHEMA)

    def last_cutoff(self):
        return self._newest(self.log)

    def _newest(self, table: SnapshotTable):
        rows = table.read().collect()
        return rows[0]["cutoff"] if rows else None

    def run(self, raw: DataFrame, cutoff) -> None:
        """Bring the stored index up to ``cutoff``, after finishing a run that was stopped."""
        done, begun = self.last_cutoff(), self._newest(self.begun)
        if begun is not None and (done is None or begun > done):
            self._advance(raw, done, begun)
            done = begun
        if done is None or cutoff > done:
            self._advance(raw, done, cutoff)

    def _advance(self, raw: DataFrame, previous, cutoff) -> None:
        run_id = (cutoff - EPOCH) // datetime.timedelta(microseconds=1)
        reached = self.spark.createDataFrame([(cutoff,)], CUTOFF_SCHEMA)
        self.begun.write(reached, run_id)
        arrived = raw.where(F.col("fetched_at") <= ntz_literal(cutoff))
        if previous is not None:
            arrived = arrived.where(F.col("fetched_at") > ntz_literal(previous))
        new = valid_readings(arrived)
        days = self.wide.merge(wide_partials(new, run_id), lambda df: fold_wide_partials(df, run_id))
        if days:
            firsts = self.first_hours.read().unionByName(
                new.groupBy("station").agg(F.min("ts").alias("first_ts"))
            ).groupBy("station").agg(F.min("first_ts").alias("first_ts"))
            self.first_hours.write(firsts, run_id)
            self._rescore(new)
        self.log.write(reached, run_id)

    def _context_hours(self, starts: DataFrame) -> DataFrame:
        """Stored hours of the touched stations from far enough back to score their new hours.

        Reads stored days from a lookback before the earliest new hour and
        widens the lookback until every touched station has CONTEXT_ROWS
        stored hours before its first new hour, or the range reaches the
        station's first stored hour. Late rows therefore cost the days they
        touch plus a short margin, not the whole history.
        """
        earliest = starts.agg(F.min("from_ts")).first()[0]
        lookback = LOOKBACK_DAYS
        touched = starts.join(self.first_hours.read(), "station")
        while True:
            since = (earliest - datetime.timedelta(days=lookback)).date()
            stored = self.wide.read(since=since)
            hours = wide_from_partials(stored.join(starts.select("station"), "station", "left_semi"))
            before = hours.join(starts, "station").where(F.col("ts") < F.col("from_ts"))
            counts = before.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
            short = (
                touched.join(counts, "station", "left")
                .where(F.coalesce(F.col("n"), F.lit(0)) < CONTEXT_ROWS)
                .where(F.col("first_ts") < ntz_literal(datetime.datetime.combine(since, datetime.time())))
            )
            if short.isEmpty():
                return hours
            lookback *= 4

    def _rescore(self, new: DataFrame) -> None:
        # First new hour per touched station: one row per station.
        starts = new.groupBy("station").agg(F.min("ts").alias("from_ts"))
        starts = materialize(starts, posixpath.join(self.root, "staging", uuid.uuid4().hex))
        hours = self._context_hours(starts)
        index = index_from_sub_indices(sub_indices(period_means(hours)))
        fresh = (
            index.join(starts, "station")
            .where(F.col("ts") >= F.col("from_ts"))
            .select("ts", "station", "aqi", "category", F.to_date("ts").alias("day"))
        )
        # Days holding rescored hours: bounded by the calendar span.
        touched = [r["day"] for r in fresh.select("day").distinct().collect()]
        kept = (
            self.index.read(touched)
            .join(starts, "station", "left")
            .where(F.col("from_ts").isNull() | (F.col("ts") < F.col("from_ts")))
            .select("ts", "station", "aqi", "category", "day")
        )
        self.index.replace(kept.unionByName(fresh))

    def read(self) -> DataFrame:
        return self.index.read().drop("day")


def incremental_index_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the stored index over runs with rising cutoffs; return the table after the last.

    Cutoffs follow the fetch times in the data: four intermediate runs, one
    at the greatest fetched_at, and a repeated run that changes nothing.
    """
    refresher = IndexRefresher(spark, out_dir or work_dir(spark, "incremental_index_refresh"))
    raw = read_raw_readings(spark, data_dir)
    bounds = raw.agg(
        F.percentile_approx(_micros("fetched_at"), [0.2, 0.4, 0.6, 0.8]).alias("q"), F.max("fetched_at").alias("last")
    ).first()
    cutoffs = [from_epoch_micros(q) for q in bounds["q"] or []]
    for cutoff in [*cutoffs, bounds["last"], bounds["last"]]:
        if cutoff is not None:
            refresher.run(raw, cutoff)
    return refresher.read()
