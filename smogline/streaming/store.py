"""Tables of days that absorb batches of updates by merging.

A batch touches a set of days. Merging combines the stored rows of these days
with the batch by an associative, idempotent merge, stages the result, and
replaces the month partitions that hold the days with dynamic partition
overwrite. Replaying a batch after a failure therefore gives the same table, and
other months are neither read nor written.
"""

from __future__ import annotations

import calendar
import datetime
import posixpath
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _month(day: datetime.date) -> datetime.date:
    return day.replace(day=1)


def _days(month: datetime.date) -> list[datetime.date]:
    """All days of the month that begins on this day."""
    return [month.replace(day=d) for d in range(1, calendar.monthrange(month.year, month.month)[1] + 1)]


class DayTable:
    """A Parquet table with a ``day`` column (a date), updated by merging batches.

    It is partitioned by month: a partition for each day would make years of
    readings thousands of small files, which take longer to list and open than to read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = [f.split()[0] for f in schema.split(",")]

    def read(self, days: Iterable[datetime.date] | None = None, since: datetime.date | None = None) -> DataFrame:
        """The stored rows: all, those of some days, or those from a day on."""
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, month date").parquet(self.path)
        if days is not None:
            days = list(days)
            rows = rows.where(F.col("month").isin({_month(d) for d in days}) & F.col("day").isin(days))
        if since is not None:
            rows = rows.where((F.col("month") >= F.lit(_month(since))) & (F.col("day") >= F.lit(since)))
        return rows.select(*self.columns)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list:
        """Merge a batch (with a ``day`` column) into the table; return the days touched.

        ``combine`` maps the union of stored and new rows of the touched days
        to the merged rows; it must be idempotent and order-free, and leave a
        batch alone as it is. So a batch of days that aren't stored yet, as in
        a first load, goes into the table without being read and combined again.
        """
        staged = self._stage(batch)
        batch = self.spark.read.parquet(staged)
        # Days present in this batch: bounded by the calendar span, not the rows.
        days = [r["day"] for r in batch.select("day").distinct().collect()]
        if days:
            stored = self.read(days)
            self._put(staged if stored.isEmpty() else self._stage(combine(stored.unionByName(batch))), days)
        return days

    def replace(self, rows: DataFrame) -> None:
        """Replace the days present in ``rows`` with ``rows``."""
        staged = self._stage(rows)
        self._put(staged, [r["day"] for r in self.spark.read.parquet(staged).select("day").distinct().collect()])

    def _stage(self, rows: DataFrame) -> str:
        staged = posixpath.join(self.path + "_staging", uuid.uuid4().hex)
        rows.select(*self.columns).write.mode("overwrite").parquet(staged)
        return staged

    def _put(self, staged: str, days: list[datetime.date]) -> None:
        """Let the staged rows take the place of these days, beside the other days of their months."""
        rows = self.spark.read.parquet(staged)
        months = {_month(d) for d in days}
        touched = set(days)
        others = self.read(d for m in months for d in _days(m) if d not in touched) if _exists(self.spark, self.path) else None
        if others is not None and not others.isEmpty():
            # Staged too, as partitions can't be read while they are replaced.
            rows = rows.unionByName(self.spark.read.parquet(self._stage(others)))
        # Dynamic overwrite for this write only: replace the months present in
        # these rows and leave every other partition as it is.
        (
            rows.withColumn("month", F.trunc("day", "month"))
            .hint("rebalance", F.col("month"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(self.path)
        )


class SnapshotTable:
    """A small table kept as numbered versions; readers take the newest complete one.

    Writing version ``n`` twice writes the same folder, so replaying a batch
    is harmless.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def read(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(posixpath.join(self.path, f"v={versions[-1]}"))

    def write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(posixpath.join(self.path, f"v={version}"))


def fold_partials(
    df: DataFrame,
    keys,
    batch_id: int,
    sums=(),
    mins=(),
    maxs=(),
) -> DataFrame:
    """Merge per-batch partial aggregates while keeping replays harmless.

    Rows of the current batch keep their batch id, so a replayed batch
    replaces itself (one copy per key and batch is kept). Rows of earlier,
    already committed batches are folded into one row per key labelled
    ``batch_id - 1``, which bounds the stored partials to two rows per key.
    """
    once = df.dropDuplicates([*keys, "batch"])
    label = F.when(F.col("batch") < F.lit(batch_id), F.lit(batch_id - 1)).otherwise(F.col("batch")).cast("long")
    aggs = (
        [F.sum(c).alias(c) for c in sums] + [F.min(c).alias(c) for c in mins] + [F.max(c).alias(c) for c in maxs]
    )
    return once.groupBy(*keys, label.alias("batch")).agg(*aggs)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available in ``stream`` with ``handle`` per micro-batch, then stop.

    Progress lives in ``checkpoint``: a restarted query resumes after the last
    committed batch, and a batch interrupted before its commit is replayed
    with the same id and the same rows, which the idempotent merges absorb.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
