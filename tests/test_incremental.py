"""Streaming and incremental jobs over several batches and restarts, against batch results."""

from __future__ import annotations

import posixpath

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import same_rows
from smogline.plans.index import index_from_raw
from smogline.plans.incremental import IndexRefresher
from smogline.sources.tables import RAW_READINGS_SCHEMA, read_raw_readings
from smogline.streaming import jobs


def _write_parts(raw, folder, parts=3):
    """Write the rows as ``parts`` files in fetch order; return their paths."""
    ordered = raw.withColumn("part", F.ntile(parts).over(Window.orderBy("fetched_at")))
    paths = []
    for i in range(1, parts + 1):
        path = posixpath.join(folder, f"part{i}")
        ordered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def parts(spark, small_dir, tmp_path_factory):
    raw = read_raw_readings(spark, small_dir)
    folder = str(tmp_path_factory.mktemp("arrivals"))
    return raw, _write_parts(raw, folder)


def _stream(spark, folder):
    return spark.readStream.schema(RAW_READINGS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _landing(spark, tmp_path, paths, upto):
    """A landing folder holding the first ``upto`` arrival files."""
    land = tmp_path / "landing"
    land.mkdir(exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        target = land / f"part{i}.parquet"
        if not target.exists():
            spark.read.parquet(p).toPandas().to_parquet(target, index=False, coerce_timestamps="us")
    return str(land)


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_stream_aggregates_over_batches(spark, parts, tmp_path):
    raw, paths = parts
    land = _landing(spark, tmp_path, paths, 3)
    daily = jobs.streaming_daily_means(spark, "", str(tmp_path / "daily"), _stream(spark, land))
    from smogline.operators.cleaning import valid_readings

    valid = valid_readings(jobs.in_time(raw))
    expected = valid.groupBy("station", "variable", F.to_date("ts").alias("day")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    cols = ["station", "variable", "day", "mean", "n", "min", "max"]
    ok, msg = same_rows(_rows(daily, cols), _rows(expected, cols))
    assert ok, msg
    latest = jobs.streaming_latest_values(spark, "", str(tmp_path / "latest"), _stream(spark, land))
    assert latest.count() == valid.select("station", "variable").distinct().count()
    sessions = jobs.streaming_activity_sessions(spark, "", str(tmp_path / "sessions"), _stream(spark, land))
    present = jobs.in_time(raw).where(F.col("value").isNotNull() & ~F.isnan("value"))
    assert sessions.agg(F.sum("rows")).first()[0] == present.count()
    assert sessions.agg(F.sum("hours")).first()[0] == present.select("station", "ts").distinct().count()


def test_small_files_share_a_batch(spark, parts, tmp_path):
    """A table of many files takes no more batches than its size asks for."""
    raw, _ = parts
    raw.repartition(6).write.parquet(str(tmp_path / "data" / "raw_readings.parquet"))
    latest = jobs.streaming_latest_values(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    assert [p.name for p in (tmp_path / "out" / "latest").iterdir()] == ["v=0"]
    cols = ["station", "variable", "latest_ts", "value", "fetched_at"]
    rows = raw.where(jobs.is_valid()).withColumnRenamed("ts", "latest_ts")
    ok, msg = same_rows(_rows(latest, cols), _rows(jobs.latest_values(rows), cols))
    assert ok, msg


def test_incremental_refresh_equals_recompute_after_each_run(spark, small_dir, tmp_path):
    raw = read_raw_readings(spark, small_dir)
    refresher = IndexRefresher(spark, str(tmp_path / "refresh"))
    cutoffs = [r[0] for r in raw.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    picks = [cutoffs[len(cutoffs) // 3], cutoffs[2 * len(cutoffs) // 3], cutoffs[-1]]
    cols = ["ts", "station", "aqi", "category"]
    for cutoff in picks:
        refresher.run(raw, cutoff)
        expected = index_from_raw(raw.where(F.col("fetched_at") <= F.lit(cutoff)))
        ok, msg = same_rows(_rows(refresher.read(), cols), _rows(expected, cols))
        assert ok, msg
    before = sorted(_rows(refresher.read(), cols))
    refresher.run(raw, picks[-1])
    assert sorted(_rows(refresher.read(), cols)) == before


def test_refresh_finishes_a_stopped_run_before_a_later_cutoff(spark, small_dir, tmp_path, monkeypatch):
    raw = read_raw_readings(spark, small_dir)
    cutoffs = [r[0] for r in raw.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    stopped = IndexRefresher(spark, str(tmp_path / "stopped"))

    def stop(rows, version):
        raise RuntimeError("stopped before the cutoff was recorded")

    stopped.run(raw, cutoffs[len(cutoffs) // 4])
    monkeypatch.setattr(stopped.log, "write", stop)
    with pytest.raises(RuntimeError):
        stopped.run(raw, cutoffs[len(cutoffs) // 2])
    again = IndexRefresher(spark, str(tmp_path / "stopped"))
    again.run(raw, cutoffs[-1])
    cols = ["ts", "station", "aqi", "category"]
    ok, msg = same_rows(_rows(again.read(), cols), _rows(index_from_raw(raw.where(F.col("fetched_at").isNotNull())), cols))
    assert ok, msg


def test_refresh_reaches_back_past_an_outage(spark, tmp_path):
    from builders import raw

    # Made-up station: 30 hours, a 30-day outage, 10 hours, then one late hour.
    rows = [(h, "a", "PM10", 40.0 + h, h + 2) for h in range(30)]
    rows += [(720 + h, "a", "PM10", 100.0 + h, 722 + h) for h in range(10)]
    rows += [(730, "a", "PM10", 500.0, 2000)]
    df = raw(spark, rows)
    refresher = IndexRefresher(spark, str(tmp_path / "outage"))
    cols = ["ts", "station", "aqi", "category"]
    for cutoff in (df.agg(F.max(F.when(F.col("value") < 500, F.col("fetched_at")))).first()[0],
                   df.agg(F.max("fetched_at")).first()[0]):
        refresher.run(df, cutoff)
        expected = index_from_raw(df.where(F.col("fetched_at") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")))
        ok, msg = same_rows(_rows(refresher.read(), cols), _rows(expected, cols))
        assert ok, msg


def test_fold_partials_bounds_rows_and_absorbs_replays(spark):
    from smogline.streaming.store import fold_partials

    schema = "k string, batch long, total double"
    stored = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 2.0), ("a", 2, 4.0), ("b", 1, 8.0)], schema)
    batch3 = spark.createDataFrame([("a", 3, 16.0)], schema)
    once = fold_partials(stored.unionByName(batch3), ("k",), 3, sums=("total",))
    replayed = fold_partials(once.unionByName(batch3), ("k",), 3, sums=("total",))
    for folded in (once, replayed):
        got = {(r.k, r.batch): r.total for r in folded.collect()}
        assert got == {("a", 2): 7.0, ("a", 3): 16.0, ("b", 2): 8.0}
