"""Tree learners, the model searches, and the jobs that use their models."""

from __future__ import annotations

import dataclasses
import datetime
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from smogline.plans import deployment
from smogline.sources.tables import read_raw_readings


CUTOFF = datetime.datetime(2024, 1, 1)


@pytest.fixture()
def quick_forest(monkeypatch):
    monkeypatch.setattr(deployment, "FOREST", {"num_trees": 8, "max_depth": 8, "min_split": 5})


def test_new_readings_are_scored_by_what_was_stored(spark, small_dir, tmp_path, quick_forest):
    raw = read_raw_readings(spark, small_dir)
    cutoff = raw.agg(F.percentile_approx(F.col("ts").cast("date").cast("string").substr(1, 4).cast("int"), 0.6)).first()[0]
    new = F.year("ts") >= cutoff
    deployment.fit_scoring(raw.where(~new), str(tmp_path))
    at_once = {(r.ts, r.station): r for r in deployment.score_readings(raw.where(new), str(tmp_path)).collect()}
    assert at_once
    half = F.pmod(F.dayofyear("ts"), F.lit(2)) == 0
    parts = [r for part in (half, ~half) for r in deployment.score_readings(raw.where(new & part), str(tmp_path)).collect()]
    assert len(parts) == len(at_once) and all(at_once[r.ts, r.station] == r for r in parts)


def test_later_readings_change_no_forecast(spark, small_dir, tmp_path, quick_forest, monkeypatch):
    raw = read_raw_readings(spark, small_dir)
    days = raw.select(F.to_date("ts").alias("d")).distinct().orderBy("d").collect()
    cutoff, late = (datetime.datetime.combine(days[int(len(days) * share)]["d"], datetime.time()) for share in (0.5, 0.9))
    usual = deployment.forecast_next_day_category(spark, small_dir, cutoff, str(tmp_path / "a")).collect()
    changed = raw.withColumn("value", F.when(F.col("ts") > F.lit(late.isoformat(sep=" ")).cast("timestamp_ntz"), F.col("value") * 3).otherwise(F.col("value")))
    monkeypatch.setattr(deployment, "read_raw_readings", lambda *_: changed)
    other = {(r.ts, r.station): r for r in deployment.forecast_next_day_category(spark, small_dir, cutoff, str(tmp_path / "b")).collect()}
    earlier = [r for r in usual if r.ts <= late]
    assert earlier and all(other[r.ts, r.station].prediction == r.prediction and r.target_ts - r.ts == datetime.timedelta(days=1) for r in earlier)
    assert any(other[r.ts, r.station].label != r.label for r in usual if r.target_ts > late)
    assert {r.model for r in spark.read.parquet(str(tmp_path / "a" / "scores")).collect()} == {"prediction", "persistence"}
