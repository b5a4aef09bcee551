"""Models in use: scoring new readings by what was fitted before, and forecasts of the next day.

Nothing here is fitted on what it scores. Fences, scaler statistics, bins and
trees come from readings before a cutoff and are stored; new readings go through
the stored ones, so a row's score doesn't depend on the rows that come with it.
"""

from __future__ import annotations

import datetime
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.calendar import calendar_columns
from smogline.functions.time import ntz_literal
from smogline.ml import models as M
from smogline.operators import metrics
from smogline.operators.cleaning import valid_readings
from smogline.operators.reshape import append_batches, to_wide
from smogline.operators.windows import period_means
from smogline.plans.features import new_features, stored_labelled
from smogline.plans.index import index_from_sub_indices, sub_indices
from smogline.session import work_dir
from smogline.sources.files import materialize
from smogline.sources.tables import read_raw_readings
from smogline.standard import ENCODING_COLUMNS, SUB_INDEX_COLUMNS, Z_COLUMNS

CUTOFF = datetime.datetime(2025, 1, 1)
FOREST = {"num_trees": 100, "max_depth": 20, "min_split": 5}


def fit_scoring(history: DataFrame, out_dir: str) -> None:
    """Fit and store all that scoring needs: fences, scaler statistics and a forest, on these readings alone."""
    labelled = stored_labelled(history, out_dir)
    M.fit(M.model_input(labelled), M.RANDOM_FOREST, FOREST, posixpath.join(out_dir, "forest"))


def score_readings(new: DataFrame, out_dir: str) -> DataFrame:
    """Features and predicted category of each station-hour of new readings, by what is stored under ``out_dir``."""
    forest = M.load(new.sparkSession, posixpath.join(out_dir, "forest"))
    features = new_features(new, posixpath.join(out_dir, "features"))
    return M.with_prediction(forest, M.model_input(features, label=None)).select("ts", "station", *Z_COLUMNS, *ENCODING_COLUMNS, "prediction")


def score_new_readings(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Score the readings from ``cutoff`` on by fences, scaling and a forest fitted on the readings before it."""
    out_dir = out_dir or work_dir(spark, "score_new_readings")
    raw, new = read_raw_readings(spark, data_dir), F.col("ts") >= ntz_literal(cutoff)
    fit_scoring(raw.where(~new), out_dir)
    return score_readings(raw.where(new), out_dir)


def _trailing(hours: int) -> Window:
    """The index rows of a station up to this hour, as many as its number says."""
    return Window.partitionBy("station").orderBy("ts").rowsBetween(1 - hours, Window.currentRow)


#: What a forecast knows at its hour: the index now and over the last day and week, and the time of day and year.
OUTLOOK = (*SUB_INDEX_COLUMNS.values(), "aqi", "category", "day_mean", "day_most", "week_mean", "day_change", *ENCODING_COLUMNS)


def outlook(raw: DataFrame) -> DataFrame:
    """Index and category of each station-hour with OUTLOOK; an hour's features depend on no later reading."""
    subs = sub_indices(period_means(to_wide(valid_readings(raw))))
    index = index_from_sub_indices(subs)
    day, aqi = _trailing(24), F.col("aqi")
    known: dict[str, Column] = {
        "day_mean": F.avg(aqi).over(day), "day_most": F.max(aqi).over(day), "week_mean": F.avg(aqi).over(_trailing(168)),
        "day_change": aqi - F.first(aqi).over(day),
    }
    calendar = calendar_columns(F.col("ts"))
    return index.join(subs, ["ts", "station"]).withColumns(known).select("*", *calendar)


def forecast_next_day_category(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Each station's category 24 hours ahead, beside the forecast that it stays as it is.

    The forest learns from hours whose target lies before ``cutoff`` and forecasts
    the hours from there on. Writes the model, and a table that compares the
    weighted F1 of both forecasts.
    """
    out_dir = out_dir or work_dir(spark, "forecast_next_day_category")
    hours = materialize(outlook(read_raw_readings(spark, data_dir)), posixpath.join(out_dir, "hours"))
    ahead = F.expr("INTERVAL 24 HOURS")
    later = hours.select("station", (F.col("ts") - ahead).alias("ts"), F.col("ts").alias("target_ts"), F.col("category").alias("label"))
    usable = hours.join(later, ["station", "ts"])
    rows = M.model_input(usable, OUTLOOK, "label").join(usable.select("ts", "station", "target_ts"), ["ts", "station"])
    at = ntz_literal(cutoff)
    learned, path = rows.where(F.col("target_ts") < at), posixpath.join(out_dir, "forest")
    model = M.fit(learned, M.RANDOM_FOREST, FOREST, path, features=OUTLOOK)
    new = rows.where(F.col("ts") >= at)
    found = M.with_prediction(model, new, OUTLOOK).select(
        "ts", "station", "target_ts", F.col(M.LABEL).cast("int").alias("label"), F.col("category").cast("int").alias("persistence"), "prediction"
    )
    found = materialize(found, posixpath.join(out_dir, "forecasts"))
    both = append_batches(found.select(F.lit(c).alias("model"), "label", F.col(c).alias("prediction")) for c in ("prediction", "persistence"))
    materialize(metrics.compare_models(both), posixpath.join(out_dir, "scores"))
    return found
