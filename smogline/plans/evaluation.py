"""Scoring jobs: stand-in rule predictions, metrics, splits, folds and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.index import index_category
from smogline.operators import metrics, sampling
from smogline.operators.cleaning import valid_readings
from smogline.operators.reshape import to_wide
from smogline.operators.windows import period_means
from smogline.plans.features import attach_labels, features_from_raw, labelled_from_raw
from smogline.plans.index import index_from_sub_indices, sub_indices
from smogline.sources.tables import read_raw_readings


def _labelled(spark, data_dir):
    return labelled_from_raw(read_raw_readings(spark, data_dir))


def rule_predictions_from(labelled: DataFrame, subs: DataFrame) -> DataFrame:
    """Two stand-in models for every labelled row.

    'pm25_rule' gives the category of the PM2.5 sub-index alone (NULL as 4);
    'previous_category' repeats the station's previous labelled category, 0
    for its first row.
    """
    rows = labelled.select("ts", "station", F.col("category").alias("label")).join(
        subs.select("ts", "station", "si_pm25"), ["ts", "station"], "left"
    )
    w = Window.partitionBy("station").orderBy("ts")
    scored = rows.select(
        "ts",
        "station",
        "label",
        index_category(F.col("si_pm25")).alias("pm25_rule"),
        F.coalesce(F.lag("label").over(w), F.lit(0)).alias("previous_category"),
    )
    return scored.select(
        "ts", "station", "label",
        F.explode(F.array(
            F.struct(F.lit("pm25_rule").alias("model"), F.col("pm25_rule").alias("prediction")),
            F.struct(F.lit("previous_category").alias("model"), F.col("previous_category").alias("prediction")),
        )).alias("p"),
    ).select(F.col("p.model").alias("model"), "ts", "station", F.col("label").cast("int").alias("label"),
             F.col("p.prediction").cast("int").alias("prediction"))


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the two stand-in rule models for every labelled row."""
    raw = read_raw_readings(spark, data_dir)
    # One sub-index plan feeds both the labels and the PM2.5 rule, so the
    # shuffles under it are planned once and reused.
    subs = sub_indices(period_means(to_wide(valid_readings(raw))))
    labelled = attach_labels(features_from_raw(raw), index_from_sub_indices(subs))
    return rule_predictions_from(labelled, subs)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """25-cell confusion counts per rule model."""
    return metrics.confusion_matrix(rule_predictions(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report per rule model."""
    return metrics.class_report(rule_predictions(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics per rule model."""
    return metrics.compare_models(rule_predictions(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split of labelled rows keeping each category's share."""
    labelled = _labelled(spark, data_dir).select("ts", "station", F.col("category").alias("label"))
    return sampling.stratified_split(labelled, "label", test_size, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five unshuffled stratified folds of the labelled rows."""
    labelled = _labelled(spark, data_dir).select("ts", "station", F.col("category").alias("label"))
    return sampling.stratified_folds(labelled, "label", k)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A fixed-size seeded sample of labelled rows."""
    return sampling.sample_rows(_labelled(spark, data_dir), n, seed)
