"""Training, prediction and evaluation jobs for the two model families.

Models live in a folder keyed by the data folder under the shared checkpoint
folder, so the prediction, evaluation and explanation jobs use the model the
search job saved for the same data, and fit it themselves only when none has
been saved yet.
"""

from __future__ import annotations

import hashlib
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.ml import models as M
from smogline.operators import metrics
from smogline.operators.reshape import append_batches
from smogline.operators.sampling import stratified_folds, stratified_split
from smogline.operators.stations import latest_per_station
from smogline.plans.features import build_labelled, stored_labelled
from smogline.plans.stations import snapshot_from_labelled
from smogline.session import checkpoint_root, work_dir
from smogline.sources.files import export_json, materialize, write_table
from smogline.sources.tables import read_raw_readings, read_stations

FAMILIES = {M.RANDOM_FOREST.name: M.RANDOM_FOREST, M.BOOSTED_TREES.name: M.BOOSTED_TREES}


def model_path(spark: SparkSession, data_dir: str, family: str) -> str:
    """Stable location of a family's saved model trained on ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(checkpoint_root(spark), "smogline", "models", digest, family)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table, stored once for all steps of a job that read it."""
    return build_labelled(spark, data_dir)


def input_fingerprint(df: DataFrame) -> str:
    """A digest of the files a DataFrame reads: paths, sizes and modification times."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for f in sorted(df.inputFiles()):
        p = jvm.org.apache.hadoop.fs.Path(f)
        status = p.getFileSystem(conf).getFileStatus(p)
        parts.append(f"{f}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()


def _fitted_on(spark: SparkSession, path: str) -> str | None:
    """What the model saved at ``path`` was fitted on; None if no search has finished there."""
    try:
        return spark.read.parquet(posixpath.join(path + "_input", "source")).first()["source"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def train_family(
    spark: SparkSession,
    labelled: DataFrame,
    family: M.Family,
    path: str,
    k: int = 5,
    holdout: bool = True,
    seed: int = 42,
    source: str | None = None,
) -> DataFrame:
    """Grid-search a family over stratified folds, refit the best and save it.

    With ``holdout`` the refit uses only the 'train' rows of the stratified
    split, so the 'test' rows stay unseen; without it, all rows, as the
    original protocol did. Returns the candidate table.

    ``source`` identifies the input (see ``input_fingerprint``) and is kept
    with the model, so that later jobs can tell whether it fits their data.
    """
    keys = labelled.select("ts", "station", "category")
    folds = stratified_folds(keys, "category", k).select("ts", "station", "fold")
    split = stratified_split(keys, "category", 0.2, seed).select("ts", "station", (F.col("split") == "train").alias("train"))
    data = M.model_input(labelled).join(folds, ["ts", "station"]).join(split, ["ts", "station"])
    data = data if holdout else data.withColumn("train", F.lit(True))
    data = materialize(data, posixpath.join(path + "_input", "rows"))
    results = M.search(data, family, path, k, seed)
    table = materialize(M.search_table(spark, family, results), posixpath.join(path + "_input", "search"))
    write_table(spark.createDataFrame([(source or "",)], "source string"), posixpath.join(path + "_input", "source"))
    return table


def _search(spark: SparkSession, data_dir: str, family: str, holdout: bool = True, labelled: DataFrame | None = None) -> DataFrame:
    raw = read_raw_readings(spark, data_dir)
    labelled = _labelled(spark, data_dir) if labelled is None else labelled
    return train_family(
        spark, labelled, FAMILIES[family], model_path(spark, data_dir, family),
        holdout=holdout, source=input_fingerprint(raw),
    )


def random_forest_grid_search(spark: SparkSession, data_dir: str, holdout: bool = True) -> DataFrame:
    """Tune, refit and save the forest; return one row per candidate.

    Without ``holdout`` the refit also learns from the test rows.
    """
    return _search(spark, data_dir, M.RANDOM_FOREST.name, holdout)


def boosted_trees_grid_search(spark: SparkSession, data_dir: str, holdout: bool = True) -> DataFrame:
    """Tune, refit and save the boosted trees; return one row per candidate.

    Without ``holdout`` the refit also learns from the test rows.
    """
    return _search(spark, data_dir, M.BOOSTED_TREES.name, holdout)


def saved_model(spark: SparkSession, data_dir: str, family: str, labelled: DataFrame | None = None):
    """The family's saved model for this data, searching and saving it first if there is none.

    A job that has stored the labelled table already passes it on, so that a search doesn't build it again.
    """
    path = model_path(spark, data_dir, family)
    fitted_on = _fitted_on(spark, path)
    if fitted_on is None:
        _search(spark, data_dir, family, labelled=labelled)
    elif fitted_on != input_fingerprint(read_raw_readings(spark, data_dir)):
        raise ValueError(f"the {family} model of {data_dir} was fitted on other readings; run its search again")
    return M.load(spark, path)


def _predictions(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    return M.predict(saved_model(spark, data_dir, family, labelled), M.model_input(labelled))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest's class for every labelled row."""
    return _predictions(spark, data_dir, M.RANDOM_FOREST.name)


def boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved boosted model's class for every labelled row."""
    return _predictions(spark, data_dir, M.BOOSTED_TREES.name)


def evaluate_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, holdout: bool = True) -> DataFrame:
    """Score both saved models on the stratified test rows, or without ``holdout`` on all labelled rows.

    Writes a 25-cell confusion matrix and a class report per model; returns
    one row of headline metrics per model with its number of test rows.
    """
    out_dir = out_dir or work_dir(spark, "evaluate_models")
    labelled = _labelled(spark, data_dir)
    test = labelled
    if holdout:
        split = stratified_split(labelled.select("ts", "station", "category"), "category")
        test = labelled.join(split.where(F.col("split") == "test").select("ts", "station"), ["ts", "station"], "left_semi")
    test = materialize(M.model_input(test), posixpath.join(out_dir, "test_rows"))
    scored = None
    for family in FAMILIES:
        preds = M.predict(saved_model(spark, data_dir, family, labelled), test).select(F.lit(family).alias("model"), "*")
        scored = preds if scored is None else scored.unionByName(preds)
    scored = materialize(scored, posixpath.join(out_dir, "predictions"))
    materialize(metrics.confusion_matrix(scored), posixpath.join(out_dir, "confusion_matrix"))
    materialize(metrics.class_report(scored), posixpath.join(out_dir, "class_report"))
    counts = scored.groupBy("model").agg(F.count(F.lit(1)).alias("test_rows"))
    return metrics.compare_models(scored).join(counts, "model")


PROTOCOLS = ("in_sample", "held_out", "new_stations")
STATION_GROUPS = 5


def best_setting(spark: SparkSession, data_dir: str, family: str, labelled: DataFrame | None = None) -> dict:
    """The parameters that the family's search chose for this data, searching first if it hasn't run."""
    saved_model(spark, data_dir, family, labelled)
    best = spark.read.parquet(posixpath.join(model_path(spark, data_dir, family) + "_input", "search")).where("is_best").first()
    return {name: best[name] for name, _ in FAMILIES[family].columns}


def validation_protocols(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of both tuned families on rows they learned from, on held-out rows, and on stations they never saw.

    Each family's best setting is fitted anew for each protocol. For unseen
    stations, these are dealt into five groups by name, and each group is
    predicted by a model of the other four. A forest keeps the whole cluster busy
    and is large to hold, so forests are fitted one at a time; boosted fits, of
    one task each, run beside them.
    """
    out_dir = out_dir or work_dir(spark, "validation_protocols")
    labelled = _labelled(spark, data_dir)
    split = stratified_split(labelled.select("ts", "station", "category"), "category").select("ts", "station", "split")
    # One row for each station, so ordering them together is bounded by the number of stations.
    order = F.row_number().over(Window.orderBy("station")) - 1
    groups = labelled.select("station").distinct().select("station", (order % STATION_GROUPS).alias("group"))
    data = M.model_input(labelled).join(split, ["ts", "station"]).join(groups, "station")
    data = materialize(data, posixpath.join(out_dir, "rows"))
    test = F.col("split") == "test"
    fits = [("in_sample", F.lit(True), test), ("held_out", ~test, test)]
    fits += [("new_stations", F.col("group") != g, F.col("group") == g) for g in range(STATION_GROUPS)]
    settings = {name: best_setting(spark, data_dir, name, labelled) for name in FAMILIES}

    def score(task: tuple) -> DataFrame | None:
        name, number, (protocol, learned, scored) = task
        if data.where(learned).isEmpty():
            return None
        path = posixpath.join(out_dir, "models", f"{name}_{number}")
        model = M.fit(data.where(learned), FAMILIES[name], settings[name], path)
        found = M.predict(model, data.where(scored)).select(F.concat_ws("/", F.lit(name), F.lit(protocol)).alias("model"), "label", "prediction")
        return materialize(found, f"{path}_predictions")

    with ThreadPoolExecutor(len(fits)) as boosted, ThreadPoolExecutor(1) as forests:
        pools = {M.BOOSTED_TREES.name: boosted, M.RANDOM_FOREST.name: forests}
        running = [pools[name].map(score, [(name, number, one) for number, one in enumerate(fits)]) for name in pools]
        scored = append_batches(x for found in running for x in found if x is not None)
    rows = scored.groupBy("model").agg(F.count(F.lit(1)).alias("scored_rows"))
    named = [F.split_part("model", F.lit("/"), F.lit(i)).alias(c) for i, c in ((1, "model"), (2, "protocol"))]
    return rows.join(metrics.compare_models(scored, digits=None), "model").select(*named, "scored_rows", "accuracy", "f1", "precision", "recall")


def model_training_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, holdout: bool = True) -> DataFrame:
    """The training job: index, labels, both searches, saved models and the labelled table.

    Writes the labelled table and the category counts; returns every
    candidate of both searches with its parameters as text.
    """
    out_dir = out_dir or work_dir(spark, "model_training_job")
    raw = read_raw_readings(spark, data_dir)
    source = input_fingerprint(raw)
    labelled = stored_labelled(raw, out_dir)
    counts = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    materialize(counts, posixpath.join(out_dir, "category_counts"))
    tables = []
    for name, family in FAMILIES.items():
        table = train_family(spark, labelled, family, model_path(spark, data_dir, name), holdout=holdout, source=source)
        params = F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("None")))
                                     for c, _ in family.columns])
        tables.append(table.select(F.lit(name).alias("family"), params.alias("params"), "mean_f1", "is_best"))
    return tables[0].unionByName(tables[1])


def station_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station records with the forest's category for each station's latest values; exported as JSON."""
    out_dir = out_dir or work_dir(spark, "station_snapshot")
    labelled = _labelled(spark, data_dir)
    latest = M.model_input(latest_per_station(labelled), label=None)
    forest = saved_model(spark, data_dir, M.RANDOM_FOREST.name, labelled)
    categories = M.with_prediction(forest, latest).select("station", F.col("prediction").alias("category"))
    records = snapshot_from_labelled(labelled, read_stations(spark, data_dir), categories)
    records = materialize(records, posixpath.join(out_dir, "snapshot"))
    export_json(records, posixpath.join(out_dir, "snapshot_json"))
    return records
