"""Exact path-dependent TreeSHAP for boosted models, as a distributed job.

For a tree, the value of a feature set S at row x is the expected output when
the features outside S follow the training cover down the tree. Per leaf this
is a product over the distinct features on the leaf's path: the row's
indicator ``o_f`` (does x satisfy all of f's splits on the path) for f in S,
and the cover fraction ``z_f`` for f outside S. The Shapley value of feature
i from one leaf is then

    v * (o_i - z_i) * sum_k c_k * k! (m - k - 1)! / m!

where c_k are the coefficients of prod_{j != i} (z_j + o_j t) and m is the
number of distinct path features. Summed over the leaves and the weighted
trees of a class, this equals path-dependent TreeSHAP of the class margin.

The trees are read from the saved model (bounded by the model size), and the
rows are explained in Arrow batches by ``mapInPandas`` with vectorized NumPy:
the explained rows never leave the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.ml.models import load_trees
from smogline.standard import FEATURES

ATTRIBUTION_SCHEMA = "ts timestamp_ntz, station string, cls int, feature string, feature_value double, shap double"


@dataclass
class Leaf:
    """A leaf: output, share of the root cover, and its path grouped by feature."""

    value: float
    cover_share: float
    # feature -> (cover fraction product, list of (threshold, goes_left))
    features: dict


@dataclass
class Tree:
    weight: float
    leaves: list


def tree_from_nodes(nodes: pd.DataFrame, weight: float) -> Tree:
    """Leaves of one tree from its nodes (id, prediction, rawCount, children, split)."""
    by_id = {int(r.id): r for r in nodes.itertuples(index=False)}
    root_id = min(by_id)
    root_cover = float(by_id[root_id].rawCount)
    leaves = []

    def walk(node_id: int, path: list):
        node = by_id[node_id]
        if int(node.leftChild) < 0:
            features: dict = {}
            for f, thr, left, frac in path:
                z, conds = features.get(f, (1.0, []))
                features[f] = (z * frac, conds + [(thr, left)])
            leaves.append(Leaf(float(node.prediction), float(node.rawCount) / root_cover, features))
            return
        f, thr = int(node.featureIndex), float(node.threshold)
        cover = float(node.rawCount)
        left, right = by_id[int(node.leftChild)], by_id[int(node.rightChild)]
        walk(int(node.leftChild), path + [(f, thr, True, float(left.rawCount) / cover)])
        walk(int(node.rightChild), path + [(f, thr, False, float(right.rawCount) / cover)])

    walk(root_id, [])
    return Tree(weight, leaves)


def _shapley_weights(m: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) for k in range(m)])


def explain_trees(trees: list, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(phi [rows x features], margin [rows], base) of a weighted tree sum on rows x."""
    n, p = x.shape
    phi = np.zeros((n, p))
    margin = np.zeros(n)
    base = 0.0
    for tree in trees:
        w = tree.weight
        for leaf in tree.leaves:
            base += w * leaf.cover_share * leaf.value
            feats = list(leaf.features)
            z = np.array([leaf.features[f][0] for f in feats])
            o = np.ones((len(feats), n))
            for j, f in enumerate(feats):
                for thr, left in leaf.features[f][1]:
                    o[j] *= (x[:, f] <= thr) if left else (x[:, f] > thr)
            margin += w * leaf.value * o.prod(axis=0)
            if leaf.value == 0.0 or not feats:
                continue
            m = len(feats)
            weights = _shapley_weights(m)
            for i in range(m):
                coef = np.zeros((m, n))
                coef[0] = 1.0
                deg = 0
                for j in range(m):
                    if j == i:
                        continue
                    coef[1 : deg + 2] = coef[1 : deg + 2] * z[j] + coef[0 : deg + 1] * o[j]
                    coef[0] = coef[0] * z[j]
                    deg += 1
                total = (weights[:, None] * coef).sum(axis=0)
                phi[:, feats[i]] += w * leaf.value * (o[i] - z[i]) * total
    return phi, margin, base


def load_class_trees(spark: SparkSession, model_path: str) -> list[list[Tree]]:
    """The trees of each class from a saved boosted model, whose size its grid bounds."""
    classes: dict[int, list[Tree]] = {}
    for cls, tree in load_trees(spark, model_path):
        inner = tree.feature >= 0
        nodes = pd.DataFrame({
            "id": np.arange(len(inner)), "prediction": tree.value[:, 0], "rawCount": tree.cover, "featureIndex": tree.feature, "threshold": tree.threshold,
            "leftChild": np.where(inner, tree.left, -1), "rightChild": np.where(inner, tree.left + 1, -1),
        })
        classes.setdefault(cls, []).append(tree_from_nodes(nodes, 1.0))
    return [classes[cls] for cls in sorted(classes)]


def tree_shap(rows: DataFrame, class_trees: list, features=FEATURES) -> DataFrame:
    """Per (row, class, feature) Shapley attributions of the class margins.

    ``rows`` holds ts, station and the features (NULL read as 0).
    """
    features = list(features)
    shared = rows.sparkSession.sparkContext.broadcast(class_trees)

    def explain(batches):
        for pdf in batches:
            for cls, part in pdf.groupby("cls"):
                x = part[features].astype("float64").fillna(0.0).to_numpy()
                phi, _, _ = explain_trees(shared.value[cls], x)
                yield pd.DataFrame({
                    "ts": np.repeat(part["ts"].to_numpy(), len(features)),
                    "station": np.repeat(part["station"].to_numpy(), len(features)),
                    "cls": np.full(x.size, cls, dtype="int32"),
                    "feature": np.tile(np.array(features, dtype=object), len(x)),
                    "feature_value": x.reshape(-1),
                    "shap": phi.reshape(-1),
                })

    # Each class of each row is explained apart, so that a small sample keeps many tasks busy.
    classes = rows.select("ts", "station", *features, F.explode(F.array(*map(F.lit, range(len(class_trees))))).alias("cls"))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, len(class_trees))
    return classes.repartition(2 * tasks, "cls", F.pmod(F.xxhash64("station", "ts"), F.lit(4))).mapInPandas(explain, ATTRIBUTION_SCHEMA)


def global_importance(attributions: DataFrame, features=FEATURES) -> DataFrame:
    """Mean |shap| per feature over rows and classes; rank 1 is largest, ties by feature order."""
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    means = attributions.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    # Eleven rows, one per feature.
    w = Window.orderBy(F.col("mean_abs_shap").desc(), order)
    return means.select("feature", "mean_abs_shap", F.row_number().over(w).cast("int").alias("rank"))


def class_attributions(attributions: DataFrame, cls: int = 0, features=FEATURES) -> DataFrame:
    """One class's attributions with each feature's rank by total |shap| in that class."""
    one = attributions.where(F.col("cls") == cls)
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    totals = one.groupBy("feature").agg(F.sum(F.abs("shap")).alias("total"))
    w = Window.orderBy(F.col("total").desc(), order)
    ranks = totals.select("feature", F.row_number().over(w).cast("int").alias("feature_rank"))
    return one.join(F.broadcast(ranks), "feature").select(
        "ts", "station", "feature", "feature_value", "shap", "feature_rank"
    )
