"""TreeSHAP: the worked fixture, brute-force Shapley values, and margins of a trained model."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from smogline.ml import shap


def _fixture_tree():
    nodes = pd.DataFrame([
        dict(id=0, prediction=2.0, rawCount=100, leftChild=1, rightChild=2, featureIndex=0, threshold=0.5),
        dict(id=1, prediction=0.0, rawCount=50, leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None),
        dict(id=2, prediction=4.0, rawCount=50, leftChild=3, rightChild=4, featureIndex=1, threshold=0.5),
        dict(id=3, prediction=0.0, rawCount=25, leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None),
        dict(id=4, prediction=8.0, rawCount=25, leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None),
    ])
    return shap.tree_from_nodes(nodes, 1.0)


def test_fixture_tree():
    phi, margin, base = shap.explain_trees([_fixture_tree()], np.array([[1, 1], [0, 1], [1, 0]], dtype=float))
    assert base == 2.0
    assert phi.tolist() == [[3, 3], [-3, 1], [1, -3]]
    assert margin.tolist() == [8, 0, 0]
    assert np.abs(phi).mean() == pytest.approx(7 / 3)


def _expected(tree, x, subset):
    """Cover-weighted expectation of one tree with features outside ``subset`` integrated out."""
    total = 0.0
    for leaf in tree.leaves:
        w = leaf.value
        for f, (z, conds) in leaf.features.items():
            if f in subset:
                w *= all((x[f] <= t) if left else (x[f] > t) for t, left in conds)
            else:
                w *= z
        total += w
    return total


def _brute_force(tree, x, p):
    phi = np.zeros(p)
    for i in range(p):
        others = [j for j in range(p) if j != i]
        for k in range(p):
            for s in itertools.combinations(others, k):
                weight = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                phi[i] += weight * (_expected(tree, x, set(s) | {i}) - _expected(tree, x, set(s)))
    return phi
