"""A manifest that fixes every row of a table by one digest, with a proof for each row.

Each row is a leaf of a hash tree, with one tree per group of rows; the trees'
roots are the leaves of a last tree, whose root stands for the whole table. A
row's proof is the siblings on its way to that root: with them, anyone who holds
the row and the root can tell whether the row was changed.

Trees are worked on in blocks of neighbouring nodes. On the way up each block
gives one node to the next stage. On the way down the block's nodes meet the
siblings of that one node, which all of them share, so no task ever holds more
than a block and one way to the root.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.session import work_dir
from smogline.sources.files import materialize

#: Nodes that are hashed together, and the levels and nodes of a block.
RUN, LEVELS = 8, 4
BLOCK = RUN**LEVELS
WAY = "left array<string>, right array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or a dash for null."""
    texts = [c.cast("string") for c in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)).cast("binary"), 256)


def levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """The nodes and those above them, level by level: a whole tree up to its root, a block of a larger one up to the block's top."""
    out = [nodes]
    while len(out[-1]) > 1 if whole else len(out) <= LEVELS:
        out.append([digest("".join(out[-1][i : i + RUN])) for i in range(0, len(out[-1]), RUN)])
    return out


def way(tree: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """The siblings to the left and to the right of a leaf and of each node above it."""
    left, right = [], []
    for level in tree[:-1]:
        start = at - at % RUN
        left.append("".join(level[start:at]))
        right.append("".join(level[at + 1 : start + RUN]))
        at //= RUN
    return left, right


def folded(node: str, left: Sequence[str], right: Sequence[str]) -> str:
    """The root that a leaf and the siblings on its way lead to."""
    for before, after in zip(left, right, strict=True):
        node = digest(before + node + after)
    return node


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows of every ``tree`` with their place ``at`` in this order, and the tree's ``size``.

    Rows are dealt by range and written. A row's place is its place in its range,
    behind the tree's rows in earlier ranges.
    """
    spark = rows.sparkSession
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    dealt = materialize(dealt, posixpath.join(work_dir(spark, "manifest"), "rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    ranges = ranges.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(ranges, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, and so on until every tree has one node."""
    spark, out = nodes.sparkSession, [nodes]

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        tree = levels(rows.sort_values("at")["node"].tolist(), size <= BLOCK)
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size // BLOCK)], "node": tree[-1], "below": [key[0]], "below_at": [key[1]]})

    largest = nodes.agg(F.max("size")).first()[0] or 1
    while len(out) == 1 or largest > 1:
        tops = out[-1].groupBy("tree", F.expr(f"at div {BLOCK}")).applyInPandas(top, "tree string, at long, size long, node string, below string, below_at long")
        out.append(materialize(tops, posixpath.join(work_dir(spark, "manifest"), "nodes")))
        largest = -(-largest // BLOCK)
    return out


def _down(stages: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Ways of the nodes of the second stage from those of the last; ``outer`` names each node by the tree and place below it."""
    for nodes in reversed(stages[1:-1]):
        outer = _met(nodes, outer, _upper_ways, f"tree string, at long, node string, {WAY}, above array<string>")
    return outer


def _met(nodes: DataFrame, outer: DataFrame, work, schema: str) -> DataFrame:
    blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}"))
    return blocks.cogroup(outer.groupBy("tree", "at")).applyInPandas(work, schema)


def _ways(rows: pd.DataFrame, outer: pd.DataFrame) -> tuple[pd.DataFrame, list[tuple[list[str], list[str]]], list[str]]:
    """A block's rows in order, each one's way up to the root, and the roots above them."""
    rows, beyond = rows.sort_values("at"), outer.iloc[0]
    tree = levels(rows["node"].tolist(), int(rows["size"].iloc[0]) <= BLOCK)
    own = (way(tree, at) for at in range(len(rows)))
    return rows, [(left + list(beyond["left"]), right + list(beyond["right"])) for left, right in own], list(beyond["above"])


def _upper_ways(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows, ways, above = _ways(rows, outer)
    return pd.DataFrame({"tree": rows["below"], "at": rows["below_at"], "node": rows["node"], "left": [x for x, _ in ways], "right": [x for _, x in ways], "above": [above] * len(rows)})


def manifest(rows: DataFrame, key: str, group: str, fields: Sequence[str], received: dict[str, str] | None = None, proofs: bool = False) -> DataFrame:
    """Digests of every row and of the whole table, and the root that each row's proof leads to.

    ``fields`` are the columns that a leaf covers. Each value of ``group``, null
    too, has a tree with its leaves in ascending order of ``key``, null first
    and equal keys by digest. The trees are ordered by their group, null first.

    ``received`` names columns that hold a field's value as it arrived elsewhere:
    ``folded_root`` is worked out from those values and the original siblings, so
    it equals ``root`` only if they are unchanged. Returns the key, ``leaf``,
    ``subroot`` (of its group), ``root``, ``proof_sha256`` (digest of all
    siblings, from the leaf up and left to right) and ``folded_root``. With
    ``proofs`` the siblings themselves follow, as ``left`` and ``right`` with one
    text for each level. An empty table has no rows.
    """
    received = received or {}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        leaf([F.col(c) for c in fields]).alias("node"),
        (leaf([F.col(received.get(c, c)) for c in fields]) if received else F.lit(None).cast("string")).alias("arrived"),
    )
    leaves = _numbered(leaves, ["key", "node"])
    trees = _stages(leaves)
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("below"), "node")
    tops = _stages(_numbered(tops, ["below"]).withColumn("below_at", F.lit(0).cast("long")))
    none = F.array().cast("array<string>")
    outer = _down(tops, tops[-1].select("tree", "at", none.alias("left"), none.alias("right"), F.array("node").alias("above")))
    outer = _met(tops[0], outer, _upper_ways, f"tree string, at long, node string, {WAY}, above array<string>")
    outer = outer.withColumn("above", F.concat("above", F.array("node"))).drop("node")

    def prove(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, ways, (root, subroot) = _ways(rows, outer)
        out = pd.DataFrame({"key": rows["key"], "leaf": rows["node"], "subroot": subroot, "root": root})
        out["proof_sha256"] = [digest("".join(x + y for x, y in zip(left, right, strict=True))) for left, right in ways]
        out["folded_root"] = [folded(node, *path) for node, path in zip(rows["arrived"].fillna(rows["node"]), ways, strict=True)]
        return out.assign(left=[x for x, _ in ways], right=[x for _, x in ways]) if proofs else out

    kind = leaves.schema["key"].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string" + (f", {WAY}" if proofs else "")
    return _met(leaves, _down(trees, outer), prove, schema).withColumnRenamed("key", key)
