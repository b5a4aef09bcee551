"""Connected components of an undirected graph, by alternating star joins."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.session import work_dir


def _large_stars(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node onto the smallest node around it."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours onto the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every node that has an edge.

    ``edges`` has two columns of one sortable type; directions, repeats and
    self-loops do not matter, and edges with a null end are ignored. Each round
    is written to the shared checkpoint folder, so a lost executor costs one
    round. Rounds grow with the logarithm of the longest chain.
    """
    spark = edges.sparkSession
    folder, state = work_dir(spark, "components"), None
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b and least(a, b) is not null").distinct()
    for step in range(1000):
        path = posixpath.join(folder, f"round-{step}")
        (edges if step == 0 else _small_stars(_large_stars(edges))).write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now[0] == 0 or now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
