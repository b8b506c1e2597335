"""Connected components: small graphs within a task with numpy, whole graphs with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.sources.tables import write_snapshot
from tidyframe.workspace import fresh_path


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that it reaches over the edges ``a[k]`` - ``b[k]``."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (columns ``a`` and ``b``) reaches: node, component.

    Nodes without an edge to another node are not listed.  Each round links every node to
    the smallest neighbour of its neighbours, first for larger and then for smaller
    neighbours, so a chain shrinks to a star in a number of rounds that grows with the
    logarithm of its length.  Rounds are written to the shared folder.
    """
    spark = edges.sparkSession

    def written(df: DataFrame) -> DataFrame:
        return write_snapshot(df, fresh_path(spark, "component-edges"))

    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = written(edges.where("a <> b").select(larger, smaller).distinct())
    mark = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        mark = found
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        least = written(least)
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = written(stars.distinct())
        least = written(stars.groupBy("a").agg(F.min("b").alias("least")))
        moved = stars.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = written(moved.union(least).distinct())
