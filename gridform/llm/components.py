"""Connected components of a link table by star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.session import materialize


def join_rows(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Point linked rows at the smallest row that their links reach."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in a link table (a, b).

    ``component`` is the smallest id reachable by links.  Links to itself and
    repeated or reversed links change nothing.

    Each round points every id's larger neighbours, then its smaller ones, at
    its smallest neighbour, until the links form stars; the number of rounds
    grows with the logarithm of a component's size.  Every round's links are
    stored in the shared folder, and ids with many links meet only partial
    aggregations and joins that Spark can split.
    """
    down = (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    down, before = materialize(down), None
    while True:
        state = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return down.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                down.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = _least_neighbour(large)
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        down = materialize(small)
