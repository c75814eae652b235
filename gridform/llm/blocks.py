"""Vectors packed into matrix blocks of neighbours, and the pairs of blocks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.session import materialize

#: Vectors that the others are grouped around; also a bound on what reaches the driver.
PIVOTS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector.cast("array<double>"),
                   lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~bad, F.lit(False))


def directions(v: np.ndarray) -> np.ndarray:
    """Unit vectors; a zero vector becomes one that links with nothing."""
    size = np.sqrt(np.einsum("nd,nd->n", v, v))
    return np.where(size[:, None] > 0, v / np.where(size > 0, size, 1)[:, None], 0)


def _rows(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    data = np.zeros((len(column), width))
    for row, v in zip(data, column):
        row[:len(v)] = v
    return data


def pack_blocks(vectors: DataFrame, id_col: str, vector_col: str, rows: int,
                unit: bool = False) -> DataFrame:
    """Stored blocks of about ``rows`` vectors at most: (block, ids, data, centre,
    radius).

    Each vector goes to the nearest of some pivots, picked from the vectors by a
    hash of their ids, so a block holds neighbours; a pivot with many vectors gets
    several blocks.  The ball of ``centre`` and ``radius`` covers the block's
    vectors, or with ``unit`` their directions.

    ``ids`` are ascending 64-bit integers and ``data`` the matching rows of
    doubles.  Unusable vectors are left out; of rows with one id the smallest
    vector stays; shorter vectors are filled with zeros to the longest.
    """
    good = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    n, width = good.agg(F.count("*"), F.max(F.size("v"))).first()
    shape = directions if unit else lambda x: x
    count = min(-(-n // rows), PIVOTS)
    if count > 1:
        picked = good.orderBy(F.xxhash64("id"), "v").limit(count).toPandas()
        pivots = shape(_rows(picked["v"], width))

        @F.pandas_udf("int")
        def nearest(v: pd.Series) -> pd.Series:
            x = shape(_rows(v, width))
            return pd.Series(((pivots ** 2).sum(axis=1) - 2 * x @ pivots.T).argmin(axis=1))

        good = materialize(good.withColumn("pivot", nearest("v")))
        shares = {r.pivot: -(-r["count"] // rows) for r in good.groupBy("pivot").count().collect()}   # one a pivot
        own = F.get(F.lit([shares.get(k, 1) for k in range(count)]), F.col("pivot")).cast("long")
        block = F.col("pivot").cast("long") * 2 ** 32 + F.pmod(F.xxhash64("id"), own)
    else:
        block = F.lit(0).cast("long")

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        data, ids = _rows(part["v"], width), part["id"].to_numpy(np.int64)
        order = np.lexsort((*data.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        ball = shape(data[order])
        centre = ball.mean(axis=0)
        radius = np.sqrt(((ball - centre) ** 2).sum(axis=1).max()) * (1 + 1e-12)
        return pd.DataFrame({"block": part["block"].iloc[:1], "ids": [ids[order].tobytes()],
                             "data": [data[order].tobytes()], "centre": [centre.tobytes()], "radius": [radius]})

    return materialize(good.withColumn("block", block).groupBy("block").applyInPandas(
        pack, "block long, ids binary, data binary, centre binary, radius double"))


@dataclass
class Balls:
    """What covers each block: numbers, centres and radii."""

    blocks: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def balls(stored: DataFrame) -> Balls:
    """The balls of all blocks, one small row a block."""
    found = stored.select("block", "centre", "radius").orderBy("block").toPandas()
    centres = np.array([np.frombuffer(c) for c in found["centre"]])
    return Balls(found["block"].to_numpy(), centres, found["radius"].to_numpy())


def choose_pairs(left: DataFrame, right: DataFrame, keep) -> DataFrame:
    """(a, b) for each left block and the right blocks that ``keep`` picks.

    ``keep`` gets a left block's number, centre and radius and the right balls, and
    returns which of them to keep.
    """
    others = balls(right)

    def choose(batches):
        for batch in batches:
            for r in batch.itertuples():
                use = others.blocks[keep(r.block, np.frombuffer(r.centre), r.radius, others)]
                yield pd.DataFrame({"a": r.block, "b": use})

    return materialize(left.select("block", "centre", "radius").mapInPandas(choose, "a long, b long"))


def block_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """The matrices of chosen pairs of blocks, one row a pair; the rows inside are
    never paired by Spark."""
    one = left.select(F.col("block").alias("a"), F.col("ids").alias("ids_a"), F.col("data").alias("data_a"))
    two = right.select(F.col("block").alias("b"), F.col("ids").alias("ids_b"), F.col("data").alias("data_b"))
    tasks = max(1, min(pairs.count(), 4096))
    return pairs.join(one, "a").join(two, "b").repartition(tasks, "a", "b")


def matrix(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A packed block's ids and rows."""
    own = np.frombuffer(ids, np.int64)
    return own, np.frombuffer(data).reshape(len(own), -1)
