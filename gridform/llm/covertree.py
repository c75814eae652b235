"""Exact top-k inner products by a dual-tree search over cover trees.

Queries and data are both indexed.  A node covers its points by a ball around
one of them; its children are centred on points far from each other.  For two
nodes, the centres' inner product and the covering radii bound every score
between their points.  A pair of nodes is left out when that bound is below the
worst kth score that the queries of the group have so far.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridform.llm.blocks import block_pairs, choose_pairs, matrix, pack_blocks
from gridform.session import materialize

DATA_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF = 1024
QUERY_LEAF = 128
CHILDREN = 16


@dataclass
class Node:
    """Ball around ``centre`` that covers the points ``rows``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list["Node"] = field(default_factory=list)


def _distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = x - centre
    return np.sqrt(np.einsum("nd,nd->n", apart, apart))


def build(x: np.ndarray, rows: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """Cover tree of the points; a leaf holds at most ``leaf`` points, or any
    number of equal ones."""
    rows = np.arange(len(x)) if rows is None else rows
    own = x[rows]
    start = int(_distances(own, own.mean(axis=0)).argmin())
    reach = _distances(own, own[start])
    node = Node(rows, own[start], float(reach.max()), float(np.linalg.norm(own[start])))
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest = np.zeros(len(rows), np.int64)
    for k in range(1, CHILDREN):
        far = int(reach.argmax())            # the point worst covered so far
        if reach[far] <= node.radius / 4:
            break
        new = _distances(own, own[far])
        closer = new < reach
        nearest[closer], reach = k, np.minimum(reach, new)
    node.children = [build(x, rows[nearest == k], leaf) for k in np.unique(nearest)]
    return node


def highest(centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Bound on the inner products between a ball's points and those of others."""
    bound = (centres @ centre + np.linalg.norm(centre) * radii
             + np.linalg.norm(centres, axis=1) * radius + radius * radii)
    return bound + 1e-9 * (1 + np.abs(bound))


class Search:
    """The best ``k`` scores of each query, smaller ids first among equals.

    Scores below ``floor``, which every query reaches ``k`` times elsewhere, may be
    left out.
    """

    def __init__(self, queries, query_ids, data, data_ids, k: int, floor: float = -np.inf):
        self.q, self.qi, self.x, self.xi, self.k, self.floor = queries, query_ids, data, data_ids, k, floor
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def run(self) -> None:
        if len(self.q) and len(self.x):
            self._visit(build(self.q, leaf=QUERY_LEAF), build(self.x), np.inf)

    def _bounds(self, a: Node, nodes: list[Node]) -> np.ndarray:
        return highest(a.centre, a.radius, np.array([n.centre for n in nodes]), np.array([n.radius for n in nodes]))

    def _visit(self, a: Node, b: Node, bound: float) -> None:
        if bound < max(self.floor, self.score[a.rows, -1].min()):
            return
        if not a.children and not b.children:
            return self._compare(a.rows, b.rows)
        if a.children and (not b.children or a.radius > b.radius):
            for child in a.children:
                self._visit(child, b, self._bounds(child, [b])[0])
            return
        bounds = self._bounds(a, b.children)
        for k in np.argsort(-bounds):
            self._visit(a, b.children[k], bounds[k])

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        score = self.q[rows] @ self.x[others].T
        score[self.qi[rows][:, None] == self.xi[others][None]] = -np.inf
        if score.shape[1] > 4 * self.k:      # the kth best here already bounds the result
            kth = np.partition(score, -self.k, axis=1)[:, -self.k]
            use = score >= np.maximum(kth, self.score[rows, -1])[:, None]
        else:
            use = score >= self.score[rows, -1][:, None]
        use &= score > -np.inf
        better = np.flatnonzero(use.any(axis=1))
        if not len(better):
            return
        # Each row's candidates, moved to the left; ties can exceed k.
        rows, score, use = rows[better], score[better], use[better]
        row, column = np.nonzero(use)
        counts = use.sum(axis=1)
        place = self.k + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        new = np.full((len(rows), self.k + counts.max()), -np.inf)
        ids = np.full(new.shape, np.iinfo(np.int64).max)
        new[:, :self.k], ids[:, :self.k] = self.score[rows], self.found[rows]
        new[row, place], ids[row, place] = score[row, column], self.xi[others[column]]
        score = new
        best = np.lexsort((ids, -score), axis=1)[:, :self.k]
        self.score[rows] = np.take_along_axis(score, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)


def top_k(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best inner products.

    ``queries`` is the condition that picks the query rows; candidates are all
    rows but the query's own.  Equal scores are ranked by smaller id; a query
    with fewer candidates gets them all.  Components should be whole numbers,
    and scores below 2^53, for exact scores.  Vectors that are null or not
    finite take no part; rows with one id are one vector.

    Every query block is first searched in the data block that promises most.
    The worst kth score found there rules out the data blocks whose balls lie too
    low; each of the others returns at most ``k`` rows per query, which are then
    ranked together.
    """

    def search(batches):
        for batch in batches:
            for r in batch.itertuples():
                query_ids, q = matrix(r.ids_a, r.data_a)
                ids, x = matrix(r.ids_b, r.data_b)
                s = Search(*fitting(q, query_ids, x, ids), k, r.floor)
                s.run()
                row, place = np.nonzero(s.score > -np.inf)
                yield pd.DataFrame({"a": r.a, "query_id": query_ids[row], "id": s.found[row, place],
                                    "score": s.score[row, place].astype(np.int64)})

    def searched(pairs: DataFrame) -> DataFrame:
        return materialize(block_pairs(pairs, asked, data)
                           .select("a", "ids_a", "data_a", "ids_b", "data_b", "floor")
                           .mapInPandas(search, "a long, query_id long, id long, score long"))

    def bounds(centre, radius, others):
        width = max(len(centre), others.centres.shape[1])
        return highest(padded(centre[None], width)[0], radius, padded(others.centres, width), others.radii)

    def best_only(block, centre, radius, others):
        return np.arange(len(others.blocks)) == bounds(centre, radius, others).argmax()

    data = pack_blocks(vectors, id_col, vector_col, DATA_ROWS)
    asked = pack_blocks(vectors.where(queries), id_col, vector_col, QUERY_ROWS)
    start = choose_pairs(asked, data, best_only)
    first = searched(start.withColumn("floor", F.lit(float("-inf"))))
    kth = first.groupBy("a", "query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    # One row a query block; a query with fewer scores rules nothing out.
    sizes = asked.select(F.col("block").alias("a"), (F.length("ids") / 8).cast("long").alias("size"))
    floors = {r.a: float(r.kth) for r in kth.where(F.col("n") >= k).groupBy("a").agg(
        F.count("*").alias("n"), F.min("kth").alias("kth")).join(sizes, "a").where("n = size").collect()}

    def promising(block, centre, radius, others):
        bound = bounds(centre, radius, others)
        return (bound >= floors.get(block, -np.inf)) & (np.arange(len(bound)) != bound.argmax())

    floor = vectors.sparkSession.createDataFrame(list(floors.items()), "a long, floor double")
    rest = choose_pairs(asked, data, promising).join(floor, "a", "left").fillna(float("-inf"), "floor")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (first.unionByName(searched(rest))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def padded(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, width - x.shape[1])))


def fitting(q: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray):
    """Queries and data of equal width, with their ids."""
    width = max(q.shape[1], x.shape[1])
    return padded(q, width), query_ids, padded(x, width), ids
