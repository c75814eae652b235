"""Near-duplicate vectors by collision-counting projections.

Vectors are projected on many random lines and sorted along each.  A query
collides with the vectors in a window centred on its own place; close vectors
collide on almost every line, others on few.  Pairs whose number of collisions
passes a threshold are verified by their cosine.  Window and threshold follow
from the cosine sought and the allowed share of missed links.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.blocks import block_pairs, choose_pairs, directions, matrix, pack_blocks
from gridform.llm.components import components, join_rows
from gridform.session import materialize

LINES = 32
MISSED = 1e-6
BLOCK_ROWS = 8192
_QUERIES = 16


def _at_least(k: int, n: int, p: float) -> float:
    return sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k, n + 1))


def calibrate(cosine: float, lines: int = LINES, missed: float = MISSED) -> tuple[float, int]:
    """Window half-width and number of collisions that a link must reach.

    On a Gaussian line, unit vectors of a given cosine lie apart by a normal
    variable with variance 2 - 2 cosine.  Of all windows whose threshold misses
    at most ``missed`` of the links, the one is taken that passes the fewest
    unrelated pairs.
    """
    inside = lambda half, cos: math.erf(half / math.sqrt(2 * (2 - 2 * cos)))
    best = (2.0, 0.0, 0)
    for half in np.linspace(.5, 5, 40) * math.sqrt(2 - 2 * cosine):
        near, far = inside(half, cosine), inside(half, 0.0)
        enough = max((k for k in range(lines + 1) if 1 - _at_least(k, lines, near) <= missed), default=0)
        best = min(best, (_at_least(enough, lines, far), half, enough))
    return best[1], best[2]


def _links(x: np.ndarray, y: np.ndarray, lines: np.ndarray, half: float, enough: int,
           cosine: float):
    """Yield (rows of x, rows of y) whose cosine is reached, a few queries at a time."""
    px, py = lines @ x.T, lines @ y.T
    scale = 256 / len(y)
    low, width, place = (np.empty(p.shape, np.uint8) for p in (px, px, py))
    for k in range(len(lines)):
        order = np.argsort(py[k], kind="stable")
        ranks = np.empty(len(y), np.int64)
        ranks[order] = np.arange(len(y))
        ordered = py[k][order]
        a = np.searchsorted(ordered, px[k] - half)
        b = np.maximum(np.searchsorted(ordered, px[k] + half, side="right") - 1, a)
        # Places are kept as 256ths of the sorted line; windows widen to whole parts.
        place[k] = ranks * scale
        low[k] = np.minimum(a, len(y) - 1) * scale
        width[k] = (np.minimum(b, len(y) - 1) * scale).astype(np.uint8) - low[k]
    for at in range(0, len(x), _QUERIES):
        part = slice(at, at + _QUERIES)
        hits = np.zeros((len(x[part]), len(y)), np.uint8)
        apart, inside = np.empty_like(hits), np.empty(hits.shape, bool)
        for k in range(len(lines)):
            np.subtract(place[k][None], low[k, part][:, None], out=apart)
            np.less_equal(apart, width[k, part][:, None], out=inside)
            hits += inside.view(np.uint8)
        i, j = np.nonzero(hits >= enough)
        if len(i) * 8 > hits.size:
            cos = (x[part] @ y.T)[i, j]
        else:
            cos = np.einsum("nd,nd->n", x[at + i], y[j])
        linked = cos >= cosine
        yield at + i[linked], j[linked]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, n_links, component, kept) for every vector.

    ``n_links`` counts the other vectors whose cosine is ``cosine`` or more,
    ``component`` is the smallest id that links reach, and ``kept`` marks the
    vector that bears it.  Vectors that are null, zero or not finite link with
    nothing.  Rows with one id are one vector.

    Blocks hold neighbouring directions, and two blocks meet only if their balls
    come close enough for a link.  Each such pair returns at most one row per
    vector: how many links it found there and the smallest id that they join it
    with.
    """
    half, enough = calibrate(cosine)
    apart = math.sqrt(2 - 2 * cosine) + 1e-9         # between linked directions, at most

    def near(block, centre, radius, others):
        gap = np.sqrt(((others.centres - centre) ** 2).sum(axis=1))
        return (others.blocks >= block) & (gap <= radius + others.radii + apart)

    def count(batches):
        for batch in batches:
            for r in batch.itertuples():
                ids_x, x = matrix(r.ids_a, r.data_a)
                ids_y, y = matrix(r.ids_b, r.data_b)
                same = r.a == r.b
                lines = np.random.default_rng(11).normal(size=(LINES, x.shape[1]))
                x, y = (directions(v) for v in (x, y))
                ids = ids_x if same else np.concatenate([ids_x, ids_y])
                order = np.argsort(ids)
                at = np.empty_like(order)
                at[order] = np.arange(len(ids))
                root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
                for i, j in _links(x, y, lines, half, enough, cosine):
                    if same:
                        i, j = i[i != j], j[i != j]
                    else:
                        j = j + len(ids_x)
                        links += np.bincount(j, minlength=len(ids))
                    links += np.bincount(i, minlength=len(ids))
                    join_rows(root, at[i], at[j])
                some = np.flatnonzero(links)
                yield pd.DataFrame({"a": ids[some], "n": links[some], "b": ids[order][root[at[some]]]})

    stored = pack_blocks(vectors, id_col, vector_col, block_rows, unit=True)
    found = (block_pairs(choose_pairs(stored, stored, near), stored, stored)
             .select("a", "b", "ids_a", "ids_b", "data_a", "data_b")
             .mapInPandas(count, "a long, n long, b long"))
    found = materialize(found)
    sums = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    return (vectors.select(F.col(id_col).cast("long").alias("id")).distinct()
            .join(sums, "id", "left").join(components(found.select("a", "b")), "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.col("id") == F.col("component")))

