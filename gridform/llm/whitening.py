"""Whiten vectors of whole numbers along their principal components.

The scatter of the vectors is summed exactly.  Its characteristic polynomial is
found without rounding (``charpoly``), its roots are the variances along the
components, and inverse iteration on the scatter less a root gives the direction
that this difference sends to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm import charpoly
from gridform.session import materialize

COMPONENTS = 32
_PRECISION = 112         # bits below the trace to which roots are found
_STEPS = 4


@dataclass
class Whitener:
    """Exact sums of ``n`` vectors, and unit components (rows) by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    trace: float


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) of the rows whose vector is whole: neither null nor holding nulls,
    and as long as most are."""
    x = F.col(f"`{vector_col}`").cast("array<long>")
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), x.alias("x")).where(
        F.col("x").isNotNull() & ~F.exists("x", lambda v: v.isNull()))
    length = rows.agg(F.mode(F.size("x"), True)).first()[0]
    return rows.where(F.size("x") == (length or 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python numbers; rows are taken as many at a time as floats
    add up exactly."""
    total = np.zeros((x.shape[1], x.shape[1]), object)
    top = max(1, int(np.abs(x).max(initial=0)))
    rows = 2 ** 53 // top ** 2
    if not rows:
        x = x.astype(object)
        return x.T @ x
    for low in range(0, len(x), rows):
        part = x[low:low + rows].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter(rows: DataFrame) -> tuple[int, list[int], charpoly.Matrix]:
    """Number of vectors, their sums S, and the whole-number matrix of
    n * sum(x x') - S S', all exact.

    Vectors are shifted by their rounded mean first, so the products stay small.
    One row per pair of dimensions reaches the driver.
    """
    sums = (rows.select(F.posexplode("x").alias("at", "v")).groupBy("at")
            .agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n"))
            .orderBy("at").collect())
    if not sums:
        return 0, [], []
    n, total = sums[0].n, [int(r["sum"]) for r in sums]
    middle = [round(s / n) for s in total]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        own = 0
        for batch in batches:
            if batch.num_rows:
                own = own + _exact_products(_matrix(batch.column(0)) - np.array(middle))
        if not isinstance(own, int):
            i, j = np.triu_indices(len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(v) for v in own[i, j]])],
                ["i", "j", "v"])

    cells = (rows.select("x").mapInArrow(products, "i int, j int, v string")
             .groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect())
    rest = [s - n * m for s, m in zip(total, middle)]
    matrix = [[0] * len(total) for _ in total]
    for r in cells:
        matrix[r.i][r.j] = matrix[r.j][r.i] = n * int(r.v) - rest[r.i] * rest[r.j]
    return n, total, matrix


def characteristic_polynomial(spark, matrix: charpoly.Matrix) -> list[int]:
    """Exact polynomial of a matrix without negative eigenvalues; Spark spreads
    the primes over its tasks."""
    primes = charpoly.primes_below(charpoly.prime_limit(len(matrix)), charpoly.coefficient_bits(matrix))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "found": [charpoly.residues(matrix, int(p)) for p in batch["p"]]})

    rows = (spark.createDataFrame([(p,) for p in primes], "p long")
            .repartition(min(len(primes), spark.sparkContext.defaultParallelism))
            .mapInPandas(reduce, "p long, found array<long>").collect())
    return charpoly.join_residues([r.p for r in rows], [r.found for r in rows])


def direction(matrix: np.ndarray, root: float, earlier: np.ndarray, seed: int) -> np.ndarray:
    """Unit vector that ``matrix - root`` sends to nothing, at right angles to
    the earlier ones, by inverse iteration."""
    apart = matrix - root * np.eye(len(matrix))
    v = np.random.default_rng(seed).normal(size=len(matrix))
    for _ in range(_STEPS):
        try:
            v = np.linalg.solve(apart, v)
        except np.linalg.LinAlgError:                # the root is exact: move off it
            apart = apart + np.eye(len(matrix)) * np.finfo(float).eps
            v = np.linalg.solve(apart, v)
        for _ in range(2):
            v = v - earlier.T @ (earlier @ v)
            v = v / np.linalg.norm(v)
    return v * np.sign(v[np.abs(v).argmax()])


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Components of (id, x) rows, at most ``components``; None without vectors.

    Components without variance are left out: nothing can be scaled to one there.
    """
    n, sums, matrix = scatter(rows)
    if not n:
        return None
    trace = sum(matrix[k][k] for k in range(len(matrix)))
    if not trace:
        return Whitener(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    poly = characteristic_polynomial(rows.sparkSession, matrix)
    flat = next(k for k, c in enumerate(poly) if c)
    places = max(0, _PRECISION - trace.bit_length())
    roots = charpoly.largest_roots(poly, min(components, len(matrix) - flat), trace, places)
    parts = np.array([r / (trace << places) for r in roots])
    scaled = np.array([[v / trace for v in row] for row in matrix])
    found = np.zeros((0, len(matrix)))
    for k, part in enumerate(parts):
        found = np.vstack([found, direction(scaled, part, found, k)])
    variance = trace / n ** 2
    return Whitener(n, sums, found, parts * variance, variance)


def _projected(rows: DataFrame, fitted: Whitener) -> DataFrame:
    """(id, deviation, whitened): the exact sum of (n * x - S) ** 2, and the
    projections on all components over their standard deviations."""
    n, sums = fitted.n, fitted.sums
    middle = [round(s / n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, middle)]
    scale = (fitted.components / np.sqrt(fitted.variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _matrix(batch.column(1)) - np.array(middle)
            top = n * int(np.abs(apart).max(initial=0)) + max(map(abs, rest), default=0)
            kind = np.int64 if top ** 2 * max(1, len(sums)) < 2 ** 63 else object
            off = apart.astype(kind) * n - np.array(rest, kind)
            values = (apart - np.array(rest, float) / n) @ scale
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([str(v) for v in (off * off).sum(axis=1)]),
                 pa.array(list(values), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "x").mapInArrow(project, f"id {kind}, deviation string, whitened array<double>")


def _identity_error(done: DataFrame, n: int, size: int) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                w = _matrix(batch.column(0))
                total += np.vstack([w.T @ w, w.sum(axis=0)])
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())],
                                         ["i", "j", "v"])

    total = np.zeros((size + 1, size))
    for r in (done.select("whitened").mapInArrow(products, "i int, j int, v double")
              .groupBy("i", "j").agg(F.sum("v").alias("v")).collect()):
        total[r.i, r.j] = r.v / n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, id_col: str = "id", vector_col: str = "x",
           components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the principal components of all of them.

    Vectors hold whole numbers.  Those that are null, hold a null, or differ in
    length from most take no part.  One row per vector and component: ``id``,
    ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation``
    (sum over dimensions of (n * x - S) ** 2, S the sums; exact decimal),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from one and
    nothing at most).  Repeated rows count one by one.  Directions without
    variance give no component, so equal vectors, or an empty table, give no row.
    """
    rows = materialize(usable(vectors, id_col, vector_col))
    fitted = fit(rows, components)
    kind = rows.schema["id"].dataType.simpleString()
    if fitted is None or not len(fitted.components):
        return rows.sparkSession.createDataFrame(
            [], f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, "
                "explained double, identity_error double")
    done = materialize(_projected(rows, fitted))
    error = _identity_error(done, fitted.n, len(fitted.components))
    shares = F.lit((fitted.variances / fitted.trace).tolist())
    return (done.select("id", F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                        F.posexplode("whitened").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
