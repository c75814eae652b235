"""Opponent adjustment by ridge regression, one model per snapshot.

A model explains a rate ``y`` of a team-game row by indicators of the
offense, the defense and the location, fitted with an L2 penalty on
standardised predictors and an unpenalised intercept:

    (Xc'Xc/n + (lambda/sd_y) diag(p_j (1 - p_j))) beta = Xc'(y - mean y)/n
    intercept = mean y - sum_j p_j beta_j

``Xc`` is the centred design, ``p_j`` the share of rows at level ``j`` and
``sd_y`` the population standard deviation of ``y``.  A team's rating is
the intercept plus its coefficient.

Spark reduces rows to *cells* (one per offense, defense and location)
holding the count, sum and sum of squares of ``y``; those are sufficient
statistics for the normal equations.  Cells are expanded to the snapshots
they belong to and summed, so a snapshot has at most 2 T^2 cells for T
teams whatever the number of games, and each snapshot's square system of
about 2T + 2 unknowns is solved by NumPy in ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-group solver travels with the task, so Python workers need not
# import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_PENALTY = 0.153
FACTORS = ("offense", "defense", "location")


def ridge_cells(rows: DataFrame, keys, y: str = "value") -> DataFrame:
    """Sufficient statistics per model key, offense, defense and location."""
    v = F.col(y).cast("double")
    return rows.groupBy(*keys, *FACTORS).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(v).alias("sy"),
        F.sum(v * v).alias("syy"),
        F.min(v).alias("ymin"),
        F.max(v).alias("ymax"),
    )


def expand_to_snapshots(cells: DataFrame, last_week: DataFrame, keys,
                        week: str = "week", season: str = "season",
                        snapshot: str = "snapshot_week") -> DataFrame:
    """Add each week's cells to every snapshot from that week to the
    season's last week, and sum them per snapshot.

    ``last_week`` holds one row per season (``season``, ``last_week``), a
    table bounded by the number of seasons.
    """
    bounded = cells.join(F.broadcast(last_week), season, "inner").where(
        F.col(week) <= F.col("last_week"))
    expanded = bounded.withColumn(
        snapshot, F.explode(F.sequence(F.col(week), F.col("last_week"))))
    other = [k for k in keys if k != week]
    return expanded.groupBy(*other, snapshot, *FACTORS).agg(
        F.sum("cnt").alias("cnt"), F.sum("sy").alias("sy"),
        F.sum("syy").alias("syy"), F.min("ymin").alias("ymin"),
        F.max("ymax").alias("ymax"),
    )


def solve_cells(pdf: pd.DataFrame, penalty: float) -> dict:
    """Solve one model from its cells; returns levels and coefficients."""
    cnt = pdf["cnt"].to_numpy(dtype=float)
    n = cnt.sum()
    ybar = pdf["sy"].to_numpy(dtype=float).sum() / n
    var = max(pdf["syy"].to_numpy(dtype=float).sum() / n - ybar * ybar, 0.0)
    constant = (pdf["ymin"].min() == pdf["ymax"].max()) or var <= 0.0
    codes, levels, offsets = [], [], []
    start = 0
    for f in FACTORS:
        c, lv = pd.factorize(pdf[f], sort=True)
        codes.append(c + start)
        levels.append(list(lv))
        offsets.append(start)
        start += len(lv)
    m = start
    beta = np.zeros(m)
    if not constant:
        gram = np.zeros((m, m))
        rhs = np.zeros(m)
        for i, ci in enumerate(codes):
            np.add.at(rhs, ci, pdf["sy"].to_numpy(dtype=float))
            for j, cj in enumerate(codes):
                if j >= i:
                    np.add.at(gram, (ci, cj), cnt)
        gram = np.triu(gram) + np.triu(gram, 1).T
        gram /= n
        rhs /= n
        p = np.diag(gram).copy()
        spread = p * (1.0 - p)
        a = gram - np.outer(p, p) + (penalty / np.sqrt(var)) * np.diag(spread)
        b = rhs - p * ybar
        active = spread > 1e-12
        if active.any():
            sub = a[np.ix_(active, active)]
            try:
                beta[active] = np.linalg.solve(sub, b[active])
            except np.linalg.LinAlgError:
                beta[active] = np.linalg.lstsq(sub, b[active], rcond=None)[0]
        intercept = ybar - float(np.diag(gram) @ beta)
    else:
        intercept = ybar
    out = {}
    for f, lv, off in zip(FACTORS, levels, offsets):
        out[f] = [(level, float(beta[off + k])) for k, level in enumerate(lv)]
    out["intercept"] = intercept
    return out


def fit_snapshots(cells: DataFrame, model_keys, penalty: float = DEFAULT_PENALTY,
                  batch_keys=None, penalty_col: str | None = None) -> DataFrame:
    """One ridge fit per model key; one row per factor level.

    ``batch_keys`` (a prefix of the model keys, all of them by default)
    decides which models share one Python call: the metrics of one snapshot
    share their teams, so solving them together saves per-call overhead
    while a call still holds at most (metrics x 2 T^2) cells.

    Output columns: the model keys, ``side`` (offense, defense or
    location), ``team`` (the level), ``coef``, ``intercept`` and
    ``rating`` = intercept + coef.  With ``penalty_col`` each model takes
    its penalty from that column (a model key), as in penalty tuning.
    """
    keys = list(model_keys)
    batch = list(batch_keys) if batch_keys is not None else keys
    inner = [k for k in keys if k not in batch]
    key_fields = [cells.schema[k] for k in keys]
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                        for f in key_fields)
    schema = (f"{key_ddl}, side string, team string, coef double, "
              "intercept double, rating double")

    def one_model(pdf: pd.DataFrame) -> pd.DataFrame:
        pen = float(pdf[penalty_col].iloc[0]) if penalty_col else penalty
        res = solve_cells(pdf, pen)
        sides, teams, coefs = [], [], []
        for f in FACTORS:
            for level, coef in res[f]:
                sides.append(f)
                teams.append(level)
                coefs.append(coef)
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys},
                           index=range(len(sides)))
        out["side"] = sides
        out["team"] = teams
        out["coef"] = np.asarray(coefs, dtype=float)
        out["intercept"] = res["intercept"]
        out["rating"] = out["intercept"] + out["coef"]
        return out

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if not inner:
            return one_model(pdf)
        return pd.concat([one_model(g) for _, g in pdf.groupby(inner, sort=False)],
                         ignore_index=True)

    # Models are few and CPU-bound: hash-partition them explicitly so that
    # adaptive coalescing of a small shuffle cannot put every fit in one
    # Python worker.  The grouping then reuses this partitioning.
    parts = max(cells.sparkSession.sparkContext.defaultParallelism * 2, 1)
    cols = keys + ["cnt", "sy", "syy", "ymin", "ymax", *FACTORS]
    return (cells.select(*cols).repartition(parts, *batch)
            .groupBy(*batch).applyInPandas(fit, schema))
