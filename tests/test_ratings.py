"""Ridge ratings: worked example, MLlib, and a dense brute-force solve."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridform.operators import ratings as RT
from gridform.operators import ridge as RG
from gridform.plans import ratings as Q
from gridform.plans.common import reference_sql
from gridform.sources.tables import read_games, read_plays
from tests.compare import check_query

EXAMPLE = [("A", "B", "home", 7.0), ("B", "A", "away", 4.0),
           ("B", "C", "home", 5.0), ("C", "B", "away", 3.0),
           ("C", "A", "home", 2.0), ("A", "C", "away", 6.0)]


def example_frame(spark):
    return spark.createDataFrame(
        [(2022, 1, "m", *r) for r in EXAMPLE],
        "season int, week int, name string, offense string, defense string, "
        "location string, value double")


def test_worked_example(spark):
    rows = example_frame(spark)
    fits = RT.fit_long_table(rows).toPandas()
    got = {(r.side, r.team): r.rating for r in fits.itertuples()}
    assert got[("offense", "A")] == pytest.approx(6.068640, abs=1e-6)
    assert got[("defense", "A")] == pytest.approx(3.824655, abs=1e-6)
    assert got[("offense", "B")] == pytest.approx(4.786363, abs=1e-6)
    assert got[("defense", "B")] == pytest.approx(5.106932, abs=1e-6)
    assert got[("offense", "C")] == pytest.approx(2.644996, abs=1e-6)
    assert got[("defense", "C")] == pytest.approx(4.568412, abs=1e-6)
    assert fits["intercept"].iloc[0] == pytest.approx(4.5, abs=1e-9)
    home = fits[(fits.side == "location") & (fits.team == "home")].coef.iloc[0]
    away = fits[(fits.side == "location") & (fits.team == "away")].coef.iloc[0]
    assert home - away == pytest.approx(2 * 0.159521, abs=1e-5)


def test_matches_mllib_on_example(spark):
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression
    rows = example_frame(spark)
    idx = StringIndexer(inputCols=["offense", "defense", "location"],
                        outputCols=["oi", "di", "li"]).fit(rows).transform(rows)
    enc = OneHotEncoder(inputCols=["oi", "di", "li"], outputCols=["ov", "dv", "lv"],
                        dropLast=False).fit(idx).transform(idx)
    x = VectorAssembler(inputCols=["ov", "dv", "lv"], outputCol="x").transform(enc)
    model = LinearRegression(featuresCol="x", labelCol="value", regParam=0.153,
                             elasticNetParam=0.0, solver="normal").fit(x)
    pred = {r.offense + r.defense: r.prediction
            for r in model.transform(x).collect()}
    fits = RT.fit_long_table(rows).toPandas()
    coef = {(r.side, r.team): r.coef for r in fits.itertuples()}
    icpt = fits["intercept"].iloc[0]
    for off, dfn, loc, _ in EXAMPLE:
        ours = icpt + coef[("offense", off)] + coef[("defense", dfn)] + coef[("location", loc)]
        assert ours == pytest.approx(pred[off + dfn], abs=1e-8)


def dense_solve(df: pd.DataFrame, penalty: float) -> dict:
    """Brute force: explicit one-hot design, centred, stated equations."""
    blocks, names = [], []
    for f in ("offense", "defense", "location"):
        d = pd.get_dummies(df[f], dtype=float)
        blocks.append(d.to_numpy())
        names += [(f, c) for c in d.columns]
    x = np.hstack(blocks)
    y = df["value"].to_numpy(dtype=float)
    n = len(y)
    p = x.mean(axis=0)
    xc = x - p
    sd = y.std()
    spread = p * (1 - p)
    a = xc.T @ xc / n + (penalty / sd) * np.diag(spread)
    b = xc.T @ (y - y.mean()) / n
    act = spread > 1e-12
    beta = np.zeros(len(p))
    beta[act] = np.linalg.solve(a[np.ix_(act, act)], b[act])
    icpt = y.mean() - p @ beta
    return {k: icpt + v for k, v in zip(names, beta)}


def raw_rating_rows(data_dir: str) -> pd.DataFrame:
    """EPA per competitive play of every game side, straight from the feeds."""
    plays = pd.read_parquet(f"{data_dir}/plays.parquet")
    games = pd.read_parquet(f"{data_dir}/games.parquet")
    lead = plays.period.map({1: 43, 2: 37, 3: 27, 4: 22}).fillna(np.inf)
    kept = plays[(plays.kickoff_play == 0) & (plays["rush"] + plays["pass"] == 1)
                 & ~(plays.score_diff.abs() > lead)]
    sides = kept.groupby(["game_id", "offense_play", "defense_play"]).EPA.agg(["sum", "size"]).reset_index()
    rows = sides.merge(games[["game_id", "season", "week", "season_type", "home_team"]], on="game_id")
    return pd.DataFrame({
        "season": rows.season, "offense": rows.offense_play, "defense": rows.defense_play,
        "week": rows.week.where(rows.season_type == "regular", games.week.max() + 1),
        "location": np.where(rows.offense_play == rows.home_team, "home", "away"),
        "value": rows["sum"] / rows["size"]})


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshots_match_dense_solve(spark, request, which):
    data_dir = request.getfixturevalue(which)
    games, plays = read_games(spark, data_dir), read_plays(spark, data_dir)
    rows = raw_rating_rows(data_dir)
    got = Q.opponent_adjust_from(games, plays).toPandas()
    season = int(rows.season.min())
    weeks = sorted(rows[rows.season == season].week.unique())
    for snap in (weeks[0], weeks[len(weeks) // 2], weeks[-1]):
        sub = rows[(rows.season == season) & (rows.week <= snap)]
        want = dense_solve(sub, RG.DEFAULT_PENALTY)
        have = got[(got.season == season) & (got.week == snap)]
        assert len(have) == sum(1 for k in want if k[0] != "location")
        for r in have.itertuples():
            assert r.rating == pytest.approx(want[(r.side, r.team)], abs=1e-8)


def test_constant_value_gives_mean(spark):
    rows = spark.createDataFrame(
        [(2022, 1, "m", "A", "B", "home", 3.0), (2022, 1, "m", "B", "A", "away", 3.0)],
        "season int, week int, name string, offense string, defense string, "
        "location string, value double")
    fits = RT.fit_long_table(rows).toPandas()
    assert np.allclose(fits.rating, 3.0)


def test_expanding_snapshots_reference(spark, sf001):
    check_query(spark, Q.expanding_snapshots, reference_sql("expanding_snapshots"), sf001)


def test_snapshot_ignores_later_weeks(spark, sf001):
    games, plays = read_games(spark, sf001), read_plays(spark, sf001)
    full = Q.opponent_adjust_from(games, plays)
    season = full.agg(F.min("season")).first()[0]
    cut = 3
    early = Q.opponent_adjust_from(games.where(F.col("week") <= cut)
                                   .where(F.col("season_type") == "regular"),
                                   plays)
    a = {(r.team, r.side): r.rating for r in
         full.where((F.col("season") == season) & (F.col("week") == cut)).collect()}
    b = {(r.team, r.side): r.rating for r in
         early.where((F.col("season") == season) & (F.col("week") == cut)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-9)


def test_reshaping(spark, sf001):
    wide = Q.ratings_wide(spark, sf001).toPandas()
    carried = Q.carry_forward(spark, sf001).toPandas()
    assert len(carried) == len(wide) + wide.groupby(["season", "team"]).ngroups
    zero = carried[carried.week == 0]
    last = wide.loc[wide.groupby(["season", "team"]).week.idxmax()]
    merged = zero.merge(last.assign(season=last.season + 1), on=["season", "team"])
    assert np.allclose(merged.offense_rating_x.fillna(-99), merged.offense_rating_y.fillna(-99))
    traj = Q.rating_trajectory(spark, sf001).toPandas()
    assert len(traj) == len(wide)


def test_published_ratings_columns(spark, sf001):
    df = Q.opponent_adjusted_ratings(spark, sf001)
    assert len(df.columns) == 23
    assert df.where("week = 0").count() > 0
    assert "offense_EPA" in df.columns and "defense_epa_punts" in df.columns


def test_penalty_tuning_scores_every_penalty(spark, sf001):
    games, plays = read_games(spark, sf001), read_plays(spark, sf001)
    out = Q.penalty_validation(games, plays, grid=(0.05, 0.153, 1.0)).toPandas()
    assert sorted(out.penalty) == [0.05, 0.153, 1.0]
    assert out.chosen.sum() == 1
    assert out.loc[out.chosen, "rmse"].iloc[0] == out.rmse.min()
    rows = Q.epa_stand_in_rows(games, plays).toPandas()
    season = rows.season.max()
    rows = rows[rows.season == season]
    first = rows.week.min()
    # Every game side after the season's first week is predicted once.
    assert set(out.n_predictions) == {int((rows.week > first).sum())}
    # Brute force for penalty 0.153: dense solve per snapshot, then predict.
    errs = []
    for w in range(int(first), int(rows.week.max())):
        nxt = rows[rows.week == w + 1]
        if nxt.empty:
            continue
        icpt, coef = dense_fit(rows[rows.week <= w], 0.153)
        for r in nxt.itertuples():
            pred = icpt + sum(coef.get((f, getattr(r, f)), 0.0)
                              for f in ("offense", "defense", "location"))
            errs.append(r.value - pred)
    rmse = float(np.sqrt(np.mean(np.square(errs))))
    assert out.loc[out.penalty == 0.153, "rmse"].iloc[0] == pytest.approx(rmse, abs=1e-9)


def dense_fit(df: pd.DataFrame, penalty: float):
    """Intercept and coefficients from the explicit dense design."""
    blocks, names = [], []
    for f in ("offense", "defense", "location"):
        d = pd.get_dummies(df[f], dtype=float)
        blocks.append(d.to_numpy())
        names += [(f, c) for c in d.columns]
    x = np.hstack(blocks)
    y = df["value"].to_numpy(dtype=float)
    p = x.mean(axis=0)
    xc = x - p
    spread = p * (1 - p)
    a = xc.T @ xc / len(y) + (penalty / y.std()) * np.diag(spread)
    b = xc.T @ (y - y.mean()) / len(y)
    act = spread > 1e-12
    beta = np.zeros(len(p))
    beta[act] = np.linalg.solve(a[np.ix_(act, act)], b[act])
    return y.mean() - p @ beta, dict(zip(names, beta))
