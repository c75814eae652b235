"""Strengths, projections and the margin model against plain calculations."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridform.operators import betting as BET
from gridform.operators import strength as ST
from gridform.plans import outlook
from gridform.sources.tables import read_games

GAMES = ("season int, week int, season_type string, home_team string, away_team string, "
         "home_points long, away_points long")


def made_games(spark, rows):
    return spark.createDataFrame([(2020, w, "regular", *r) for w, *r in rows], GAMES)


def test_worked_rankings(spark):
    got = {r.team: r for r in ST.rank_seasons(made_games(spark, [
        (1, "A", "B", 10, 0), (1, "C", "B", 0, 3), (2, "D", "D", 1, 0), (2, "A", "C", None, 3)])).collect()}
    assert {t: (r.games, r.wins, r["rank"]) for t, r in got.items()} == {"A": (1, 1, 1), "B": (2, 1, 2), "C": (1, 0, 3)}
    assert [got[t].strength for t in "ABC"] == pytest.approx([2, 1, .5], rel=1e-9)
    tied = ST.rank_seasons(made_games(spark, [(1, "A", "B", 7, 7)])).collect()
    assert [(r.wins, r.strength, r["rank"]) for r in tied] == [(.5, pytest.approx(1), 1)] * 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_team_wins_as_often_as_expected(spark, request, which):
    folder = request.getfixturevalue(which)
    ranked = outlook.power_ranking(spark, folder).toPandas()
    games = pd.read_parquet(f"{folder}/games.parquet").dropna(subset=["home_points", "away_points"])
    games = games[games.home_team != games.away_team]
    s = ranked.set_index(["season", "team"]).strength
    expected, wins = {k: 2 * v / (v + 1) - 1 for k, v in s.items()}, dict.fromkeys(s.index, 0.0)
    for g in games.itertuples():
        home, away = (g.season, g.home_team), (g.season, g.away_team)
        expected[home] += s[home] / (s[home] + s[away])
        expected[away] += s[away] / (s[home] + s[away])
        won = 1.0 if g.home_points > g.away_points else 0.5 if g.home_points == g.away_points else 0.0
        wins[home] += won
        wins[away] += 1 - won
    for r in ranked.itertuples():
        assert r.wins == wins[r.season, r.team] == pytest.approx(expected[r.season, r.team], abs=1e-8)
        assert r.rank == 1 + (ranked[ranked.season == r.season].strength > 1.0001 * r.strength).sum()


def test_lopsided_schedules_still_converge():
    a, b = np.zeros(5, int), np.arange(1, 6)
    strength = ST.solve_strengths(a, b, np.full(5, 1e6), np.full(5, 1e6), 6)
    pair = strength[0] / (strength[0] + strength[1:])
    assert 5e6 + 1 == pytest.approx((1e6 * pair).sum() + 2 * strength[0] / (1 + strength[0]), rel=1e-9)


def test_worked_projection(spark):
    rows = [(1, "A", "B", 10, 0), (1, "B", "C", 3, 0), (2, "A", "C", 50, 0), (2, "A", "A", 1, 0)]
    got = {(r.week, r.team): r for r in ST.project_seasons(made_games(spark, rows)).collect()}
    assert len(got) == 6
    assert [got[2, t].expected_wins for t in "ABC"] == pytest.approx([1.8, 1, .2])
    assert [(got[1, t].wins, got[1, t].games_left, got[1, t].expected_wins) for t in "ABC"] == [(0, 2, 1)] * 3


def test_bowl_chance_is_exact():
    rng = np.random.default_rng(1)
    team = np.array([0] * 4 + [1] * 2 + [2])
    n, p = np.array([1, 2, 3, 2, 4, 5, 9.]), rng.uniform(.05, .95, 7)
    for need in (-1, 0, 1, 3, 6):
        got = ST.at_least(np.full(4, need), team, n, p)
        for t in range(3):
            each = np.repeat(p[team == t], n[team == t].astype(int))
            want = sum(np.prod(np.where(won, each, 1 - each)) for won in product([0, 1], repeat=len(each))
                       if sum(won) >= need)
            assert got[t] == pytest.approx(want, abs=1e-12)
        assert got[3] == (need <= 0)


def test_later_scores_never_change_a_projection(spark, sf001):
    games = read_games(spark, sf001).where("season_type = 'regular'")
    other = games.withColumn("home_points", F.when(F.col("week") < 7, F.col("home_points")))
    keep = lambda df: sorted(map(tuple, ST.project_seasons(df).where("week <= 7").collect()))
    assert keep(games) == keep(other)


def plain_backtest(rows: pd.DataFrame, least: int) -> dict[int, float]:
    """Mean-filled least squares on the rows of all earlier seasons."""
    out, names = {}, list(BET.PREDICTORS)
    for season, own in rows.groupby("season"):
        train = rows[rows.season < season]
        if len(train) >= least:
            means = train[names].mean().fillna(0)
            x = np.column_stack([np.ones(len(train)), train[names].fillna(means)])
            beta = np.linalg.lstsq(x, train.margin, rcond=None)[0]
            fitted = np.column_stack([np.ones(len(own)), own[names].fillna(means)]) @ beta
            out |= dict(zip(own.game_id, fitted))
    return out


def made_features(missing: bool) -> pd.DataFrame:
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 5)) * [.2, .2, .3, .3, 300] + [0, .1, .2, 0, 40]
    rows = pd.DataFrame(x, columns=BET.PREDICTORS)
    rows.insert(0, "game_id", range(400))
    rows["season"] = 2014 + rows.game_id % 6
    rows["margin"] = (x @ [20, -20, -15, 15, .03] + rng.normal(0, 9, 400)).round().astype(int)
    rows["spread"] = (-rows.margin + rng.integers(-9, 9, 400)).astype(float).mask(rows.game_id % 7 == 0)
    if missing:
        rows[list(BET.PREDICTORS)] = rows[list(BET.PREDICTORS)].mask(rng.random((400, 5)) < .2)
        rows.loc[rows.season < 2017, "away_offense_rating"] = np.nan
    return rows


def backtest(spark, rows, least=30):
    schema = ("game_id long, " + ", ".join(f"{p} double" for p in BET.PREDICTORS) + ", season int, margin long, spread double")
    plain = [tuple(None if v != v else v for v in r) for r in rows.astype(object).itertuples(index=False)]
    return BET.margin_backtest(spark.createDataFrame(plain, schema), least=least).toPandas().set_index("game_id")


@pytest.mark.parametrize("missing", [False, True])
def test_backtest_matches_a_dense_fit(spark, missing):
    rows = made_features(missing)
    got, want = backtest(spark, rows), plain_backtest(rows, 30)
    assert set(got.index) == set(want) == set(rows[rows.season > 2014].game_id)
    assert got.predicted_margin.to_dict() == pytest.approx(want, abs=1e-7)
    for r in got.itertuples():
        ahead = r.margin + r.spread
        if ahead != ahead:
            assert r.pick is None and r.bet is None
        else:
            assert r.pick == ("home" if r.predicted_margin + r.spread > 0 else "away")
            assert r.bet == ("Push" if ahead == 0 else "Win" if (ahead > 0) == (r.pick == "home") else "Lose")


def test_dependent_predictors_predict_like_any_best_fit(spark):
    rows = made_features(False)
    rows["away_offense_rating"] = rows.home_offense_rating * 2 - rows.home_defense_rating
    rows["away_defense_rating"] = 0.25
    got, want = backtest(spark, rows), plain_backtest(rows, 30)
    assert got.predicted_margin.to_dict() == pytest.approx(want, abs=1e-6)


def test_later_margins_never_change_a_prediction(spark):
    rows = made_features(True)
    changed = rows.assign(margin=rows.margin.where(rows.season < 2017, -rows.margin))
    old, new = (backtest(spark, r).query("season <= 2017").predicted_margin.to_dict() for r in (rows, changed))
    assert old == pytest.approx(new, abs=1e-12)


def test_too_few_rows_give_no_prediction(spark):
    assert backtest(spark, made_features(False).head(20)).empty
    assert BET.margin_backtest(spark.createDataFrame([], "game_id long, season int, margin long, spread double, "
                               + ", ".join(f"{p} double" for p in BET.PREDICTORS))).isEmpty()


def test_backtest_query_covers_later_seasons(spark, sf001):
    got = outlook.margin_model_backtest(spark, sf001).toPandas()
    games = pd.read_parquet(f"{sf001}/games.parquet").query("season_type == 'regular'").dropna(subset=["home_points", "away_points"])
    earlier = games.groupby("season").size().cumsum().shift(fill_value=0)
    want = {g.game_id: earlier[g.season] for g in games.itertuples() if earlier[g.season] >= 30}
    assert dict(zip(got.game_id, got.n_train)) == want
