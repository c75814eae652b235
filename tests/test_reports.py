"""Queries without reference SQL, checked against pandas recomputations
from the raw tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from gridform.plans import plays as P
from gridform.plans import ratings as R


def raw_plays(data_dir):
    import pyarrow.parquet as pq
    return pq.read_table(f"{data_dir}/plays.parquet").to_pandas()


def competitive(df):
    df = df[(df.kickoff_play == 0) & (df.rush + df["pass"] == 1)].copy()
    lead = df.score_diff.abs()
    df["garbage"] = (((df.period == 1) & (lead > 43)) | ((df.period == 2) & (lead > 37))
                     | ((df.period == 3) & (lead > 27)) | ((df.period == 4) & (lead > 22))
                     ).astype(int)
    df["EPA"] = df.EPA.where(~df.EPA.isna())
    return df


def test_epa_quantiles_within_rank_tolerance(spark, sf001):
    kept = competitive(raw_plays(sf001))
    kept = kept[(kept.garbage == 0) & kept.EPA.notna()]
    got = P.epa_quantiles_by_offense(spark, sf001).toPandas()
    groups = {k: np.sort(g.EPA.to_numpy()) for k, g in kept.groupby(["year", "offense_play"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.season, r.offense_play)]
        n = len(vals)
        assert r.n_epa == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            exact = math.ceil(q * n)
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - exact)) <= tol


def test_season_rollup_against_pandas(spark, sf001):
    df = competitive(raw_plays(sf001))
    got = P.season_efficiency_rollup(spark, sf001).toPandas()
    for unit, side in (("offense", "offense_play"), ("defense", "defense_play")):
        g = got[got.unit == unit].set_index(["season", "team"])
        for (season, team), grp in df.groupby(["year", side]):
            kept = grp[grp.garbage == 0]
            if kept.empty:
                assert (season, team) not in g.index
                continue
            row = g.loc[(season, team)]
            assert row.n == len(kept)
            assert row.garbage_rate == pytest.approx(grp.garbage.mean())
            assert row.EPA_tot == pytest.approx(kept.EPA.sum(skipna=True))
            assert row.n_drive == kept.drive_id.nunique()
            firsts = kept.sort_values(["drive_number", "play_number", "play_id"]) \
                .groupby("drive_id").head(1)
            assert row.available_yards == firsts.drive_start_yards_to_goal.sum()
            assert row.tds == kept.td_play.sum()


def test_trajectory_and_pregame_features(spark, sf001):
    import pyarrow.parquet as pq
    wide = R.ratings_wide(spark, sf001).toPandas()
    traj = R.rating_trajectory(spark, sf001).toPandas().set_index(["season", "week", "team"])
    for (season, team), grp in wide.groupby(["season", "team"]):
        grp = grp.sort_values("week")
        prev = None
        for r in grp.itertuples():
            t = traj.loc[(season, r.week, team)]
            if prev is None:
                assert pd.isna(t.prev_week)
            else:
                assert t.prev_week == prev.week
                want = r.offense_rating - prev.offense_rating
                assert (pd.isna(t.offense_change) and pd.isna(want)) or \
                    t.offense_change == pytest.approx(want)
            prev = r
    carried = R.carry_forward(spark, sf001).toPandas().set_index(["season", "week", "team"])
    games = pq.read_table(f"{sf001}/games.parquet").to_pandas()
    games = games[games.season_type == "regular"]
    feats = R.pregame_features(spark, sf001).toPandas().set_index("game_id")
    assert len(feats) == len(games)
    for g in games.itertuples():
        f = feats.loc[g.game_id]
        key = (g.season, g.week - 1, g.home_team)
        if key in carried.index:
            assert f.home_offense_rating == pytest.approx(carried.loc[key].offense_rating)
        else:
            assert pd.isna(f.home_offense_rating)
        if pd.notna(g.home_points) and pd.notna(g.away_points):
            assert f.margin == g.home_points - g.away_points
