"""Published team statistics, profiles and ratings against plain calculations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from gridform.operators import plays as PL
from gridform.operators import priors as PR
from gridform.operators import ratings as RT
from gridform.plans import ratings, season
from tests import play_model as M
from tests.test_ratings import dense_solve

FOLDERS = ["sf001", "odd"]


def feed(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def same(got, want) -> bool:
    return (got is None and want is None) or (
        None not in (got, want) and float(got) == pytest.approx(float(want), rel=1e-7, abs=1e-9))


@pytest.mark.parametrize("which", FOLDERS)
def test_game_statistics_and_their_priors(spark, request, which):
    folder = request.getfixturevalue(which)
    sides = M.rolled_up(feed(folder, "plays"), "game_id", "offense_play", "defense_play")
    rows = season.game_stats(spark, folder).collect()
    fbs = set(feed(folder, "teams").query("division == 'FBS'").school)
    want = {(g.game_id, t) for g in feed(folder, "games").itertuples() for t in (g.home_team, g.away_team)
            if {g.home_team, g.away_team} & fbs and g.home_team != g.away_team}
    assert {(r.game_id, r.team) for r in rows if r.game_id is not None} == want
    sums, games = defaultdict(lambda: defaultdict(float)), defaultdict(int)
    names = [f"{m}_{side}" for m in PL.METRICS for side in ("off", "def")]
    for r in rows:
        if r.game_id is None:
            continue
        own, other = (sides.get(k, {}) for k in ((r.game_id, r.team, r.opponent), (r.game_id, r.opponent, r.team)))
        for m in PL.METRICS:
            assert same(r[f"{m}_off"], own.get(m)) and same(r[f"{m}_def"], other.get(m)), (r.game_id, r.team, m)
        games[r.season, r.team] += 1
        for c in names:
            sums[r.season, r.team][c] += r[c] or 0
    priors = {(r.season - 1, r.team): r for r in rows if r.game_id is None}
    assert set(priors) == set(games)
    for key, r in priors.items():
        assert r.week == 0 and all(same(r[c], sums[key][c] / games[key]) for c in names)


@pytest.mark.parametrize("which", FOLDERS)
def test_profiles_of_the_season_before(spark, request, which):
    folder = request.getfixturevalue(which)
    plays = feed(folder, "plays")
    units = {unit: M.rolled_up(plays, "year", f"{unit}_play") for unit in ("offense", "defense")}
    rows = {(r.season, r.team): r for r in season.prior_season_profile(spark, folder).collect()}
    assert set(rows) == {(y + 1, t) for found in units.values() for y, t in found}
    published = {(r.season, r.team): r for r in season.preseason_stats(spark, folder).collect()}
    for key, r in rows.items():
        for unit, found in units.items():
            metrics = found.get((key[0] - 1, key[1]), {})
            for m in PR.PROFILE_METRICS:
                name = f"last_season_{m}_{unit}"
                assert same(r[name], metrics.get(m)), (key, name)
                assert key not in published or same(published[key][name], metrics.get(m))
    usage = feed(folder, "returning_usage").drop_duplicates(["season", "team"]).set_index(["season", "team"]).usage.to_dict()
    talent = feed(folder, "team_talent").drop_duplicates(["year", "school"]).set_index(["year", "school"]).talent.to_dict()
    none = lambda v: None if v is None or v != v else v
    for key, r in published.items():
        assert same(r.usage, none(usage.get(key))) and same(r.talent, none(talent.get(key)))


def model_rates(folder: str) -> pd.DataFrame:
    """The ten rates of games between FBS teams, in long form."""
    fbs = set(feed(folder, "teams").query("division == 'FBS'").school)
    games = feed(folder, "games").set_index("game_id")
    plays = feed(folder, "plays")
    punts = plays[plays.punt == 1].groupby(["game_id", "offense_play", "defense_play"]).EPA.agg(["size", "sum"])
    out = []
    for (game, off, dfn), m in M.rolled_up(plays, "game_id", "offense_play", "defense_play").items():
        if game not in games.index or not {off, dfn} <= fbs:
            continue
        g, rate = games.loc[game], M.ratio(m["success"], m["n"])
        n_punts, epa_punts = punts.loc[(game, off, dfn)] if (game, off, dfn) in punts.index else (None, None)
        values = {
            "tds_off": m["td_rate"], "first_downs_off": M.ratio(m["first_downs"], m["n_drive"]), "EPA_tot_off": m["EPApp"],
            "yards_off": m["ypp"], "exp_EPA_tot_off": M.ratio(m["exp_EPA_tot"], rate),
            "EPA_rush_tot_off": M.ratio(m["EPA_rush_tot"], m["n_rush"]), "success_rush_off": m["sr_rush"],
            "EPA_pass_tot_off": M.ratio(m["EPA_pass_tot"], m["n_pass"]), "success_pass_off": m["sr_pass"],
            "epa_punts_off": M.ratio(epa_punts, n_punts)}
        out += [(g.season, g.week, g.season_type, game, off, dfn, "home" if off == g.home_team else "away", k, v or 0.0)
                for k, v in values.items()]
    rows = pd.DataFrame(out, columns=["season", "week", "season_type", "game_id", "offense", "defense",
                                      "location", "name", "value"])
    rows["week"] = rows.week.where(rows.season_type == "regular", rows.week.max() + 1)
    return rows


@pytest.mark.parametrize("which", FOLDERS)
def test_rates_and_ratings_of_all_ten_metrics(spark, request, which):
    folder = request.getfixturevalue(which)
    want = model_rates(folder)
    got = {(r.game_id, r.offense, r.name): (r.week, r.location, r.value) for r in ratings.normalize_rates(spark, folder).collect()}
    assert len(got) == len(want)
    for r in want.itertuples():
        week, location, value = got[r.game_id, r.offense, r.name]
        assert (week, location) == (r.week, r.location) and same(value, r.value), (r.game_id, r.name)
    published = {(r.season, r.week, r.team): r for r in ratings.opponent_adjusted_ratings(spark, folder).collect()}
    for year in (want.season.min(), want.season.max()):
        rows = want[want.season == year]
        last = rows.week.max()
        for week in (int(rows.week.median()), last):
            for name in RT.MODEL_METRICS:
                sub = rows[(rows.week <= week) & (rows.name == name)]
                if not len(sub) or np.ptp(sub.value) == 0:
                    continue
                for (side, team), rating in dense_solve(sub, .153).items():
                    if side != "location":
                        column = f"{side}_{RT.metric_label(name)}"
                        assert same(published[year, week, team][column], rating)
                        if week == last:
                            assert same(published[year + 1, 0, team][column], rating)
