"""Published datasets: chosen seasons, and runs that stop half-way."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from gridform.plans import pipeline
from gridform.session import output_path
from gridform.sources import sinks

DATASETS = ("game_info", "game_stats", "preseason_stats", "opp_adj")
CHOSEN = [2016, 2021]


@pytest.fixture(scope="module")
def feeds(tmp_path_factory, sf001):
    """Folders of the same feeds, so that each has published datasets of its own."""
    def own(name: str) -> str:
        folder = tmp_path_factory.mktemp(name)
        for file in os.listdir(sf001):
            os.symlink(f"{sf001}/{file}", folder / file)
        return str(folder)
    return own


def rows(published, name: str) -> pd.DataFrame:
    df = published[name].toPandas()
    keys = [c for c in ("season", "week", "team", "game_id") if c in df]
    return df.sort_values(keys, ignore_index=True)[sorted(df.columns)]


@pytest.fixture(scope="module")
def whole(spark, feeds):
    folder = feeds("whole")
    out = pipeline.publish_team_datasets(spark, folder)
    return folder, {name: rows(out, name) for name in DATASETS}


def test_chosen_seasons_equal_those_of_a_full_run(spark, feeds, whole):
    out = pipeline.publish_team_datasets(spark, feeds("chosen"), CHOSEN)
    for name in DATASETS:
        want = whole[1][name]
        want = want[want.season.isin(CHOSEN)].reset_index(drop=True)
        pd.testing.assert_frame_equal(rows(out, name), want, check_dtype=False, rtol=1e-9)


def test_other_seasons_keep_their_files(spark, whole):
    folder, before = whole
    held = {name: sinks._current(spark, output_path(spark, name, folder))[1] for name in DATASETS}
    out = pipeline.publish_team_datasets(spark, folder, [2018])
    for name in DATASETS:
        now = sinks._current(spark, output_path(spark, name, folder))[1]
        assert {s for s in now if now[s] != held[name].get(s)} == {"season=2018"}
        pd.testing.assert_frame_equal(rows(out, name), before[name], check_dtype=False, rtol=1e-9)


@pytest.mark.parametrize("at", range(4))
def test_a_stop_before_any_switch_leaves_complete_data(spark, whole, monkeypatch, at):
    folder, before = whole
    switch, done = sinks._switch, []

    def stop(*args):
        if len(done) == at:
            raise KeyboardInterrupt
        done.append(switch(*args))

    monkeypatch.setattr(sinks, "_switch", stop)
    with pytest.raises(KeyboardInterrupt):
        pipeline.publish_team_datasets(spark, folder, [2019])
    for name in DATASETS:
        path = output_path(spark, name, folder)
        found = spark.read.option("basePath", f"{path}/data").parquet(
            *[f"{path}/data/{v}/{s}" for s, v in sinks._current(spark, path)[1].items()])
        assert found.groupBy("season").count().toPandas().set_index("season")["count"].to_dict() \
            == before[name].groupby("season").size().to_dict()


def test_counts_follow_from_the_datasets(spark, whole):
    folder, all_rows = whole
    got = {r.season: r for r in pipeline.publish_seasons(spark, folder, [2014, 2020, 2022, 2023, 2050]).collect()}
    info, stats, pre, opp = (all_rows[n] for n in DATASETS)
    for season, r in got.items():
        of = lambda df: df[df.season == season]
        team_games = of(stats)[of(stats).game_id.notna()]
        assert (r.n_games, r.n_team_games, r.n_priors, r.n_preseason_teams, r.n_rated_teams) == (
            len(of(info)), len(team_games), len(of(stats)) - len(team_games), len(of(pre)),
            of(opp)[of(opp).week != 0].team.nunique())
    assert got[2014].n_priors == 0 < got[2023].n_priors and got[2050].n_priors == 0
    assert got[2020].n_team_games == 2 * got[2020].n_games
