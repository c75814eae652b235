"""Worked examples on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridform.operators import plays as PL
from gridform.operators import priors as PR
from gridform.operators import ratings as RT
from gridform.operators import schedule as SCH
from gridform.operators import pages as PG
from gridform.sources import schemas as S


def frame(spark, schema, rows):
    """Rows as dicts; columns a row leaves out are NULL."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def game(**kw):
    base = dict(game_id=1, season=2022, week=1, season_type="regular",
                start_date="2022-09-04T02:30:00.000Z", neutral_site=False,
                home_team="A", away_team="B", home_id=1, away_id=2,
                home_points=24, away_points=21)
    base.update(kw)
    return base


def play(**kw):
    base = dict(play_id=1, game_id=1, drive_id=10, drive_number=1, play_number=1,
                year=2022, week=1, season_type="regular", period=1,
                offense_play="A", defense_play="B", home="A", away="B",
                score_diff=0, down=1, distance=10, yards_gained=5,
                play_type="Rush", play_text="run", EPA=0.0, kickoff_play=0,
                punt=0, rush=1, **{"pass": 0}, fumble_vec=0, firstD_by_yards=0,
                td_play=0, turnover=0, penalty_flag=0, drive_result="PUNT",
                drive_start_yards_to_goal=75, drive_end_yards_to_goal=15)
    base.update(kw)
    return base


def test_double_games(spark):
    g = frame(spark, S.GAMES, [game(home_points=10, away_points=3),
                               game(game_id=2, home_points=None)])
    rows = {(r.game_id, r.team): (r.result, r.outcome)
            for r in SCH.double_games(g).collect()}
    assert rows[(1, "A")] == (7, 1.0) and rows[(1, "B")] == (-7, 0.0)
    assert rows[(2, "A")] == (None, None)


def test_preferred_line_examples(spark):
    lines = frame(spark, S.BETTING_LINES, [
        dict(game_id=1, line_seq=1, provider="Bovada", spread="-3", over_under="55.5"),
        dict(game_id=1, line_seq=2, provider="consensus", spread=" -3.5 ", over_under="52"),
        dict(game_id=2, line_seq=1, provider="Unlisted Book", spread="-1", over_under=None),
        dict(game_id=3, line_seq=2, provider="consensus", spread="N/A", over_under=""),
        dict(game_id=3, line_seq=1, provider="consensus", spread="", over_under="N/A"),
    ])
    got = {r.game_id: (r.provider, r.spread, r.over_under)
           for r in SCH.preferred_line(lines).collect()}
    assert got[1] == ("consensus", -3.5, 55.5)
    assert got[2] == (None, -1.0, None)
    assert got[3] == ("consensus", None, None)


def test_kickoff_parts_do_not_depend_on_session_zone(spark):
    g = frame(spark, S.GAMES, [game(), game(game_id=2, start_date="not a date")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = {r.game_id: (r.date, r.day, r.time)
                for r in SCH.enrich_schedule(g).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[1] == (dt.date(2022, 9, 3), "Sat", "19:30:00")
    assert rows[2] == (None, None, None)


def test_rest_days(spark):
    g = frame(spark, S.GAMES, [
        game(game_id=1, start_date="2022-09-03T20:00:00.000Z"),
        game(game_id=2, start_date="2022-09-10T20:00:00.000Z", home_team="C"),
        game(game_id=3, start_date="2022-09-24T20:00:00.000Z", away_team="C"),
        game(game_id=4, start_date="2022-09-24T23:00:00.000Z", away_team="D"),
        game(game_id=5, start_date=None, home_team="E", away_team="F"),
    ])
    rest = {r.game_id: (r.home_rest, r.away_rest) for r in SCH.rest_days(g).collect()}
    # A: Sep 3, Sep 24 twice; B: Sep 3, Sep 10; C: Sep 10, Sep 24.
    assert rest[1] == (7, 7)
    assert rest[2] == (7, 7)
    assert rest[3] == (21, 14)
    assert rest[4] == (0, 7)
    assert rest[5] == (7, 7)


def test_settle_spread(spark):
    g = frame(spark, S.GAMES, [game(game_id=i) for i in (1, 2, 3, 4, 5)])
    lines = frame(spark, S.BETTING_LINES, [
        dict(game_id=i, line_seq=1, provider="consensus", spread=s,
             home_score=24, away_score=21)
        for i, s in ((1, "-2.5"), (2, "-3"), (3, "-3.5"), (4, None))])
    got = {r.game_id: r.home_bet
           for r in SCH.settle_spread(g, SCH.preferred_line(lines)).collect()}
    assert got == {1: "Win", 2: "Push", 3: "Lose", 4: "Push", 5: "Push"}
    strict = {r.game_id: r.home_bet for r in SCH.settle_spread(
        g, SCH.preferred_line(lines), null_when_unsettled=True).collect()}
    assert strict == {1: "Win", 2: "Push", 3: "Lose", 4: None, 5: None}


def test_garbage_and_success_flags(spark):
    p = frame(spark, S.PLAYS, [
        play(play_id=1, period=1, score_diff=43), play(play_id=2, period=1, score_diff=44),
        play(play_id=3, period=4, score_diff=-23), play(play_id=4, period=5, score_diff=50),
        play(play_id=5, score_diff=None),
        play(play_id=6, down=1, distance=10, yards_gained=6),
        play(play_id=7, down=2, distance=10, yards_gained=7),
        play(play_id=8, down=3, distance=4, yards_gained=4),
        play(play_id=9, down=2, distance=90, yards_gained=63),
        play(play_id=10, down=None),
    ])
    f = {r.play_id: (r.garbage, r.success) for r in PL.play_flags(p).collect()}
    assert [f[i][0] for i in (1, 2, 3, 4, 5)] == [0, 1, 1, 0, 0]
    assert [f[i][1] for i in (1, 6, 7, 8, 10)] == [0, 1, 0, 1, 0]
    # 0.7 * 90 is just below 63 in binary floating point.
    assert f[9][1] == 1


def test_rollup_examples(spark):
    p = frame(spark, S.PLAYS, [
        play(play_id=1, EPA=1.0, score_diff=50, period=1),
        play(play_id=2, play_number=2, EPA=1.0),
        play(play_id=3, play_number=3, EPA=None),
        play(play_id=4, play_number=4, EPA=-0.25, play_text=None),
        play(play_id=5, play_number=5, EPA=float("nan"), kickoff_play=1),
    ])
    r = PL.game_efficiency(p).collect()[0]
    assert r.n == 3 and r.garbage_rate == 0.25 and r.n_garbage == 1
    assert r.EPApp == pytest.approx(0.25) and r.EPApp_rush == pytest.approx(0.375)
    assert r.EPA_pass_tot == 0 and r.sr_pass is None
    assert r.drive_yards == 60 and r.available_yard_perc == pytest.approx(0.8)
    assert r.db_havoc is None and r.havoc is None and r.havoc_tot is None
    assert r.f7_havoc == 0.0 and r.n_drive == 1


def test_special_teams_example(spark):
    p = frame(spark, S.PLAYS, [
        play(play_id=1, play_type="Field Goal Good", fg_make_prob=0.75, rush=0),
        play(play_id=2, play_type="Field Goal Missed", fg_make_prob=None, rush=0),
    ])
    r = PL.special_teams(p).collect()[0]
    assert (r.n_punts, r.n_fg_att, r.n_fg_make, r.exp_fg_make) == (0, 2, 1, 0.0)
    assert PL.field_goal_summary(p).collect()[0].exp_fg_make is None


def test_week_zero_prior_example(spark):
    df = spark.createDataFrame([(2021, 1, "A", 10.0), (2021, 2, "A", None), (2021, 3, "A", 20.0)],
                               "season int, week int, team string, x double")
    r = PR.zero_filled_prior(df).collect()[0]
    assert (r.season, r.week, r.x) == (2022, 0, 10.0)


def test_explosiveness_divides_by_success_rate(spark):
    df = spark.createDataFrame(
        [(1.5, 30, 60, 1, 1, 1, 1.0, 1, 1.0, 1, 1, 1.0, 1, 1)],
        "exp_EPA_tot_off double, success_off bigint, n_off bigint, tds_off bigint, "
        "n_drive_off bigint, first_downs_off bigint, EPA_tot_off double, yards_off bigint, "
        "EPA_rush_tot_off double, success_rush_off bigint, n_rush_off bigint, "
        "EPA_pass_tot_off double, success_pass_off bigint, n_pass_off bigint")
    df = df.withColumns({"epa_punts_off": F.lit(1.0), "n_punts_off": F.lit(0)})
    r = RT.per_play_rates(df).collect()[0]
    assert r.exp_EPA_tot_off == pytest.approx(3.0)
    assert r.epa_punts_off is None
    r2 = RT.per_play_rates(df, per_success_count=True).collect()[0]
    assert r2.exp_EPA_tot_off == pytest.approx(0.05)


def test_section_title_and_week_codes(spark):
    def cells(*c):
        return list(c) + [None] * (21 - len(c))

    rows = spark.createDataFrame([
        (1, 2022, "gr", 1, cells(*["Ohio State 2022 Game Ratings"] * 3)),
        (1, 2022, "gr", 2, cells("Wk", "Opponent", "R")),
        (1, 2022, "gr", 3, cells("C", "Team X", "W", "35-7")),
        (1, 2022, "gr", 4, cells("P", "Team Y", "L")),
        (1, 2022, "gr", 5, cells("0", "Team Z", "W")),
        (1, 2022, "gr", 6, cells("3", "Team Q", None)),
        (2, 2020, "gr", 1, cells(*["UCLA 2020 Game Ratings"] * 3)),
        (2, 2020, "gr", 2, cells("11", "Team X", "W")),
        (3, 2021, "gr", 1, cells("1", "Team Q", "W")),
    ], "page_id bigint, season int, kind string, row_idx int, cells array<string>")
    sec = PG.section_rows(rows)
    games = spark.createDataFrame([(2022, 12), (2020, 11)], "season int, week int")
    got = {(r.page_id, r.row_idx): (r.team, r.week_label)
           for r in PG.recode_week(sec, games).collect()}
    assert got == {(1, 3): ("Ohio State", "14"), (1, 4): ("Ohio State", "B"),
                   (1, 5): ("Ohio State", "1"), (2, 2): ("UCLA", "12"),
                   (3, 1): (None, "1")}


def test_feed_with_wrong_schema_is_rejected(spark, tmp_path):
    from gridform.sources.tables import SchemaMismatch, read_feed
    bad = spark.createDataFrame([(1, "x")], "variant long, school string")
    bad.write.parquet(str(tmp_path / "team_aliases.parquet"))
    with pytest.raises(SchemaMismatch, match="variant"):
        read_feed(spark, str(tmp_path), "team_aliases")
    short = spark.createDataFrame([("x",)], "variant string")
    short.write.parquet(str(tmp_path / "teams.parquet"))
    with pytest.raises(SchemaMismatch, match="missing"):
        read_feed(spark, str(tmp_path), "teams")


def test_publish_all_matches_separate_queries(spark, sf001):
    from gridform.plans import pipeline, ratings, season
    out = pipeline.publish_all(spark, sf001)
    assert set(out) == {"game_info", "game_stats", "preseason_stats", "opp_adj", "fei_data"}
    assert len(out["game_stats"].columns) == 93 and len(out["opp_adj"].columns) == 23
    n_pre = out["preseason_stats"].count()
    a = {(r.season, r.week, r.team): r.offense_EPA for r in out["opp_adj"].collect()}
    assert season.preseason_stats(spark, sf001).count() == n_pre
    b = {(r.season, r.week, r.team): r.offense_EPA
         for r in ratings.opponent_adjusted_ratings(spark, sf001).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], abs=1e-9)


def test_staged_block_removes_its_stage_tables(spark):
    import os

    from gridform.session import materialize, staged, work_dir
    stage = os.path.join(work_dir(spark).replace("file:", ""), "stage")
    before = set(os.listdir(stage)) if os.path.isdir(stage) else set()
    with staged(spark):
        kept = materialize(spark.range(5))
        assert kept.count() == 5
        inside = set(os.listdir(stage)) - before
        assert len(inside) == 1
    after = set(os.listdir(stage)) - before
    assert after == set()
