"""Plays valued by their situation, box scores and moneylines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridform.operators import betting as BET
from gridform.operators import boxscores as BOX
from gridform.operators import situations as SIT
from gridform.plans import outlook, plays
from gridform.plans.common import reference_sql
from tests.compare import check_query

QUERIES = [plays.expected_points_table, plays.fourth_down_decisions, plays.win_probability_added,
           plays.player_box_scores, outlook.moneyline_calibration]


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, query, which):
    df = check_query(spark, query, reference_sql(query.__name__), request.getfixturevalue(which))
    assert df.count() > 0


# Plays made up for the tests: two drives of the first half, then one of the second.
PLAYS = ("play_id long, game_id long, drive_id long, drive_number int, play_number int, period int, "
         "offense_play string, drive_result string, down int, distance int, yards_to_goal int, "
         "play_type string, kickoff_play int, rush int, pass int, punt int")


def play(play_id, drive, period, offense, result, play_type="Rush", down=1, rush=1):
    return (play_id, 1, drive, drive, play_id, period, offense, result, down, 10, 75, play_type, 0, rush, 0, 0)


def points(spark, rows):
    return {r.down: (r.n, r.expected_points) for r in SIT.expected_points(spark.createDataFrame(rows, PLAYS)).collect()}


def test_next_score_counts_for_the_team_that_makes_it(spark):
    rows = [play(1, 1, 1, "A", "PUNT"), play(2, 2, 2, "B", "TD", down=2), play(3, 3, 3, "A", None, down=3),
            play(4, 4, 4, "B", "SAFETY", down=4), play(5, 5, 5, "A", "FG")]
    assert points(spark, rows + rows[:2]) == {1: (1, -7.0), 2: (1, 7.0), 3: (1, 2.0), 4: (1, -2.0)}
    # A drive belongs to the half of its last play; one after the half adds nothing.
    assert points(spark, [play(1, 1, 2, "A", "TD"), play(2, 1, 3, "A", "TD", down=2)]) == {1: (1, 0.0), 2: (1, 7.0)}
    assert points(spark, [play(1, 1, 1, "A", "TD", "Timeout", rush=0)]) == {}


def test_a_longer_feed_makes_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(SIT, "TASK_PLAYS", 100, raising=False)
    # Plays made up for the test: 500 games of 20 plays, each sent twice.
    feed = spark.range(20_000).selectExpr(
        "id % 10000 as play_id", "id % 500 as game_id", "'A' as offense_play", "'Al run for 5' as play_text",
        "5 as yards_gained", "0 as td_play")
    got = BOX.player_box_scores(feed).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.carries, r.rush_yards) for r in got} == {(20, 100)} and len(got) == 500
    assert max(Counter(r.task for r in got).values()) < 20


TEXTS = [
    ("Al Ba run for 5 yds", "run", "Al Ba", None), ("Al Ba -3 Yd Run (kick)", "run", "Al Ba", None),
    ("Al pass complete to Cy De for 5 yds for a 1ST down", "catch", "Al", "Cy De"),
    ("Cy De 39 Yd pass from Al Ba (Ed Kick)", "catch", "Al Ba", "Cy De"),
    ("Al pass incomplete to Cy", "incomplete", "Al", None), ("Al pass intercepted Cy return", "intercepted", "Al", None),
    (" O'Né Jr.  run for no gain", "run", "O'Né Jr.", None), ("Al sacked by Cy", None, None, None),
    ("al RUN FOR 5", None, None, None), ("Cy 12 Yd pass from Al", None, None, None), (None, None, None, None),
    ("x" * 50_000 + " pass complete to ", None, None, None), ("", None, None, None),
]


def test_players_are_read_from_every_form_of_text(spark):
    df = spark.createDataFrame([(k, t[0]) for k, t in enumerate(TEXTS)], "id int, text string")
    for r in df.select("id", BOX.roles(F.col("text")).alias("r")).collect():
        assert (tuple(r.r) if r.r else (None, None, None)) == TEXTS[r.id][1:]


def test_moneylines(spark):
    lines = ["-150", " +130 ", "100", "-99", "1e3", "150.0", "", None, "N/A", " -110\n"]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(lines)], "id int, m string")
    got = {lines[r.id]: r.m for r in df.select("id", BET.moneyline(F.col("m")).alias("m")).collect()}
    assert {k: v for k, v in got.items() if v is not None} == {
        "-150": -150, " +130 ": 130, "100": 100, " -110\n": -110}
    quote = spark.createDataFrame([(1, 1, "p", "-150", "130")] * 2, "game_id long, line_seq int, provider string, "
                                  "home_moneyline string, away_moneyline string")
    games = spark.createDataFrame([(1, 20, 10)], "game_id long, home_points long, away_points long")
    (r,) = BET.moneyline_calibration(quote, games).collect()
    assert (r.chance_band, r.n_quotes, r.home_win_share) == (5, 1, 1.0)
    assert r.mean_chance == pytest.approx(0.579832, abs=1e-6)


def test_gains_add_up_to_the_outcome(spark, sf001):
    rows = plays.win_probability_added(spark, sf001)
    games = spark.read.parquet(f"{sf001}/games.parquet").selectExpr("game_id", "int(home_points > away_points) as won")
    firsts = spark.read.parquet(f"{sf001}/plays.parquet").where("score_diff is not null").groupBy("game_id").agg(
        F.min_by("play_id", F.struct("drive_number", "play_number", "play_id")).alias("play_id"))
    total = rows.groupBy("game_id").agg(F.sum("home_gain").alias("gain"))
    off = (total.join(firsts, "game_id").join(rows.select("play_id", "home_win_chance"), "play_id").join(games, "game_id")
           .agg(F.max(F.abs(F.col("won") - F.col("home_win_chance") - F.col("gain")))).first()[0])
    assert off < 1e-9
