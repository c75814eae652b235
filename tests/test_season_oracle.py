"""Team-game, prior and preseason queries against reference SQL and
their invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridform.operators import plays as PL
from gridform.plans import season as Q

NAMES = ["team_game_efficiency", "week_zero_prior", "preseason_context",
         "returning_usage_columns"]


def test_team_game_stats_shape_and_mirror(spark, sf001):
    df = Q.team_game_stats(spark, sf001)
    assert len(df.columns) == 93
    # Two spine rows per game at most, and a side's _off is its
    # opponent's _def for every one of the 37 metrics.
    a, b = df.alias("a"), df.alias("b")
    joined = a.join(b, (F.col("a.game_id") == F.col("b.game_id"))
                    & (F.col("a.team") == F.col("b.opponent"))
                    & (F.col("a.opponent") == F.col("b.team")))
    bad = joined.where(" OR ".join(
        f"NOT (a.{m}_off <=> b.{m}_def)" for m in PL.METRICS)).count()
    assert bad == 0
    per_game = df.groupBy("game_id").count().where("count > 2").count()
    assert per_game == 0


def test_game_efficiency_counts_add_up(spark, sf001):
    from gridform.sources.tables import read_plays
    eff = PL.game_efficiency(read_plays(spark, sf001))
    assert eff.where("n <> n_pass + n_rush").count() == 0


def test_game_stats_priors(spark, sf001):
    df = Q.game_stats(spark, sf001)
    assert len(df.columns) == 93
    prior = df.where("week = 0")
    assert prior.where("game_id IS NOT NULL").count() == 0
    first = df.agg(F.min("season")).first()[0]
    assert prior.where(F.col("season") == first).count() == 0
    last = df.where("week > 0").agg(F.max("season")).first()[0]
    assert prior.where(F.col("season") == last + 1).count() > 0


def test_preseason_stats_first_season_has_no_profile(spark, sf001):
    df = Q.preseason_stats(spark, sf001)
    first = df.agg(F.min("season")).first()[0]
    rows = df.where(F.col("season") == first)
    assert rows.count() > 0
    assert rows.where("last_season_EPApp_offense IS NOT NULL").count() == 0
    assert "usage" in df.columns and "talent" in df.columns


def test_mirrored_special_teams(spark, sf001):
    from gridform.operators import priors as PR
    from gridform.operators import schedule as SCH
    from gridform.sources.tables import read_games, read_plays
    spine = SCH.team_game_spine(read_games(spark, sf001))
    df = PR.team_game_stats(spine, read_plays(spark, sf001), mirror_special_teams=True)
    a, b = df.alias("a"), df.alias("b")
    joined = a.join(b, (F.col("a.game_id") == F.col("b.game_id"))
                    & (F.col("a.team") == F.col("b.opponent"))
                    & (F.col("a.opponent") == F.col("b.team")))
    assert joined.count() > 0
    bad = joined.where(" OR ".join(
        f"NOT (a.{m}_def <=> b.{m}_off)" for m in PL.SPECIAL_TEAMS)).count()
    assert bad == 0
