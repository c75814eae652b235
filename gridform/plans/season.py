"""Queries of team-game statistics, week-0 priors and preseason tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.operators import plays as PL
from gridform.operators import priors as OP
from gridform.operators import schedule as SCH
from gridform.plans.common import cols, typed
from gridform.plans.schedule import build_game_info
from gridform.session import materialize, staged
from gridform.sources.sinks import publish
from gridform.sources.tables import (read_games, read_lines, read_plays,
                                     read_returning, read_talent, read_teams)

TEAM_GAME_EFFICIENCY = cols(
    "season int, week int, game_id bigint, location string, team string, "
    "opponent string, n_off bigint, epa_pp_off double, sr_off double, "
    "n_def bigint, epa_pp_def double, sr_def double, n_punts_off bigint, "
    "n_punts_def bigint")


def team_game_efficiency_from(games: DataFrame, plays: DataFrame) -> DataFrame:
    spine = SCH.team_game_spine(games)
    sides = PL.game_efficiency(plays, special=True).withColumnRenamed("EPApp", "epa_pp")
    out = OP.attach_sides(spine, sides, ("n", "epa_pp", "sr"), ("n_punts",))
    return typed(out, TEAM_GAME_EFFICIENCY)


def team_game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and game: own offense metrics, opponent's offense as
    defense, and punt counts."""
    return team_game_efficiency_from(read_games(spark, data_dir),
                                     read_plays(spark, data_dir))


def week_zero_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: last season's zero-filled per-game averages as week 0."""
    tge = team_game_efficiency(spark, data_dir)
    prior = OP.zero_filled_prior(
        tge.select("season", "team", "n_off", "epa_pp_off", "sr_off",
                   "n_def", "epa_pp_def", "sr_def"))
    return typed(prior, cols(
        "season int, week int, team string, n_off double, epa_pp_off double, "
        "sr_off double, n_def double, epa_pp_def double, sr_def double"))


def _game_info_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    info = build_game_info(read_games(spark, data_dir),
                           read_lines(spark, data_dir),
                           read_teams(spark, data_dir))
    return SCH.team_game_spine(info)


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and game of the published schedule: 37 metrics for
    offense and defense and six special-teams measures (93 columns)."""
    return OP.team_game_stats(_game_info_spine(spark, data_dir),
                              read_plays(spark, data_dir))


def game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish team-game statistics plus next season's week-0 priors."""
    with staged(spark):
        # The statistics feed both the rows and their prior: compute them once.
        stats = materialize(team_game_stats(spark, data_dir))
        out = OP.with_week_zero_prior(stats).select(*stats.columns)
        return publish(spark, out, "game_stats", partition_by="season",
                       source=data_dir)


def prior_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and team: the previous season's offense and defense
    profiles (16 metrics each), from competitive plays."""
    return OP.prior_season_profiles(read_plays(spark, data_dir))


def returning_usage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning-player usage per team and season."""
    return OP.usage_columns(read_returning(spark, data_dir))


def preseason_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled season and team: returning usage and talent."""
    games = read_games(spark, data_dir)
    teams = games.select("season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team")),
        F.struct(F.col("away_team").alias("team"))))).distinct()
    usage = read_returning(spark, data_dir).select(
        "season", "team", "usage", "passing_usage", "receiving_usage",
        "rushing_usage")
    talent = read_talent(spark, data_dir).select(
        F.col("year").alias("season"), F.col("school").alias("team"), "talent")
    out = (teams.join(usage, ["season", "team"], "left")
           .join(talent, ["season", "team"], "left"))
    return typed(out, cols(
        "season int, team string, usage double, passing_usage double, "
        "receiving_usage double, rushing_usage double, talent double"))


def preseason_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per season and team: last season's profiles, returning
    usage and talent."""
    with staged(spark):
        out = OP.preseason_table(_game_info_spine(spark, data_dir),
                                 read_plays(spark, data_dir),
                                 read_returning(spark, data_dir),
                                 read_talent(spark, data_dir))
        return publish(spark, out, "preseason_stats", partition_by="season",
                       source=data_dir)
