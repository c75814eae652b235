"""Queries that judge teams and bets by results: rankings, projections, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.operators import betting as BET
from gridform.operators import strength as ST
from gridform.plans.common import cols, typed
from gridform.plans.ratings import pregame_features
from gridform.session import materialize
from gridform.sources.tables import read_games, read_lines


def power_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teams of each season ranked by wins and losses, allowing for the
    strength of every opponent."""
    return ST.rank_seasons(read_games(spark, data_dir))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before every week: each team's expected final wins and its chance to
    become bowl eligible."""
    return ST.project_seasons(read_games(spark, data_dir).where("season_type = 'regular'"))


def margin_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's margin predicted by a model of earlier seasons, and the bet
    against the spread that follows."""
    elo = read_games(spark, data_dir).select(
        "game_id", (F.col("home_pregame_elo") - F.col("away_pregame_elo")).cast("double").alias("elo_gap"))
    rows = materialize(pregame_features(spark, data_dir).where("margin is not null").join(elo, "game_id"))
    return typed(BET.margin_backtest(rows), cols(
        "game_id bigint, season int, n_train bigint, predicted_margin double, spread double, "
        "margin bigint, edge double, pick string, bet string"))


def moneyline_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: how well the win chances implied by its moneylines match
    what happened, and how large its margin is."""
    return typed(BET.moneyline_calibration(read_lines(spark, data_dir), read_games(spark, data_dir)), cols(
        "provider string, chance_band int, n_quotes bigint, mean_chance double, "
        "home_win_share double, mean_hold double"))
