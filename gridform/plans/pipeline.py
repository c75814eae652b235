"""The published datasets in one run, each built from the stored output of the
one before it, for all seasons or for chosen ones.

``game_info`` is written first and its team-game spine feeds the team-game
statistics and the preseason table; the statistics feed the rating model.
Reading stored outputs cuts the lineage between stages, so no stage recomputes
the play aggregations of another, and a lost executor in a later stage never
reaches back to the raw feeds.

A run for chosen seasons reads those and the season before each, which supplies
the week-0 priors, last season's profile and the ratings carried forward.  Other
published seasons stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.operators import priors as PR
from gridform.operators import ratings as RT
from gridform.operators import schedule as SCH
from gridform.plans.common import cols, typed
from gridform.plans.pages import game_ratings_history
from gridform.plans.schedule import build_game_info
from gridform.session import materialize, staged
from gridform.sources.sinks import publish
from gridform.sources.tables import (read_games, read_lines, read_plays, read_returning,
                                     read_talent, read_teams, scan_seasons)

#: Seasons that the query below brings up to date.
RECENT_SEASONS = (2021, 2022)


def publish_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Publish game_info, game_stats, preseason_stats, opp_adj and fei_data."""
    return publish_team_datasets(spark, data_dir) | {
        "fei_data": game_ratings_history(spark, data_dir)}


def publish_team_datasets(spark: SparkSession, data_dir: str, seasons=None) -> dict[str, DataFrame]:
    """Publish game_info, game_stats, preseason_stats and opp_adj, for all
    seasons or only for ``seasons``, and return the datasets as published.

    A chosen season comes out as in a run over all seasons.  Each dataset is
    switched over at once when it is complete, so a stopped run leaves every
    dataset readable and can be run again.
    """
    with staged(spark):
        return _publish(spark, data_dir, None if seasons is None else sorted(set(seasons)))


def _publish(spark: SparkSession, data_dir: str, chosen: list[int] | None) -> dict[str, DataFrame]:
    needed = None if chosen is None else sorted({s - k for s in chosen for k in (0, 1)})

    def read(feed, column: str = "season") -> DataFrame:
        rows = feed(spark, data_dir)
        return rows if needed is None else scan_seasons(rows, needed, column)

    def store(rows: DataFrame, name: str) -> DataFrame:
        return publish(spark, rows, name, source=data_dir, replace=chosen)

    teams, plays = read_teams(spark, data_dir), read(read_plays, "year")
    games = build_game_info(read(read_games), read(read_lines), teams)
    if chosen is not None:
        games = materialize(games)          # also holds the seasons before
    info = store(games, "game_info")
    spine = SCH.team_game_spine(info if chosen is None else games)
    stats = materialize(PR.team_game_stats(spine, plays))    # read three times below
    game_stats = store(PR.with_week_zero_prior(stats).select(*stats.columns), "game_stats")
    preseason = store(PR.preseason_table(
        spine, plays, read(read_returning), read(read_talent, "year")), "preseason_stats")
    return {"game_info": info, "game_stats": game_stats, "preseason_stats": preseason,
            "opp_adj": store(_ratings(spark, data_dir, stats, teams, chosen, needed), "opp_adj")}


def _ratings(spark: SparkSession, data_dir: str, stats: DataFrame, teams: DataFrame,
             chosen: list[int] | None, needed: list[int] | None) -> DataFrame:
    """Weekly ratings with those carried forward from the season before."""
    if chosen is None:
        long = RT.normalize_rates(stats, teams)
    else:
        # Postseason games are placed after the largest week of all seasons.
        week = RT.latest_rated_week(read_games(spark, data_dir), read_plays(spark, data_dir), teams)
        long = RT.normalize_rates(stats, teams, weeks=spark.createDataFrame([(week,)], "week int"))
        long = RT.only_last_snapshot(long, [s for s in needed if s not in chosen])
    return RT.carry_forward(RT.ratings_wide_by_metric(RT.fit_long_table(long)))


def published_counts(published: dict[str, DataFrame], seasons) -> DataFrame:
    """Per season, how many games, team games, priors, preseason teams and rated
    teams are published; 0 where nothing is."""
    spark = published["game_info"].sparkSession
    ratings = published["opp_adj"].where("week <> 0").select("season", "team").distinct()
    played = F.col("game_id").isNotNull()

    def count(rows: DataFrame, name: str) -> DataFrame:
        return scan_seasons(rows, seasons).groupBy("season").agg(F.count("*").alias(name))

    out = spark.createDataFrame([(s,) for s in seasons], "season int")
    for rows, name in ((published["game_info"], "n_games"),
                       (published["game_stats"].where(played), "n_team_games"),
                       (published["game_stats"].where(~played), "n_priors"),
                       (published["preseason_stats"], "n_preseason_teams"),
                       (ratings, "n_rated_teams")):
        out = out.join(count(rows, name), "season", "left")
    return typed(out.fillna(0), cols(
        "season int, n_games bigint, n_team_games bigint, n_priors bigint, "
        "n_preseason_teams bigint, n_rated_teams bigint"))


def publish_seasons(spark: SparkSession, data_dir: str, seasons=RECENT_SEASONS) -> DataFrame:
    """Bring the published datasets up to date for chosen seasons, and count what
    is published for them."""
    return published_counts(publish_team_datasets(spark, data_dir, seasons), seasons)
