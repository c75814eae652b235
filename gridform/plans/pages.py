"""Queries over the stored rating pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.functions.numbers import parse_number as parse_first_number
from gridform.operators import pages as OP
from gridform.operators import scores as SC
from gridform.plans.common import cols, typed
from gridform.session import materialize, output_path
from gridform.sources.html import html_table_rows as table_rows
from gridform.sources.sinks import is_published, publish
from gridform.sources.tables import (read_aliases, read_games, read_lines, read_pages,
                                     read_teams, scan_seasons)

HISTORY = "fei_data"
SCORE_CONFLICTS = "score_conflicts"

GAME_RATINGS_PAGE = cols(
    "page_id bigint, row_idx int, game_id bigint, week string, team string, "
    "opp string, season int, result string, final_score string, "
    "non_garbage_score string, game_rating string, "
    "game_rating_percentile string, game_rating_rank string, "
    "offense_rating string, offense_rating_percentile string, "
    "offense_rating_rank string, defense_rating string, "
    "defense_rating_percentile string, defense_rating_rank string, "
    "special_teams_rating string, special_teams_rating_percentile string, "
    "special_teams_rating_rank string")

GAME_SPLITS_PAGE = cols(
    "page_id bigint, row_idx int, season int, team string, week string, "
    "opp string, result string, final_score string, "
    "non_garbage_final_score string, offensive_drive_efficiency string, "
    "defensive_drive_efficiency string, net_drive_efficiency string, "
    "offense_points_per_drive string, defense_points_per_drive string, "
    "net_points_per_drive string, offensive_available_yards_percentage string, "
    "defensive_available_yards_percentage string, "
    "net_available_yards_percentage string, offensive_yards_per_play string, "
    "defensive_yards_per_play string, net_yards_per_play string")

MERGED = cols(
    "game_id bigint, week double, team string, opp string, season int, "
    "result string, final_score string, non_garbage_score string, "
    "game_rating double, game_rating_percentile double, "
    "game_rating_rank double, offense_rating double, "
    "offense_rating_percentile double, offense_rating_rank double, "
    "defense_rating double, defense_rating_percentile double, "
    "defense_rating_rank double, special_teams_rating double, "
    "special_teams_rating_percentile double, special_teams_rating_rank double, "
    "non_garbage_final_score double, offensive_drive_efficiency double, "
    "defensive_drive_efficiency double, net_drive_efficiency double, "
    "offense_points_per_drive double, defense_points_per_drive double, "
    "net_points_per_drive double, offensive_available_yards_percentage double, "
    "defensive_available_yards_percentage double, "
    "net_available_yards_percentage double, offensive_yards_per_play double, "
    "defensive_yards_per_play double, net_yards_per_play double")


def _rows(spark: SparkSession, data_dir: str, seasons=None) -> DataFrame:
    pages = read_pages(spark, data_dir)
    if seasons is not None:
        pages = scan_seasons(pages, seasons)
    return table_rows(pages)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first table of every stored page, row by row."""
    return typed(_rows(spark, data_dir), cols(
        "page_id bigint, season int, kind string, row_idx int, "
        "cells array<string>"))


def section_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team game with the team taken from its section title."""
    return OP.section_rows(_rows(spark, data_dir))


def recode_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week codes of the pages translated to schedule week labels."""
    sec = OP.clean_names(OP.section_rows(_rows(spark, data_dir)),
                         read_aliases(spark, data_dir), ("team",), overrides=())
    out = OP.recode_week(sec, read_games(spark, data_dir))
    return typed(out, cols("page_id bigint, row_idx int, season int, "
                           "team string, week string, week_label string"))


def _ratings(spark, data_dir, seasons=None):
    return OP.game_ratings(_rows(spark, data_dir, seasons),
                           read_games(spark, data_dir),
                           read_aliases(spark, data_dir))


def _splits(spark, data_dir, seasons=None):
    return OP.game_splits(_rows(spark, data_dir, seasons),
                          read_games(spark, data_dir),
                          read_aliases(spark, data_dir))


def game_ratings_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game-rating page rows with clean names and weeks, matched to games."""
    return typed(_ratings(spark, data_dir), GAME_RATINGS_PAGE)


def game_splits_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive-split page rows with clean names and weeks."""
    return typed(_splits(spark, data_dir), GAME_SPLITS_PAGE)


def ratings_history(spark: SparkSession, data_dir: str, seasons=None
                    ) -> DataFrame:
    """Merged ratings and splits, with every figure parsed to a number."""
    merged = OP.merge_ratings(_ratings(spark, data_dir, seasons),
                              _splits(spark, data_dir, seasons))
    return typed(merged, MERGED)


def merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive splits attached to game ratings; figures as numbers."""
    return ratings_history(spark, data_dir)


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first number in every non-empty page cell."""
    rows = _rows(spark, data_dir)
    cells = rows.select("page_id", "row_idx",
                        F.posexplode("cells").alias("pos", "text")).where(
        F.col("text").isNotNull())
    out = cells.withColumns({"pos": (F.col("pos") + 1).cast("int"),
                             "number": parse_first_number("text")})
    return typed(out, cols("page_id bigint, row_idx int, pos int, "
                           "text string, number double"))


def unresolved_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team spellings on the pages that no cleaning maps to a school."""
    sec = OP.section_rows(_rows(spark, data_dir))
    names = sec.select("season", "kind", F.inline(F.array(
        F.struct(F.col("team").alias("name"), F.col("team").alias("clean")),
        F.struct(F.col("opponent").alias("name"), F.col("opponent").alias("clean")))))
    names = OP.clean_names(names, read_aliases(spark, data_dir), ("clean",))
    schools = read_teams(spark, data_dir).select(
        F.col("school").alias("clean")).distinct()
    unresolved = names.join(schools, "clean", "left_anti")
    out = unresolved.groupBy("season", "kind", "name").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return typed(out, cols("season int, kind string, name string, n_rows bigint"))


def unmatched_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: game-rating page rows matching no, one or several games."""
    matched = _ratings(spark, data_dir)
    per_row = matched.groupBy("season", "page_id", "row_idx").agg(
        F.count("game_id").alias("m"), F.count(F.lit(1)).alias("out"))
    agg = per_row.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("m") == 0, 1)).alias("n_unmatched"),
        F.count(F.when(F.col("m") == 1, 1)).alias("n_single"),
        F.count(F.when(F.col("m") >= 2, 1)).alias("n_multi"),
        F.sum("out").alias("n_output"),
    )
    return typed(agg, cols("season int, n_rows bigint, n_unmatched bigint, "
                           "n_single bigint, n_multi bigint, n_output bigint"))


def game_ratings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rating history of every season, partitioned by season."""
    return publish(spark, ratings_history(spark, data_dir), HISTORY, source=data_dir)


def refresh_season(spark: SparkSession, data_dir: str, season: int | None = None
                   ) -> DataFrame:
    """Replace one season of the published history by rows parsed from its
    pages (the latest season by default), leaving other seasons as they are.

    A stopped refresh changes nothing and can be run again.  A history that was
    never published is published whole, and a season whose pages hold no rows
    any more leaves it.
    """
    if not is_published(spark, output_path(spark, HISTORY, data_dir)):
        return game_ratings_history(spark, data_dir)
    if season is None:
        season = read_pages(spark, data_dir).agg(F.max("season")).first()[0]
    return publish(spark, ratings_history(spark, data_dir, [season]), HISTORY,
                   source=data_dir, replace=[season])


def replace_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the latest season of the published rating history."""
    return refresh_season(spark, data_dir)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every game's final score across schedule, quotes and rating pages.

    Games on which they disagree are also published as a table of their own, to
    be set aside until someone has looked at them.
    """
    checked = materialize(typed(
        SC.reconcile(read_games(spark, data_dir), read_lines(spark, data_dir), _ratings(spark, data_dir)),
        cols("game_id bigint, season int, home_points bigint, away_points bigint, "
             "quotes_agree boolean, pages_agree boolean, status string")))
    publish(spark, checked.where("status = 'conflict'"), SCORE_CONFLICTS, source=data_dir)
    return checked


def team_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The school that each team spelling on the rating pages means, worked out
    from the final scores of its games."""
    return typed(SC.match_names(section_rows(spark, data_dir), read_games(spark, data_dir)), cols(
        "name string, n_sightings bigint, school string, n_agree bigint, n_next bigint"))
