"""Rating-page operators: sections, name cleaning, week codes, matching to
games and merging the two page kinds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.numbers import parse_number

# Spellings fixed after alias cleaning: (spelling on the pages, school).
NAME_OVERRIDES = (
    ("UL Monroe", "Louisiana Monroe"),
    ("UTSA", "UT San Antonio"),
)

# Schools whose 2020 week 11 on the pages is schedule week 12.
WEEK_SHIFT_2020 = ("California", "UCLA")

# Cell positions (1-based) of the game-rating columns.
RATING_COLUMNS = (
    ("non_garbage_score", 5),
    ("game_rating", 7), ("game_rating_percentile", 8), ("game_rating_rank", 9),
    ("offense_rating", 11), ("offense_rating_percentile", 12),
    ("offense_rating_rank", 13),
    ("defense_rating", 15), ("defense_rating_percentile", 16),
    ("defense_rating_rank", 17),
    ("special_teams_rating", 19), ("special_teams_rating_percentile", 20),
    ("special_teams_rating_rank", 21),
)

# Cell positions (1-based) of the drive-split columns.
SPLIT_COLUMNS = (
    ("non_garbage_final_score", 5),
    ("offensive_drive_efficiency", 7), ("defensive_drive_efficiency", 8),
    ("net_drive_efficiency", 9),
    ("offense_points_per_drive", 11), ("defense_points_per_drive", 12),
    ("net_points_per_drive", 13),
    ("offensive_available_yards_percentage", 15),
    ("defensive_available_yards_percentage", 16),
    ("net_available_yards_percentage", 17),
    ("offensive_yards_per_play", 19), ("defensive_yards_per_play", 20),
    ("net_yards_per_play", 21),
)

MERGE_KEYS = ("season", "team", "week", "opp", "result", "final_score")


def cell(k: int) -> Column:
    """Cell ``k`` (1-based) of a page row, NULL beyond the row."""
    return F.get(F.col("cells"), k - 1)


def title_test() -> Column:
    """Section titles: a gr row whose opponent cell names Game Rating, or a
    gs row whose result cell is not R, L or W."""
    gr = F.coalesce(cell(2).contains("Game Rating"), F.lit(False))
    gs = ~F.coalesce(cell(3).isin("R", "L", "W"), F.lit(False))
    return (F.when(F.col("kind") == "gr", gr)
            .when(F.col("kind") == "gs", gs).otherwise(F.lit(False)))


def section_rows(rows: DataFrame) -> DataFrame:
    """One row per team game: the team comes from the section title.

    Rows without a result are dropped first; title rows and header rows
    (opponent ``Opponent``) are dropped after the sections are numbered.
    """
    kept = rows.where(cell(3).isNotNull()).withColumn("_title", title_test())
    order = Window.partitionBy("page_id").orderBy("row_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = kept.withColumn(
        "_section", F.sum(F.col("_title").cast("int")).over(order))
    name = F.regexp_extract(cell(1), r"(?s)^(.*) 2", 1)
    numbered = numbered.withColumn(
        "_title_team", F.when(F.col("_title") & (name != ""), name))
    team = F.max("_title_team").over(Window.partitionBy("page_id", "_section"))
    out = numbered.withColumn("team", team).where(
        (~F.col("_title")) & F.coalesce(cell(2) != "Opponent", F.lit(False)))
    return out.select(
        "page_id", "row_idx", "season", "kind", "team",
        cell(1).alias("week"), cell(2).alias("opponent"),
        cell(3).alias("result"), cell(4).alias("final_score"), "cells")


def alias_map(aliases: DataFrame) -> DataFrame:
    return aliases.select("variant", "school").dropDuplicates(["variant"])


def clean_names(df: DataFrame, aliases: DataFrame, columns,
                overrides=NAME_OVERRIDES) -> DataFrame:
    """A name equal to an alias variant becomes its school; then the fixed
    overrides apply.  ``overrides=()`` applies the aliases only."""
    amap = alias_map(aliases)
    out = df
    for c in columns:
        m = amap.select(F.col("variant").alias(c), F.col("school").alias(f"_{c}_s"))
        out = out.join(m, c, "left").withColumn(
            c, F.coalesce(F.col(f"_{c}_s"), F.col(c))).drop(f"_{c}_s")
        fixed = F.col(c)
        for old, new in overrides:
            fixed = F.when(F.col(c) == old, new).otherwise(fixed)
        out = out.withColumn(c, fixed)
    return out


def season_max_week(games: DataFrame) -> DataFrame:
    """One row per season with its largest schedule week."""
    return games.groupBy("season").agg(F.max("week").alias("_max_week"))


def recode_week(sections: DataFrame, games: DataFrame) -> DataFrame:
    """``week_label``: the rating site's week code as a schedule label."""
    wk = F.col("week")
    label = (
        F.when((wk == "C") & (F.col("season") >= 2009), F.lit("14"))
        .when(wk == "C", F.col("_max_week").cast("string"))
        .when(wk == "P", F.lit("B"))
        .when((wk == "11") & (F.col("season") == 2020)
              & F.coalesce(F.col("team").isin(*WEEK_SHIFT_2020), F.lit(False)),
              F.lit("12"))
        .when(wk == "0", F.lit("1"))
        .otherwise(wk)
    )
    return (sections.join(F.broadcast(season_max_week(games)), "season", "left")
            .withColumn("week_label", label).drop("_max_week"))


def schedule_sides(games: DataFrame) -> DataFrame:
    """Both sides of every game with its week as page text (B after the
    regular season)."""
    week = F.when(F.col("season_type") == "postseason", F.lit("B")).otherwise(
        F.col("week").cast("string"))
    return games.select(
        "game_id", "season", week.alias("week"),
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opp")),
            F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opp")))))


def page_rows(pages_rows: DataFrame, games: DataFrame, aliases: DataFrame,
              kind: str) -> DataFrame:
    """Section rows of one kind with cleaned names and week labels."""
    sec = section_rows(pages_rows.where(F.col("kind") == kind))
    sec = clean_names(sec, aliases, ("team", "opponent"))
    return recode_week(sec, games).withColumn("week", F.col("week_label"))


def game_ratings(pages_rows: DataFrame, games: DataFrame, aliases: DataFrame
                 ) -> DataFrame:
    """Game-rating rows matched to schedule sides (NULL game when none)."""
    rows = page_rows(pages_rows, games, aliases, "gr").select(
        "page_id", "row_idx", "season", "week", "team",
        F.col("opponent").alias("opp"), "result", "final_score",
        *[cell(k).alias(n) for n, k in RATING_COLUMNS])
    sides = schedule_sides(games)
    return rows.join(sides, ["season", "week", "team", "opp"], "left")


def game_splits(pages_rows: DataFrame, games: DataFrame, aliases: DataFrame
                ) -> DataFrame:
    """Drive-split rows with cleaned names and week labels."""
    return page_rows(pages_rows, games, aliases, "gs").select(
        "page_id", "row_idx", "season", "team", "week",
        F.col("opponent").alias("opp"), "result", "final_score",
        *[cell(k).alias(n) for n, k in SPLIT_COLUMNS])


def merge_ratings(ratings: DataFrame, splits: DataFrame) -> DataFrame:
    """Splits attached to ratings (NULL keys equal), figures as numbers."""
    r, s = ratings.alias("r"), splits.alias("s")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in MERGE_KEYS]
    joined = r.join(s, cond, "left")
    numeric_r = [n for n, _ in RATING_COLUMNS if n != "non_garbage_score"]
    numeric_s = [n for n, _ in SPLIT_COLUMNS]
    return joined.select(
        F.col("r.game_id").alias("game_id"),
        parse_number(F.col("r.week")).alias("week"),
        F.col("r.team").alias("team"), F.col("r.opp").alias("opp"),
        F.col("r.season").alias("season"), F.col("r.result").alias("result"),
        F.col("r.final_score").alias("final_score"),
        F.col("r.non_garbage_score").alias("non_garbage_score"),
        *[parse_number(F.col(f"r.{n}")).alias(n) for n in numeric_r],
        *[parse_number(F.col(f"s.{n}")).alias(n) for n in numeric_s],
    )
