"""Queries of the opponent-adjusted rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.functions.nulls import nan_to_null
from gridform.operators import plays as PL
from gridform.operators import ratings as OP
from gridform.operators import ridge as RG
from gridform.operators import schedule as SCH
from gridform.operators.impute import knn_impute as impute
from gridform.plans.common import cols, typed
from gridform.plans.season import team_game_stats
from gridform.session import materialize, staged
from gridform.sources.sinks import publish
from gridform.sources.tables import (read_games, read_lines, read_plays, read_teams,
                                     scan_seasons)


def normalize_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten per-drive, per-play and per-attempt rates of FBS-versus-FBS
    team games, in long form with model weeks."""
    return OP.normalize_rates(team_game_stats(spark, data_dir),
                              read_teams(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly opponent-adjusted offense and defense ratings for the
    ten rates, with each team's last ratings carried into week 0."""
    with staged(spark):
        long = normalize_rates(spark, data_dir)
        wide = OP.ratings_wide_by_metric(OP.fit_long_table(long))
        out = OP.carry_forward(wide)
        return publish(spark, out, "opp_adj", partition_by="season", source=data_dir)


def _sides_with_model_week(games: DataFrame) -> DataFrame:
    sides = games.select(
        "game_id", "season", "week", "season_type",
        F.inline(F.array(
            F.struct(F.lit("home").alias("location"),
                     F.col("home_team").alias("team"),
                     F.col("away_team").alias("opponent")),
            F.struct(F.lit("away").alias("location"),
                     F.col("away_team").alias("team"),
                     F.col("home_team").alias("opponent")))))
    return SCH.postseason_week(sides, max_source=games)


def expanding_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team-game row in each weekly snapshot from its week to the
    season's last week."""
    sides = _sides_with_model_week(read_games(spark, data_dir))
    last = OP.season_last_week(sides, "model_week")
    out = sides.join(F.broadcast(last), "season").withColumn(
        "snapshot_week",
        F.explode(F.sequence(F.col("model_week"), F.col("last_week"))))
    return typed(out, cols(
        "season int, snapshot_week int, game_id bigint, location string, "
        "team string, opponent string, model_week int"))


def epa_stand_in_rows(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Per game side: EPA per competitive play, with season, model week and
    home/away location of the offense."""
    sides = plays.where(PL.is_competitive()).groupBy("game_id", "offense_play", "defense_play").agg(
        (F.coalesce(F.sum(nan_to_null("EPA")), F.lit(0.0))
         / F.count(F.lit(1))).alias("value"))
    g = SCH.postseason_week(games).select(
        "game_id", "season", F.col("model_week").alias("week"), "home_team")
    rows = sides.join(g, "game_id", "inner")
    return rows.select(
        "season", "week", "game_id",
        F.col("offense_play").alias("offense"),
        F.col("defense_play").alias("defense"),
        F.when(F.col("offense_play") == F.col("home_team"), "home")
        .otherwise("away").alias("location"),
        "value", F.lit("epa_per_play").alias("name"))


def opponent_adjust_from(games: DataFrame, plays: DataFrame,
                         penalty: float = RG.DEFAULT_PENALTY) -> DataFrame:
    rows = epa_stand_in_rows(games, plays)
    last = OP.season_last_week(
        SCH.postseason_week(games).select("season", "model_week"), "model_week")
    fits = OP.fit_long_table(rows, penalty, last_week=last)
    return fits.where(F.col("side") != "location").select(
        "season", "week", "team", "side", "rating")


def opponent_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent-adjusted offense and defense EPA-per-play ratings per
    season and snapshot week."""
    out = opponent_adjust_from(read_games(spark, data_dir),
                               read_plays(spark, data_dir))
    return typed(out, cols("season int, week int, team string, side string, "
                           "rating double"))


def ratings_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense and defense EPA ratings side by side per team and week."""
    return typed(OP.side_ratings_wide(opponent_adjust(spark, data_dir)), cols(
        "season int, week int, team string, offense_rating double, "
        "defense_rating double"))


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ratings plus each team's last ratings as next season's week 0."""
    return OP.carry_forward(ratings_wide(spark, data_dir))


def rating_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of each team's adjusted ratings."""
    return typed(OP.rating_changes(ratings_wide(spark, data_dir)), cols(
        "season int, week int, team string, prev_week int, "
        "offense_change double, defense_change double"))


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free features per regular-season game: both teams' ratings as
    of the previous week, the preferred spread and the final margin."""
    games = read_games(spark, data_dir).where(F.col("season_type") == "regular")
    ratings = carry_forward(spark, data_dir)

    def side(prefix):
        return ratings.select(
            "season", (F.col("week") + 1).alias("week"),
            F.col("team").alias(f"{prefix}_team"),
            F.col("offense_rating").alias(f"{prefix}_offense_rating"),
            F.col("defense_rating").alias(f"{prefix}_defense_rating"))

    line = SCH.preferred_line(read_lines(spark, data_dir)).select("game_id", "spread")
    out = (games.join(side("home"), ["season", "week", "home_team"], "left")
           .join(side("away"), ["season", "week", "away_team"], "left")
           .join(line, "game_id", "left")
           .withColumn("margin", F.col("home_points") - F.col("away_points")))
    return typed(out, cols(
        "game_id bigint, season int, week int, home_team string, "
        "away_team string, home_offense_rating double, "
        "home_defense_rating double, away_offense_rating double, "
        "away_defense_rating double, spread double, margin bigint"))


# Candidate penalties tried by the tuning query.
PENALTY_GRID = (0.01, 0.02, 0.05, 0.1, 0.153, 0.2, 0.3, 0.5, 1.0)


def penalty_validation(games: DataFrame, plays: DataFrame, season: int | None = None,
                       grid=PENALTY_GRID) -> DataFrame:
    """Next-week prediction error of the EPA ratings for each penalty.

    For every snapshot week w of the validation season (the latest by
    default) and penalty, the model fitted on weeks up to w predicts each
    game side of week w + 1 as intercept + offense + defense + location
    coefficients (0 for a level it has not seen).
    """
    if season is None:
        season = plays.where(PL.is_competitive()).agg(F.max("year")).first()[0]
    # Fitted and predicted from: store the season's rows once.
    rows = materialize(epa_stand_in_rows(games, scan_seasons(plays, [season], "year")))
    last = OP.season_last_week(rows)
    cells = RG.ridge_cells(rows, ("season", "name", "week"))
    snaps = RG.expand_to_snapshots(cells, last, ("season", "name", "week"))
    snaps = snaps.withColumn(
        "penalty", F.explode(F.array(*[F.lit(float(p)) for p in grid])))
    fits = RG.fit_snapshots(snaps, ("season", "snapshot_week", "penalty", "name"),
                            batch_keys=("season", "snapshot_week", "penalty"),
                            penalty_col="penalty")
    fits = materialize(fits)
    model = fits.select("season", "snapshot_week", "penalty", "intercept").distinct()
    target = rows.select("season", (F.col("week") - 1).alias("snapshot_week"),
                         "offense", "defense", "location", "value")

    def coef(side, col):
        return fits.where(F.col("side") == side).select(
            "season", "snapshot_week", "penalty", F.col("team").alias(col),
            F.col("coef").alias(f"{side}_coef"))

    pred = (target.join(model, ["season", "snapshot_week"])
            .join(coef("offense", "offense"), ["season", "snapshot_week", "penalty", "offense"], "left")
            .join(coef("defense", "defense"), ["season", "snapshot_week", "penalty", "defense"], "left")
            .join(coef("location", "location"), ["season", "snapshot_week", "penalty", "location"], "left"))
    err = F.col("value") - (F.col("intercept") + F.coalesce("offense_coef", F.lit(0.0))
                            + F.coalesce("defense_coef", F.lit(0.0))
                            + F.coalesce("location_coef", F.lit(0.0)))
    scored = pred.groupBy("season", "penalty").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"))
    best = scored.agg(F.min_by("penalty", F.struct("rmse", "penalty")).alias("best"))
    return scored.crossJoin(F.broadcast(best)).withColumn(
        "chosen", F.col("penalty") == F.col("best")).drop("best")


def ridge_penalty_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge penalty chosen by next-week prediction error on the latest season."""
    return penalty_validation(read_games(spark, data_dir), read_plays(spark, data_dir))


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows of every weekly fit, with missing offense, defense or location
    filled from the five nearest rows of that fit (Gower distance)."""
    return impute_fits(normalize_rates(spark, data_dir))


def impute_fits(long: DataFrame) -> DataFrame:
    """Fill missing predictors of a long rate table within each weekly fit.

    A fit holds all rows of its season up to ``snapshot_week``, so a row can be
    filled differently in the fits it belongs to.
    """
    last = OP.season_last_week(long)
    fits = long.join(F.broadcast(last), "season").withColumn(
        "snapshot_week", F.explode(F.sequence("week", "last_week"))).drop("last_week")
    return impute(fits, ("season", "snapshot_week", "name"), ("offense", "defense", "location"))
