"""Rates fed to the rating model, snapshots, and rating reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.nulls import div
from gridform.operators import plays as PL
from gridform.operators import ridge as RG
from gridform.operators import schedule as SCH
from gridform.session import materialize

# Rate columns and their divisors, applied in order: success_off becomes a
# rate before it divides exp_EPA_tot_off (a mean divided by a rate).
RATE_DIVISORS = (
    ("tds_off", "n_drive_off"),
    ("first_downs_off", "n_drive_off"),
    ("EPA_tot_off", "n_off"),
    ("success_off", "n_off"),
    ("yards_off", "n_off"),
    ("exp_EPA_tot_off", "success_off"),
    ("EPA_rush_tot_off", "n_rush_off"),
    ("success_rush_off", "n_rush_off"),
    ("EPA_pass_tot_off", "n_pass_off"),
    ("success_pass_off", "n_pass_off"),
    ("epa_punts_off", "n_punts_off"),
)

# The ten fitted rates, in published order.
MODEL_METRICS = (
    "tds_off", "first_downs_off", "EPA_tot_off", "yards_off",
    "exp_EPA_tot_off", "EPA_rush_tot_off", "success_rush_off",
    "EPA_pass_tot_off", "success_pass_off", "epa_punts_off",
)


def metric_label(name: str) -> str:
    """Published name of a fitted rate: drop the first ``_off`` and
    ``_tot`` fragments (``EPA_tot_off`` -> ``EPA``)."""
    return name.replace("_off", "", 1).replace("_tot", "", 1)


def per_play_rates(stats: DataFrame, per_success_count: bool = False
                   ) -> DataFrame:
    """Turn team-game totals into the model's rates.

    With ``per_success_count`` the explosiveness total is divided by the
    success count instead of the freshly computed success rate.
    """
    out = stats.withColumn("_success_count", F.col("success_off"))
    for col, by in RATE_DIVISORS:
        if col == "exp_EPA_tot_off" and per_success_count:
            out = out.withColumn(col, div(col, "_success_count"))
        else:
            out = out.withColumn(col, div(col, by))
    return out.drop("_success_count")


def normalize_rates(stats: DataFrame, teams: DataFrame,
                    per_success_count: bool = False,
                    weeks: DataFrame | None = None) -> DataFrame:
    """Long table of the ten rates for FBS-versus-FBS team games.

    Rows without a touchdown rate are dropped; a missing rate enters the
    model as 0; postseason games move to one week after the table's
    largest week, or that of ``weeks`` where the table holds some seasons only.
    """
    games = stats.where(F.col("week") != 0)
    rates = per_play_rates(games, per_success_count)
    fbs = SCH.fbs_schools(teams)
    rates = (rates
             .join(fbs.select(F.col("school").alias("team")), "team", "left_semi")
             .join(fbs.select(F.col("school").alias("opponent")), "opponent",
                   "left_semi")
             .where(F.col("tds_off").isNotNull()))
    long = rates.select(
        "season", "week", "season_type", "game_id",
        F.col("team").alias("offense"), F.col("opponent").alias("defense"),
        "location", *MODEL_METRICS,
    ).unpivot(["season", "week", "season_type", "game_id", "offense",
               "defense", "location"], list(MODEL_METRICS), "name", "value")
    long = materialize(
        long.withColumn("value", F.coalesce(F.col("value"), F.lit(0.0))))
    return SCH.postseason_week(long, weeks).withColumn("week", F.col("model_week")
                                                       ).drop("model_week")


def latest_rated_week(games: DataFrame, plays: DataFrame, teams: DataFrame) -> int | None:
    """Largest schedule week of a game between two FBS teams in which one of
    them had a competitive play; None without such a game.

    Weeks are tried from the last one down, and the plays are read only until
    one of that week turns up.
    """
    fbs = SCH.fbs_schools(teams)
    sides = SCH.team_game_spine(games)
    for side in ("team", "opponent"):
        sides = sides.join(fbs.select(F.col("school").alias(side)), side, "left_semi")
    sides = sides.select("week", "game_id", F.col("team").alias("offense_play"),
                         F.col("opponent").alias("defense_play"))
    seen = plays.where(PL.is_competitive())
    for r in sides.select("week").distinct().orderBy(F.desc("week")).collect():
        if not seen.join(sides.where(F.col("week") == r.week), list(PL.GAME_SIDE), "left_semi").isEmpty():
            return r.week
    return None


def only_last_snapshot(long: DataFrame, seasons) -> DataFrame:
    """Move the rows of some seasons to their last week, so that only the
    ratings after that week are fitted for them."""
    last = F.broadcast(season_last_week(long))
    return long.join(last, "season").withColumn("week", F.when(
        F.col("season").isin(list(seasons)), F.col("last_week")).otherwise(F.col("week"))).drop("last_week")


def season_last_week(df: DataFrame, week: str = "week") -> DataFrame:
    """One row per season with its largest (model) week."""
    return df.groupBy("season").agg(F.max(week).cast("int").alias("last_week"))


def fit_long_table(long: DataFrame, penalty: float = RG.DEFAULT_PENALTY,
                   last_week: DataFrame | None = None) -> DataFrame:
    """Ridge ratings per season, snapshot week and metric of a long table
    (season, week, name, offense, defense, location, value)."""
    cells = RG.ridge_cells(long, ("season", "name", "week"))
    lw = season_last_week(long) if last_week is None else last_week
    snaps = RG.expand_to_snapshots(cells, lw, ("season", "name", "week"))
    fits = RG.fit_snapshots(snaps, ("season", "snapshot_week", "name"), penalty,
                            batch_keys=("season", "snapshot_week"))
    # Fits feed several reshapes and joins; solve them once.
    return materialize(fits.withColumnRenamed("snapshot_week", "week"))


def ratings_wide_by_metric(fits: DataFrame, metrics=MODEL_METRICS) -> DataFrame:
    """One row per season, week and team with ``offense_<m>`` and
    ``defense_<m>`` for every metric (explicit pivot values, one pass)."""
    teams = fits.where(F.col("side") != "location")
    aggs = []
    for side in ("offense", "defense"):
        for m in metrics:
            aggs.append(F.max(F.when((F.col("side") == side)
                                     & (F.col("name") == m), F.col("rating")))
                        .alias(f"{side}_{metric_label(m)}"))
    return teams.groupBy("season", "week", "team").agg(*aggs)


def carry_forward(wide: DataFrame) -> DataFrame:
    """Append each team's last-week ratings as week 0 of the next season."""
    value_cols = [c for c in wide.columns if c not in ("season", "week", "team")]
    last = wide.groupBy("season", "team").agg(
        F.max_by(F.struct(*value_cols), "week").alias("v"))
    prior = last.select(
        (F.col("season") + 1).cast("int").alias("season"),
        F.lit(0).cast("int").alias("week"), "team",
        *[F.col(f"v.{c}").alias(c) for c in value_cols])
    return wide.unionByName(prior.select(*wide.columns))


def side_ratings_wide(ratings: DataFrame) -> DataFrame:
    """(season, week, team, side, rating) to offense/defense columns."""
    return ratings.groupBy("season", "week", "team").agg(
        F.max(F.when(F.col("side") == "offense", F.col("rating"))).alias("offense_rating"),
        F.max(F.when(F.col("side") == "defense", F.col("rating"))).alias("defense_rating"),
    )


def rating_changes(wide: DataFrame) -> DataFrame:
    """Change of each rating since the team's previous week of the season.

    The window holds one team-season, at most one row per week.
    """
    w = Window.partitionBy("season", "team").orderBy("week")
    prev = wide.withColumns({
        "prev_week": F.lag("week").over(w),
        "prev_off": F.lag("offense_rating").over(w),
        "prev_def": F.lag("defense_rating").over(w),
    })
    return prev.select(
        "season", "week", "team", "prev_week",
        (F.col("offense_rating") - F.col("prev_off")).alias("offense_change"),
        (F.col("defense_rating") - F.col("prev_def")).alias("defense_change"),
    )
