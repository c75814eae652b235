"""Queries over the play-by-play feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridform.functions.nulls import div, nan_to_null
from gridform.operators import boxscores as BOX
from gridform.operators import plays as OP
from gridform.operators import situations as SIT
from gridform.plans.common import cols, typed
from gridform.sources.sinks import publish
from gridform.sources.tables import read_games, read_plays

OFFENSE_GAME_EFFICIENCY = cols(
    "game_id bigint, offense_play string, defense_play string, week int, "
    "n bigint, epa_tot double, epa_pp double, success bigint, sr double, "
    "n_pass bigint, n_rush bigint, yards bigint, ypp double, n_drive bigint, "
    "garbage_rate double, n_garbage bigint")


def offense_efficiency_from_plays(plays: DataFrame) -> DataFrame:
    """Per game and offense: efficiency of competitive scrimmage plays."""
    eff = OP.game_efficiency(plays).withColumnsRenamed(
        {"EPA_tot": "epa_tot", "EPApp": "epa_pp"})
    return typed(eff, OFFENSE_GAME_EFFICIENCY)


def offense_game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: how efficient was each offense in each game, outside
    garbage time?"""
    return offense_efficiency_from_plays(read_plays(spark, data_dir))


def play_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per play: garbage, success, splits, havoc and first-down flags."""
    f = OP.play_flags(read_plays(spark, data_dir))
    return typed(f.withColumnsRenamed({"EPA_pass": "epa_pass",
                                       "EPA_rush": "epa_rush"}), cols(
        "play_id bigint, game_id bigint, drive_id bigint, garbage int, "
        "success int, success_pass int, success_rush int, epa_pass double, "
        "epa_rush double, tfl int, fumb int, intercep int, pbreak int, "
        "first_down int"))


def competitive_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-garbage scrimmage plays with their game side's garbage share."""
    return typed(OP.competitive_plays(read_plays(spark, data_dir)), cols(
        "play_id bigint, game_id bigint, drive_id bigint, "
        "offense_play string, defense_play string, garbage_rate double, "
        "n_garbage bigint"))


def drive_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game side and drive: start, end, yards and touchdown, once."""
    return typed(OP.drive_attribution(read_plays(spark, data_dir)), cols(
        "game_id bigint, offense_play string, defense_play string, "
        "drive_id bigint, drive_td int, available_yards int, "
        "final_yards int, drive_yards int"))


def game_split_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game side: rush/pass EPA, explosiveness, split success rates."""
    eff = OP.game_efficiency(read_plays(spark, data_dir)).withColumnsRenamed({
        "EPA_rush_tot": "epa_rush_tot", "EPA_pass_tot": "epa_pass_tot",
        "EPApp_rush": "epapp_rush", "EPApp_pass": "epapp_pass",
        "exp_EPA_tot": "exp_epa_tot"})
    return typed(eff, cols(
        "game_id bigint, offense_play string, defense_play string, "
        "epa_rush_tot double, epa_pass_tot double, epapp_rush double, "
        "epapp_pass double, explosiveness double, exp_epa_tot double, "
        "success_pass bigint, n_pass bigint, sr_pass double, "
        "success_rush bigint, n_rush bigint, sr_rush double, "
        "avg_distance double"))


def game_havoc_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game side: defensive havoc counts and rates."""
    return typed(OP.game_efficiency(read_plays(spark, data_dir)), cols(
        "game_id bigint, offense_play string, defense_play string, "
        "n_pass bigint, n_rush bigint, intercep bigint, pbreak bigint, "
        "tfl bigint, fumb bigint, db_havoc double, f7_havoc double, "
        "havoc_tot bigint, havoc double"))


def game_drive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game side: drive, touchdown, turnover, first-down, field
    position and penalty rates."""
    return typed(OP.game_efficiency(read_plays(spark, data_dir)), cols(
        "game_id bigint, offense_play string, defense_play string, n bigint, "
        "n_drive bigint, tds bigint, td_rate double, to_rate double, "
        "first_downs bigint, first_down_rate double, available_yards bigint, "
        "drive_yards bigint, available_yard_perc double, penalty bigint, "
        "penalty_rate double"))


def punt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game side: punts, summed punt score, summed punt EPA."""
    return typed(OP.punt_summary(read_plays(spark, data_dir)), cols(
        "game_id bigint, offense_play string, defense_play string, "
        "n_punts bigint, SHARP_RERUN_tot double, epa_punts double"))


def field_goal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game side: field-goal attempts, makes and expected makes."""
    return typed(OP.field_goal_summary(read_plays(spark, data_dir)), cols(
        "game_id bigint, offense_play string, defense_play string, "
        "n_fg_att bigint, n_fg_make bigint, exp_fg_make double"))


def special_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game side: punt and field-goal summaries, missing read as 0."""
    return typed(OP.special_teams(read_plays(spark, data_dir)), cols(
        "game_id bigint, offense_play string, defense_play string, "
        "n_punts bigint, SHARP_RERUN_tot double, epa_punts double, "
        "n_fg_att bigint, n_fg_make bigint, exp_fg_make double"))


def season_efficiency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37 metrics per season and offense and per season and defense.

    ``unit`` tells the grain (offense or defense) and ``team`` the team.
    Both grains roll up in one pass over one set of drive cells.
    """
    cells = OP.drive_cells(read_plays(spark, data_dir))
    return OP.season_units(cells).select("season", "unit", "team", *OP.METRICS)


def garbage_share_by_team_season(spark: SparkSession, data_dir: str
                                 ) -> DataFrame:
    """Per season and offense: how many scrimmage plays were garbage time."""
    cand = OP.candidate_plays(read_plays(spark, data_dir))
    agg = cand.groupBy(F.col("year").alias("season"), "offense_play").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.sum("garbage").alias("n_garbage"),
    )
    return typed(agg.withColumn("garbage_rate",
                                div("n_garbage", "n_candidates")), cols(
        "season int, offense_play string, n_candidates bigint, "
        "n_garbage bigint, garbage_rate double"))


HAVOC_TOP = 10


def havoc_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten defenses per season by havoc events per competitive play."""
    kept = OP.candidate_plays(read_plays(spark, data_dir)).where(
        F.col("garbage") == 0)
    events = sum(F.coalesce(F.col(c), F.lit(0))
                 for c in ("tfl", "fumb", "intercep", "pbreak"))
    per_team = kept.groupBy(F.col("year").alias("season"),
                            F.col("defense_play").alias("team")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(events).alias("havoc_events"),
    ).withColumn("havoc_rate", div("havoc_events", "n"))
    w = Window.partitionBy("season").orderBy(
        F.desc("havoc_rate"), F.desc("n"), F.asc("team"))
    ranked = per_team.withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= HAVOC_TOP)
    return typed(ranked, cols(
        "season int, rank int, team string, n bigint, havoc_events bigint, "
        "havoc_rate double"))


QUANTILE_ACCURACY = 10_000


def epa_quantiles_by_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of EPA per play for each
    offense and season (mergeable sketches, so hot offenses combine
    map-side)."""
    kept = OP.candidate_plays(read_plays(spark, data_dir)).where(
        (F.col("garbage") == 0) & F.col("EPA").isNotNull())
    agg = kept.groupBy(F.col("year").alias("season"), "offense_play").agg(
        F.count(F.lit(1)).alias("n_epa"),
        F.percentile_approx("EPA", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return typed(agg.withColumns({"p50": F.col("q")[0], "p90": F.col("q")[1]}),
                 cols("season int, offense_play string, n_epa bigint, "
                      "p50 double, p90 double"))


def repeated_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: how many play rows the feed sent more than once.

    The feed promises that rows sharing a ``play_id`` are exact copies, so
    distinct rows are distinct play ids; grouping on the id (not on every
    column) keeps the shuffle narrow.
    """
    plays = read_plays(spark, data_dir)
    per_row = plays.groupBy("year", "game_id", "play_id").agg(
        F.count(F.lit(1)).alias("copies"))
    agg = per_row.groupBy(F.col("year").alias("season")).agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct(F.when(F.col("copies") > 1, F.col("game_id")))
        .alias("n_games_affected"),
    ).withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
    return typed(agg, cols("season int, n_rows bigint, n_distinct bigint, "
                           "n_repeated bigint, n_games_affected bigint"))


def ingest_plays(plays: DataFrame) -> DataFrame:
    """Typed plays with NaN measures as NULL and ``season`` from ``year``."""
    return plays.withColumns({
        "EPA": nan_to_null("EPA"),
        "fg_make_prob": nan_to_null("fg_make_prob"),
        "SHARP_RERUN": nan_to_null("SHARP_RERUN"),
        "season": F.col("year"),
    })


def plays_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw play feed, clean NaN, add season, publish by season."""
    out = ingest_plays(read_plays(spark, data_dir))
    return publish(spark, out, "plays", partition_by="season", source=data_dir)


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected points by down, distance and field position, from which team
    scores next in the half."""
    return typed(SIT.expected_points(read_plays(spark, data_dir)), cols(
        "down int, distance_band string, field_zone int, n bigint, expected_points double"))


def fourth_down_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and team: how often it went for it on fourth down, and what its
    choices cost against the league's best in the same situation."""
    return typed(SIT.fourth_down_decisions(read_plays(spark, data_dir)), cols(
        "season int, team string, n_fourth bigint, n_go bigint, go_rate double, "
        "expected_go_rate double, epa_lost double"))


def win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home team's chance to win before every play, and how much the play
    changed it."""
    return typed(SIT.win_probability(read_plays(spark, data_dir), read_games(spark, data_dir)), cols(
        "play_id bigint, game_id bigint, season int, home_win_chance double, home_gain double"))


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rushing, passing and receiving totals per game and player."""
    return typed(BOX.player_box_scores(read_plays(spark, data_dir)), cols(
        "game_id bigint, team string, player string, carries bigint, rush_yards bigint, "
        "rush_tds bigint, attempts bigint, completions bigint, interceptions bigint, "
        "pass_yards bigint, pass_tds bigint, catches bigint, catch_yards bigint, catch_tds bigint"))
