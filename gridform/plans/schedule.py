"""Queries over the schedule and betting-quote feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.functions.nulls import div
from gridform.functions.numbers import decimal_text
from gridform.operators import schedule as OP
from gridform.plans.common import cols, typed
from gridform.sources.sinks import publish
from gridform.sources.tables import read_games, read_lines, read_plays, read_teams

GAME_INFO = cols(
    "season int, date date, day string, time string, week int, "
    "home_team string, away_team string, spread double, over_under double, "
    "game_id bigint, season_type string, neutral_site boolean, "
    "conference_game boolean, venue_id int, venue string, home_id int, "
    "home_conference string, home_pregame_elo bigint, "
    "home_postgame_elo bigint, away_id int, away_conference string, "
    "away_pregame_elo bigint, away_postgame_elo bigint, highlights string, "
    "notes string, home_rest int, away_rest int, start_date timestamp, "
    "home_score int, away_score int, provider string, "
    "formatted_spread string, spread_home_pos double, result int, "
    "home_bet string")

LINE_KEYS = ("game_id", "season", "week", "season_type")


def build_game_info(games: DataFrame, lines: DataFrame, teams: DataFrame
                    ) -> DataFrame:
    """Schedule with local kickoff, rest days, preferred line and spread
    settlement, for games with at least one FBS team."""
    enriched = OP.enrich_schedule(games)
    rest = OP.rest_days(games)
    kept = OP.division_filter(enriched.join(rest, "game_id", "left"), teams)
    settled = OP.settle_spread(kept, OP.preferred_line(lines, keys=LINE_KEYS), LINE_KEYS)
    return typed(settled.withColumn("start_date", F.col("kickoff")), GAME_INFO)


def game_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per game over all seasons (partitioned by season)."""
    out = build_game_info(read_games(spark, data_dir),
                          read_lines(spark, data_dir),
                          read_teams(spark, data_dir))
    return publish(spark, out, "game_info", partition_by="season", source=data_dir)


def lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote, with spread and total parsed to numbers."""
    return typed(OP.parse_lines(read_lines(spark, data_dir)), cols(
        "game_id bigint, line_seq int, season int, week int, "
        "season_type string, provider string, home_score int, "
        "away_score int, formatted_spread string, spread double, "
        "over_under double"))


def double_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per game, one per side, with margin and outcome."""
    return typed(OP.double_games(read_games(spark, data_dir)), cols(
        "game_id bigint, season int, week int, game_type string, "
        "team string, opp string, result bigint, outcome double"))


def preferred_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per game: best provider's quote and the highest total."""
    return typed(OP.preferred_line(read_lines(spark, data_dir)), cols(
        "game_id bigint, season int, week int, season_type string, "
        "provider string, spread double, formatted_spread string, "
        "home_score int, away_score int, over_under double"))


def enrich_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule with game type, location, margin and local kickoff."""
    return typed(OP.enrich_schedule(read_games(spark, data_dir)), cols(
        "game_id bigint, season int, week int, season_type string, "
        "game_type string, location string, result bigint, "
        "kickoff timestamp, date date, day string, time string"))


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of rest before each game for both teams."""
    games = read_games(spark, data_dir)
    out = games.select("game_id", "season", "home_team", "away_team").join(
        OP.rest_days(games), "game_id", "left")
    return typed(out, cols(
        "game_id bigint, season int, home_team string, away_team string, "
        "home_rest int, away_rest int"))


def division_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games with at least one FBS team and the non-FBS side flags."""
    return typed(OP.division_filter(read_games(spark, data_dir),
                                    read_teams(spark, data_dir)), cols(
        "game_id bigint, season int, home_team string, away_team string, "
        "fcs_h int, fcs_a int"))


def settle_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's preferred spread settled against the quote score."""
    out = OP.settle_spread(read_games(spark, data_dir),
                           OP.preferred_line(read_lines(spark, data_dir)))
    return typed(out, cols(
        "game_id bigint, home_score int, away_score int, spread double, "
        "result int, spread_home_pos double, home_bet string"))


def team_game_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per game: team, opponent, home or away."""
    return typed(OP.team_game_spine(read_games(spark, data_dir)), cols(
        "season int, week int, season_type string, game_id bigint, "
        "location string, team string, opponent string"))


def postseason_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model week: postseason games one after the latest week in the data."""
    return typed(OP.postseason_week(read_games(spark, data_dir)), cols(
        "game_id bigint, season int, season_type string, week int, "
        "model_week int"))


def provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and provider: games, distinct quotes and rows."""
    lines = read_lines(spark, data_dir)
    quotes = lines.groupBy("season", "provider", "game_id", "line_seq").agg(
        F.count(F.lit(1)).alias("rows"))
    agg = quotes.groupBy("season", "provider").agg(
        F.count_distinct("game_id").alias("n_games"),
        F.count(F.lit(1)).alias("n_quotes"),
        F.sum("rows").alias("n_rows"),
    )
    return typed(agg, cols("season int, provider string, n_games bigint, "
                           "n_quotes bigint, n_rows bigint"))


def ats_record_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Against-the-spread record per team and season."""
    settled = OP.settle_spread(read_games(spark, data_dir),
                               OP.preferred_line(read_lines(spark, data_dir)))
    swap = (F.when(F.col("home_bet") == "Win", "Lose")
            .when(F.col("home_bet") == "Lose", "Win").otherwise("Push"))
    sides = settled.select("season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_bet").alias("bet")),
        F.struct(F.col("away_team").alias("team"), swap.alias("bet")),
    )))
    agg = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("bet") == "Win", 1)).alias("wins"),
        F.count(F.when(F.col("bet") == "Lose", 1)).alias("losses"),
        F.count(F.when(F.col("bet") == "Push", 1)).alias("pushes"),
    ).withColumn("cover_rate", div("wins", F.col("wins") + F.col("losses")))
    return typed(agg, cols("season int, team string, games bigint, "
                           "wins bigint, losses bigint, pushes bigint, "
                           "cover_rate double"))


def home_margin_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-field edge per season and season type at non-neutral sites."""
    g = read_games(spark, data_dir).where(
        (~F.col("neutral_site")) & F.col("home_points").isNotNull()
        & F.col("away_points").isNotNull())
    margin = F.col("home_points") - F.col("away_points")
    agg = g.groupBy("season", "season_type").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.avg(margin).alias("avg_margin"),
        F.avg(F.when(margin > 0, 1.0).otherwise(0.0)).alias("home_win_share"),
    )
    return typed(agg, cols("season int, season_type string, n_games bigint, "
                           "avg_margin double, home_win_share double"))


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: games with plays and quotes, canceled games, and feed
    rows that point to no game.

    Each feed is scanned once and reduced to one row per game id with the
    seasons it names; one full outer join on ``game_id`` lines them up with
    the schedule, and every joined row contributes its counts to its
    season(s) in a single aggregation.
    """
    games = read_games(spark, data_dir).select(
        "game_id", "season",
        (F.col("home_points").isNull() | F.col("away_points").isNull()).alias("no_score"))
    play_ids = read_plays(spark, data_dir).groupBy("game_id").agg(
        F.collect_set("year").alias("play_seasons"))
    quote_ids = read_lines(spark, data_dir).groupBy("game_id").agg(
        F.collect_set("season").alias("quote_seasons"))
    joined = (games.join(play_ids, "game_id", "full")
              .join(quote_ids, "game_id", "full"))
    scheduled = F.col("season").isNotNull()

    def part(season, games_n, no_score, plays_n, quotes_n, orphan_p, orphan_q):
        return F.struct(season.cast("int").alias("s"), games_n.alias("g"),
                        no_score.alias("ns"), plays_n.alias("wp"), quotes_n.alias("wq"),
                        orphan_p.alias("op"), orphan_q.alias("oq"))

    zero, one = F.lit(0), F.lit(1)
    own = F.when(scheduled, F.array(part(
        F.col("season"), one, F.col("no_score").cast("int"),
        F.col("play_seasons").isNotNull().cast("int"),
        F.col("quote_seasons").isNotNull().cast("int"), zero, zero)))
    orphan_plays = F.when(~scheduled & F.col("play_seasons").isNotNull(), F.transform(
        "play_seasons", lambda y: part(y, zero, zero, zero, zero, one, zero)))
    orphan_quotes = F.when(~scheduled & F.col("quote_seasons").isNotNull(), F.transform(
        "quote_seasons", lambda y: part(y, zero, zero, zero, zero, zero, one)))
    empty = F.array().cast(
        "array<struct<s:int,g:int,ns:int,wp:int,wq:int,op:int,oq:int>>")
    rows = joined.select(F.inline(F.concat(
        F.coalesce(own, empty), F.coalesce(orphan_plays, empty),
        F.coalesce(orphan_quotes, empty))))
    agg = rows.groupBy(F.col("s").alias("season")).agg(
        F.sum("g").alias("n_games"), F.sum("ns").alias("n_no_score"),
        F.sum("wp").alias("n_with_plays"), F.sum("wq").alias("n_with_quotes"),
        F.sum("op").alias("orphan_play_games"), F.sum("oq").alias("orphan_quote_games"),
    ).where(F.col("n_games") > 0)
    return typed(agg, cols(
        "season int, n_games bigint, n_no_score bigint, n_with_plays bigint, "
        "n_with_quotes bigint, orphan_play_games bigint, "
        "orphan_quote_games bigint"))


def spread_error_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the preferred spread predicted the final margin, per season
    and season type.

    Over games with a parsable preferred spread and both quote-feed
    scores: ``error`` = home margin + spread (0 when the line was exact),
    its mean (bias), mean absolute and root-mean-square values, and the
    shares of home covers, home losses against the spread and pushes.
    """
    settled = OP.settle_spread(read_games(spark, data_dir),
                               OP.preferred_line(read_lines(spark, data_dir)))
    priced = settled.where(F.col("spread").isNotNull() & F.col("home_score").isNotNull()
                           & F.col("away_score").isNotNull())
    err = F.col("home_score") - F.col("away_score") + F.col("spread")
    agg = priced.groupBy("season", "season_type").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("home_bet") == "Win", 1.0).otherwise(0.0)).alias("home_cover_share"),
        F.avg(F.when(F.col("home_bet") == "Lose", 1.0).otherwise(0.0)).alias("home_loss_share"),
        F.avg(F.when(F.col("home_bet") == "Push", 1.0).otherwise(0.0)).alias("push_share"),
    )
    return typed(agg, cols(
        "season int, season_type string, n_games bigint, mean_error double, "
        "mean_abs_error double, rmse double, home_cover_share double, "
        "home_loss_share double, push_share double"))


def line_movement_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far spreads and totals moved from open to close, per season and
    provider.

    Distinct quotes (repeated rows count once) whose opening and closing
    spread both parse: ``n_spreads``, mean absolute move, share that moved,
    and share that moved toward the home side (the spread fell).  Totals
    likewise with ``n_totals`` and their mean absolute move.
    """
    lines = read_lines(spark, data_dir).dropDuplicates(["game_id", "line_seq"])
    moves = lines.select(
        "season", "provider",
        (decimal_text("spread") - decimal_text("spread_open")).alias("d_spread"),
        (decimal_text("over_under") - decimal_text("over_under_open")).alias("d_total"))
    agg = moves.groupBy("season", "provider").agg(
        F.count("d_spread").alias("n_spreads"),
        F.avg(F.abs("d_spread")).alias("mean_abs_spread_move"),
        F.avg(F.when(F.col("d_spread").isNotNull(),
                     F.when(F.col("d_spread") != 0, 1.0).otherwise(0.0))).alias("moved_share"),
        F.avg(F.when(F.col("d_spread").isNotNull(),
                     F.when(F.col("d_spread") < 0, 1.0).otherwise(0.0))).alias("toward_home_share"),
        F.count("d_total").alias("n_totals"),
        F.avg(F.abs("d_total")).alias("mean_abs_total_move"),
    )
    return typed(agg, cols(
        "season int, provider string, n_spreads bigint, "
        "mean_abs_spread_move double, moved_share double, "
        "toward_home_share double, n_totals bigint, mean_abs_total_move double"))
