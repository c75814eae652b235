"""Schedule and betting-line operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.clock import (DEFAULT_OFFSET_HOURS, kickoff_instant,
                                      local_clock, local_date, local_weekday)
from gridform.functions.numbers import category_rank, decimal_text

# Betting providers in order of preference; any other provider ranks last.
PREFERRED_PROVIDERS = (
    "consensus",
    "teamrankings",
    "numberfire",
    "Caesars",
    "Caesars (Pennsylvania)",
    "William Hill (New Jersey)",
    "SugarHouse",
    "Bovada",
)

DEFAULT_REST_DAYS = 7


def game_type(season_type: Column | str = "season_type") -> Column:
    c = F.col(season_type) if isinstance(season_type, str) else season_type
    return F.when(c == "regular", "REG").otherwise("BOWL")


def outcome(result: Column) -> Column:
    """1 for a win, 0 for a loss, 0.5 for a tie, NULL when unknown."""
    return (F.when(result > 0, 1.0).when(result < 0, 0.0)
            .when(result == 0, 0.5))


def double_games(games: DataFrame) -> DataFrame:
    """One row per game and side with the side's margin and outcome."""
    def side(team, opp, sign):
        return F.struct(
            F.col("game_id").alias("game_id"), F.col("season").alias("season"),
            F.col("week").alias("week"), game_type().alias("game_type"),
            F.col(team).alias("team"), F.col(opp).alias("opp"),
            (sign * (F.col("home_points") - F.col("away_points"))).alias("result"),
        )
    sides = games.select(F.inline(F.array(
        side("away_team", "home_team", F.lit(-1)),
        side("home_team", "away_team", F.lit(1)))))
    return sides.withColumn("outcome", outcome(F.col("result")))


def enrich_schedule(games: DataFrame,
                    offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Game type, location, home margin and local kickoff parts."""
    kickoff = kickoff_instant("start_date", offset_hours)
    return games.withColumns({
        "game_type": game_type(),
        "location": F.when(F.col("neutral_site"), "Neutral").otherwise("Home"),
        "result": F.col("home_points") - F.col("away_points"),
        "kickoff": kickoff,
    }).withColumns({
        "date": local_date("kickoff"),
        "day": local_weekday("kickoff"),
        "time": local_clock("kickoff"),
    })


def team_entries(games: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS
                 ) -> DataFrame:
    """Two entries per game (home and away) with the local game date."""
    kickoff = kickoff_instant("start_date", offset_hours)
    return games.select(
        "game_id", "season", local_date(kickoff).alias("date"),
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team")),
            F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team")),
        )),
    )


def rest_days(games: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS,
              default: int = DEFAULT_REST_DAYS) -> DataFrame:
    """Days since each team's previous game of the season, per game.

    The ordering window runs over a team's distinct game dates (at most one
    row per day), not over its games, so a school that plays a large share
    of all games never concentrates them in one window partition.  Games
    sharing a date with an earlier ``game_id`` get 0; a team's first date,
    or a game without a date, gets ``default``.
    """
    entries = team_entries(games, offset_hours)
    dates = (entries.where(F.col("date").isNotNull())
             .groupBy("season", "team", "date")
             .agg(F.min("game_id").alias("first_game")))
    w = Window.partitionBy("season", "team").orderBy("date")
    dates = dates.withColumn("prev_date", F.lag("date").over(w))
    rest = (
        F.when(F.col("date").isNull(), F.lit(default))
        .when(F.col("game_id") != F.col("first_game"), F.lit(0))
        .otherwise(F.coalesce(F.datediff("date", "prev_date"), F.lit(default)))
    )
    with_rest = (entries.join(dates, ["season", "team", "date"], "left")
                 .withColumn("rest", rest.cast("int")))
    return with_rest.groupBy("game_id").agg(
        F.max(F.when(F.col("side") == "home", F.col("rest"))).alias("home_rest"),
        F.max(F.when(F.col("side") == "away", F.col("rest"))).alias("away_rest"),
    )


def fbs_schools(teams: DataFrame) -> DataFrame:
    """Distinct school names of the FBS division (a small dimension)."""
    return (teams.where(F.col("division") == "FBS")
            .select("school").distinct())


def division_flags(games: DataFrame, teams: DataFrame) -> DataFrame:
    """``fcs_h`` / ``fcs_a``: 0 when the side's team is FBS, else 1."""
    fbs = fbs_schools(teams)
    home = fbs.select(F.col("school").alias("home_team"),
                      F.lit(0).alias("fcs_h"))
    away = fbs.select(F.col("school").alias("away_team"),
                      F.lit(0).alias("fcs_a"))
    return (games.join(home, "home_team", "left")
            .join(away, "away_team", "left")
            .withColumns({"fcs_h": F.coalesce("fcs_h", F.lit(1)),
                          "fcs_a": F.coalesce("fcs_a", F.lit(1))}))


def division_filter(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Games with at least one FBS team, with the two division flags."""
    return division_flags(games, teams).where(
        (F.col("fcs_h") == 0) | (F.col("fcs_a") == 0))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Quotes with ``spread`` and ``over_under`` read as numbers."""
    return lines.withColumns({
        "spread": decimal_text("spread"),
        "over_under": decimal_text("over_under"),
    })


def preferred_line(lines: DataFrame, providers=PREFERRED_PROVIDERS,
                   keys=("game_id",)) -> DataFrame:
    """One quote per game: the best-ranked provider (ties by ``line_seq``),
    with the game's highest parsable total from any quote.

    One aggregation on the game's ``keys`` with ``min_by`` over the rank; no
    window over the quote feed.  With season, week and season type among the
    keys, a quote that names another week never stands for the game.
    """
    parsed = parse_lines(lines)
    last = len(providers) + 1
    rank = category_rank("provider", providers, missing_rank=last)
    pick = F.struct(
        F.col("season"), F.col("week"), F.col("season_type"),
        F.when(rank < last, F.col("provider")).alias("provider"),
        F.col("spread"), F.col("formatted_spread"),
        F.col("home_score"), F.col("away_score"),
    )
    agg = parsed.groupBy(*keys).agg(
        F.min_by(pick, F.struct(rank, F.col("line_seq"))).alias("q"),
        F.max("over_under").alias("over_under"),
    )
    # Keys are taken as grouped: Spark then knows that they are distinct, and
    # drops the join where nothing else of the line is used.
    return agg.select(
        *[agg[c] if c in keys else F.col(f"q.{c}") for c in ("game_id", "season", "week", "season_type")], "q.provider",
        "q.spread", "q.formatted_spread", "q.home_score", "q.away_score",
        "over_under",
    )


def home_bet(home_score: Column, away_score: Column, spread: Column,
             null_when_unsettled: bool = False) -> Column:
    """Win, Lose or Push for the home side.

    Unknown operands push, or give NULL with ``null_when_unsettled``.
    """
    adj = home_score + spread
    bet = F.when(adj > away_score, "Win").when(adj < away_score, "Lose")
    if null_when_unsettled:
        return bet.when(adj == away_score, "Push")
    return bet.otherwise("Push")


def settle_spread(games: DataFrame, preferred: DataFrame,
                  keys=("game_id",), null_when_unsettled: bool = False) -> DataFrame:
    """Every game with its preferred line settled against the quote score."""
    line = preferred.select(*keys, "spread", "home_score", "away_score",
                            "provider", "formatted_spread", "over_under")
    g = games.drop("home_score", "away_score", "spread", "provider",
                   "formatted_spread", "over_under")
    out = g.join(line, list(keys), "left")
    return out.withColumns({
        "result": F.col("home_score") - F.col("away_score"),
        "spread_home_pos": -F.col("spread"),
        "home_bet": home_bet(F.col("home_score"), F.col("away_score"),
                             F.col("spread"), null_when_unsettled),
    })


def team_game_spine(games: DataFrame) -> DataFrame:
    """Two rows per game: team, opponent and home/away role."""
    def side(loc, team, opp):
        return F.struct(F.lit(loc).alias("location"),
                        F.col(team).alias("team"), F.col(opp).alias("opponent"))
    spine = games.select(
        "season", "week", "season_type", "game_id",
        F.inline(F.array(side("home", "home_team", "away_team"),
                         side("away", "away_team", "home_team"))))
    return spine.where(F.col("team") != F.col("opponent"))


def table_max(df: DataFrame, column: str, alias: str) -> DataFrame:
    """A one-row table holding a column's maximum (safe to broadcast)."""
    return F.broadcast(df.agg(F.max(column).alias(alias)))


def postseason_week(df: DataFrame, max_source: DataFrame | None = None,
                    week: str = "week", season_type: str = "season_type"
                    ) -> DataFrame:
    """``model_week``: the week for regular games, else one after the
    largest week of ``max_source`` (all seasons together)."""
    src = df if max_source is None else max_source
    top = table_max(src, week, "_max_week")
    return df.crossJoin(top).withColumn(
        "model_week",
        F.when(F.col(season_type) == "regular", F.col(week))
        .otherwise(F.col("_max_week") + 1).cast("int"),
    ).drop("_max_week")
