"""Final scores: agreement between the feeds, and what scores tell about names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A final score on the rating pages, the row's team first.
SCORE = r"^([0-9]+)-([0-9]+)$"


def with_score(rows: DataFrame) -> DataFrame:
    """Rows whose final score is two whole numbers, read as ``own`` and ``other``."""
    points = lambda group: F.regexp_extract("final_score", SCORE, group).try_cast("long")
    return rows.where(F.col("final_score").rlike(SCORE)).withColumns({"own": points(1), "other": points(2)})


def reconcile(games: DataFrame, lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Whether quote feed and rating pages agree with each game's final score.

    ``quotes_agree`` and ``pages_agree`` are null where the source says nothing or
    the schedule has no score.  Several games can share a page row, so a team's
    rows agree if one of them does.
    """
    schedule = games.select("game_id", "season", "home_team", "away_team",
                            F.col("home_points").cast("long"), F.col("away_points").cast("long"))
    quoted = (lines.where("home_score is not null and away_score is not null")
              .groupBy("game_id", "home_score", "away_score").agg(F.lit(1).alias("seen")))
    home, away = F.col("home_points"), F.col("away_points")
    quotes = schedule.join(quoted, "game_id").groupBy("game_id").agg(
        F.every((F.col("home_score") == home) & (F.col("away_score") == away)).alias("quotes_agree"))
    team, own, other = F.col("team"), F.col("own"), F.col("other")
    right = (((team == F.col("home_team")) & (own == home) & (other == away))
             | ((team == F.col("away_team")) & (own == away) & (other == home)))
    pages = (with_score(ratings.where("game_id is not null")).select("game_id", "team", "own", "other")
             .join(schedule, "game_id").groupBy("game_id", "team").agg(F.some(F.coalesce(right, F.lit(False))).alias("right"))
             .groupBy("game_id").agg(F.every("right").alias("pages_agree")))
    scored = home.isNotNull() & away.isNotNull()
    quotes_agree, pages_agree = F.col("quotes_agree"), F.col("pages_agree")
    status = (F.when(~scored, "unscored").when(~quotes_agree | ~pages_agree, "conflict")
              .when(quotes_agree | pages_agree, "confirmed").otherwise("unconfirmed"))
    return schedule.join(quotes, "game_id", "left").join(pages, "game_id", "left").select(
        "game_id", "season", "home_points", "away_points", F.when(scored, quotes_agree).alias("quotes_agree"),
        F.when(scored, pages_agree).alias("pages_agree"), status.alias("status"))


def _both_sides(first: str, second: str, name: str, a: str, b: str) -> Column:
    side = lambda who, own, other: F.struct(F.col(who).alias(name), F.col(own).cast("long").alias("own"),
                                            F.col(other).cast("long").alias("other"))
    return F.inline(F.array(side(first, a, b), side(second, b, a)))


def match_names(sections: DataFrame, games: DataFrame) -> DataFrame:
    """The school that each name on the rating pages stands for, by its results.

    A name is sighted with a season and the points for and against it.  The school
    with most results like that is the one meant, unless several have as many.
    Sightings and results are made distinct first, so repeated pages and hot
    schools add nothing to the join.
    """
    sightings = (with_score(sections).select("season", _both_sides("team", "opponent", "name", "own", "other"))
                 .where("name is not null").distinct())
    results = (games.where("home_points is not null and away_points is not null")
               .select("season", _both_sides("home_team", "away_team", "school", "home_points", "away_points")).distinct())
    agree = sightings.join(results, ["season", "own", "other"]).groupBy("name", "school").agg(F.count("*").alias("n"))
    # One entry per school at most.
    ranked = agree.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("n", "school")), False).alias("by_n"))
    best, after = F.get("by_n", F.lit(0)), F.get("by_n", F.lit(1))
    zero = F.lit(0).cast("long")
    n_agree, n_next = F.coalesce(best["n"], zero), F.coalesce(after["n"], zero)
    return (sightings.groupBy("name").agg(F.count("*").alias("n_sightings")).join(ranked, "name", "left")
            .select("name", "n_sightings", F.when(n_agree > n_next, best["school"]).alias("school"),
                    n_agree.alias("n_agree"), n_next.alias("n_next")))
