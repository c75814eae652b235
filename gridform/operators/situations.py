"""What plays are worth in their situation: expected points, fourth-down choices
and win probability.

The plays feed may send rows twice.  Each operator deals its plays by game once,
drops the repeats there, and keeps working on that partitioning.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.nulls import div, nan_to_null
from gridform.session import materialize

#: Points of a drive's result for its offense; any other result scores nothing.
DRIVE_POINTS = {"TD": 7, "FG": 3, "SAFETY": -2}
#: Home leads beyond this count as this.
LARGEST_LEAD = 28
#: Plays of the feed for one task, on average at most.
TASK_PLAYS = 250_000


def once_per_game(rows: DataFrame, plays: DataFrame) -> DataFrame:
    """Distinct plays of ``rows``, with all plays of a game in one partition.

    The number of partitions follows from the length of ``plays``, the feed that
    the rows come from: a task's memory stays the same however long the feed is.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, ceil(plays.count() / TASK_PLAYS))
    return rows.repartition(parts, "game_id").dropDuplicates(["game_id", "play_id"])


def band(value: Column, tops: tuple[int, ...], names: tuple[str, ...]) -> Column:
    """Name of the first band whose top a value does not pass; the last name above all."""
    return F.coalesce(*[F.when(value <= top, name) for top, name in zip(tops, names)], F.lit(names[-1]))


def field_zone() -> Column:
    """Tens of yards to the goal line, rounded up."""
    return F.ceil(F.col("yards_to_goal") / 10).cast("int")


def is_field_goal() -> Column:
    return F.col("play_type").contains("Field Goal")


def half_of(period: Column) -> Column:
    """1 or 2; overtime belongs to no half."""
    return F.when(period.isin(1, 2), 1).when(period.isin(3, 4), 2)


def expected_points(plays: DataFrame) -> DataFrame:
    """Mean points of the next score of the half, by down, distance and field zone.

    Plays are gathered into their drives.  The scoring drives of a game, a few
    dozen at most, then tell every play what came next: the first one from its own
    drive on within its half, counted against the offense if the other team scored.
    """
    worth = F.coalesce(*[F.when(F.col("last.drive_result") == result, points)
                         for result, points in DRIVE_POINTS.items()])
    counts = F.coalesce(
        (F.col("kickoff_play") == 0) & ((F.col("rush") + F.col("pass") + F.col("punt") == 1) | is_field_goal())
        & F.col("down").isNotNull() & F.col("distance").isNotNull() & F.col("yards_to_goal").isNotNull()
        & half_of(F.col("period")).isNotNull(), F.lit(False))
    row = F.struct("offense_play", "drive_number", half_of(F.col("period")).alias("half"), "down",
                   band(F.col("distance"), (3, 6, 9), ("1-3", "4-6", "7-9", "10+")).alias("distance_band"),
                   field_zone().alias("field_zone"))
    slim = plays.select("game_id", "drive_id", "play_id", "play_number", "drive_number", "offense_play", "period",
                        "drive_result", F.when(counts, row).alias("row"))
    drives = (once_per_game(slim, plays).groupBy("game_id", "drive_id").agg(
        F.max(F.struct("play_number", "play_id", "drive_number", "offense_play", "period", "drive_result")).alias("last"),
        F.collect_list("row").alias("rows")))
    score = F.struct(F.col("last.drive_number").alias("number"), "drive_id", half_of(F.col("last.period")).alias("half"),
                     F.col("last.offense_play").alias("offense"), worth.alias("worth"))
    game = Window.partitionBy("game_id")
    later = lambda row: F.get(F.filter("scores", lambda s: (s["half"] == row["half"])
                                       & (s["number"] >= row["drive_number"])), F.lit(0))
    points = F.when(F.col("next").isNull(), 0).when(
        F.col("next.offense") == F.col("row.offense_play"), F.col("next.worth")).otherwise(-F.col("next.worth"))
    return (drives.withColumn("scores", F.array_sort(F.collect_list(F.when(worth.isNotNull(), score)).over(game)))
            .select("scores", F.explode("rows").alias("row"))
            .select("row", later(F.col("row")).alias("next"))
            .groupBy("row.down", "row.distance_band", "row.field_zone")
            .agg(F.count("*").alias("n"), F.avg(points).alias("expected_points")))


def fourth_down_decisions(plays: DataFrame) -> DataFrame:
    """How often each team went for it on fourth down, and what its choices cost.

    A choice is valued by its mean EPA in the same situation over all teams and
    seasons.  Plays are reduced to one cell per team, season, situation and choice
    before the league's values are looked up.
    """
    choice = (F.when(F.col("rush") + F.col("pass") == 1, "go").when(F.col("punt") == 1, "punt")
              .when(is_field_goal(), "kick"))
    situation = ["to_go", "field_zone"]
    rows = once_per_game(plays.where("down = 4 and distance is not null and yards_to_goal is not null").select(
        "game_id", "play_id", F.col("year").alias("season"), F.col("offense_play").alias("team"),
        band(F.col("distance"), (1, 3, 6), ("1", "2-3", "4-6", "7+")).alias("to_go"),
        field_zone().alias("field_zone"), choice.alias("choice"), nan_to_null("EPA").alias("epa"))
        .where("choice is not null"), plays)
    cells = materialize(rows.groupBy("season", "team", *situation, "choice").agg(
        F.count("*").alias("n"), F.sum("epa").alias("epa"), F.count("epa").alias("n_epa")))
    values = cells.groupBy(*situation, "choice").agg(
        F.sum("n").alias("made"), div(F.sum("epa"), F.sum("n_epa")).alias("value"))
    league = values.groupBy(*situation).agg(
        F.max("value").alias("best"),
        (F.sum(F.when(F.col("choice") == "go", F.col("made")).otherwise(0)) / F.sum("made")).alias("go_share"))
    known = (cells.join(values.drop("made"), [*situation, "choice"]).join(league, situation))
    n, valued = F.col("n"), F.when(F.col("value").isNotNull(), F.col("n"))
    went = F.sum(F.when(F.col("choice") == "go", n).otherwise(0))
    return known.groupBy("season", "team").agg(
        F.sum(n).alias("n_fourth"), went.alias("n_go"), (went / F.sum(n)).alias("go_rate"),
        (F.sum(n * F.col("go_share")) / F.sum(n)).alias("expected_go_rate"),
        div(F.sum(valued * (F.col("best") - F.col("value"))), F.sum(valued)).alias("epa_lost"))


def win_probability(plays: DataFrame, games: DataFrame) -> DataFrame:
    """The home team's chance to win before every play, and what the play changed.

    The chance is how often home teams of other seasons won from the same period,
    lead and possession, with one win and one loss added.  Outcomes are counted
    per season and situation; a season's own counts are taken off the total.
    """
    home = F.col("offense_play") == F.col("home_team")
    decided = games.where("home_points <> away_points").select(
        "game_id", "season", "home_team", (F.col("home_points") > F.col("away_points")).cast("int").alias("won"))
    lead = F.greatest(F.least(F.when(home, F.col("score_diff")).otherwise(-F.col("score_diff")),
                              F.lit(LARGEST_LEAD)), F.lit(-LARGEST_LEAD))
    situation = F.struct(F.least("period", F.lit(5)).alias("period"), lead.alias("lead"), home.alias("home"))
    rows = once_per_game(plays.where("score_diff is not null").select(
        "game_id", "play_id", "drive_number", "play_number", "period", "score_diff", "offense_play"), plays)
    order = Window.partitionBy("game_id").orderBy("drive_number", "play_number", "play_id")
    # Stored: counted from and looked up in.
    rows = materialize(rows.join(decided, "game_id").withColumn("now", situation)
                       .withColumn("next", F.lead("now").over(order))
                       .select("play_id", "game_id", "season", "won", "now", "next"))
    counts = rows.groupBy("season", "now").agg(F.count("*").alias("n"), F.sum("won").alias("w"))
    total = counts.groupBy("now").agg(F.sum("n").alias("all_n"), F.sum("w").alias("all_w"))
    # One row per season and situation, 570 situations at most.
    chances = (counts.join(total, "now").select(
        "season", "now", ((F.col("all_w") - F.col("w") + 1) / (F.col("all_n") - F.col("n") + 2)).alias("chance")))
    after = chances.select("season", F.col("now").alias("next"), F.col("chance").alias("next_chance"))
    return (rows.join(F.broadcast(chances), ["season", "now"]).join(F.broadcast(after), ["season", "next"], "left")
            .select("play_id", "game_id", "season", F.col("chance").alias("home_win_chance"),
                    (F.coalesce("next_chance", F.col("won").cast("double")) - F.col("chance")).alias("home_gain")))
