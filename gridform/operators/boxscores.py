"""Box scores read from play descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.functions.numbers import strip_ws
from gridform.operators.situations import once_per_game

# How the text of each kind of play starts.  Names are the shortest text that
# fits; the first form that fits counts.
RUN = r"(?s)^(.*?) run for "
RUN_SCORE = r"(?s)^(.*?) -?[0-9]+ Yd Run"
CATCH = r"(?s)^(.*?) pass complete to (.*?) for "
CATCH_SCORE = r"(?s)^(.*?) -?[0-9]+ Yd pass from (.*?) \("
INCOMPLETE = r"(?s)^(.*?) pass incomplete"
INTERCEPTED = r"(?s)^(.*?) pass intercepted"

# Form, kind of play, and the groups naming the player in the lead and the catcher.
FORMS = ((RUN, "run", 1, None), (RUN_SCORE, "run", 1, None), (CATCH, "catch", 1, 2),
         (CATCH_SCORE, "catch", 2, 1), (INCOMPLETE, "incomplete", 1, None),
         (INTERCEPTED, "intercepted", 1, None))


def roles(text: Column) -> Column:
    """Struct of ``kind``, ``lead`` (runner or passer) and ``catcher``; null for
    texts of no known form."""
    def name(form: str, group: int | None) -> Column:
        return F.lit(None).cast("string") if group is None else strip_ws(F.regexp_extract(text, form, group))

    return F.coalesce(*[
        F.when(text.rlike(form), F.struct(F.lit(kind).alias("kind"), name(form, lead).alias("lead"),
                                          name(form, catcher).alias("catcher")))
        for form, kind, lead, catcher in FORMS])


def player_box_scores(plays: DataFrame) -> DataFrame:
    """Rushing, passing and receiving totals per game, team and player."""
    rows = once_per_game(plays.select(
        "game_id", "play_id", F.col("offense_play").alias("team"), roles(F.col("play_text")).alias("role"),
        F.coalesce("yards_gained", F.lit(0)).alias("yards"), F.coalesce("td_play", F.lit(0)).alias("tds"))
        .where("role is not null"), plays)
    kind = F.col("role.kind")
    part = lambda player, what: F.struct(player.alias("player"), what.alias("what"))
    parts = F.array(part(F.col("role.lead"), kind),
                    part(F.col("role.catcher"), F.when(kind == "catch", "caught")))
    players = rows.select("game_id", "team", "yards", "tds", F.inline(parts)).where("what is not null")
    what = F.col("what")

    def count(test: Column, name: str) -> Column:
        return F.count(F.when(test, 1)).alias(name)

    def totals(test: Column, name: str) -> list[Column]:
        return [F.sum(F.when(test, F.col(c)).otherwise(0)).alias(f"{name}_{c}") for c in ("yards", "tds")]

    run, thrown, caught = what == "run", what == "catch", what == "caught"
    return players.groupBy("game_id", "team", "player").agg(
        count(run, "carries"), *totals(run, "rush"),
        count(what.isin("catch", "incomplete", "intercepted"), "attempts"), count(thrown, "completions"),
        count(what == "intercepted", "interceptions"), *totals(thrown, "pass"),
        count(caught, "catches"), *totals(caught, "catch"))
