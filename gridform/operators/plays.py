"""Play-level operators: flags, competitive plays, efficiency roll-ups and
special-teams summaries.

Every roll-up is two hash aggregations.  Competitive plays are first reduced
to *drive cells*, one row per (season, game, offense, defense, drive), which
Spark combines map-side before the shuffle.  The cells carry the drive's
first competitive play (``min_by`` on the play order), so a drive's start,
end and touchdown are credited once without a window over the plays.  The
game, season-offense and season-defense grains all roll up from the same
cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions import flags as FL
from gridform.functions.nulls import div, flag, if_else, nan_to_null

GAME_SIDE = ("game_id", "offense_play", "defense_play")

# The 37 efficiency metrics, in published order.
METRICS = (
    "n", "EPA_tot", "EPApp", "EPA_rush_tot", "EPA_pass_tot", "EPApp_rush",
    "EPApp_pass", "explosiveness", "success", "sr", "success_pass", "n_pass",
    "sr_pass", "success_rush", "n_rush", "sr_rush", "db_havoc", "f7_havoc",
    "havoc", "havoc_tot", "n_drive", "tds", "td_rate", "to_rate",
    "first_downs", "first_down_rate", "yards", "ypp", "avg_distance",
    "available_yards", "drive_yards", "available_yard_perc", "penalty",
    "penalty_rate", "garbage_rate", "n_garbage", "exp_EPA_tot",
)

# Havoc counts kept beside the metrics for the havoc reports.
HAVOC_PARTS = ("intercep", "pbreak", "tfl", "fumb")

SPECIAL_TEAMS = ("n_punts", "SHARP_RERUN_tot", "epa_punts", "n_fg_att",
                 "n_fg_make", "exp_fg_make")


def play_order() -> Column:
    """Place of a play in its game, by drive, play number and play id.

    One number, so that Spark can aggregate by hash: it would sort the plays
    for a struct.  The three parts are not negative; a missing one comes first.
    """
    def part(name: str) -> Column:
        return F.coalesce(F.col(name).cast("decimal(20,0)") + 1, F.lit(0)).cast("decimal(38,0)")

    number = (part("drive_number") * F.lit(2 ** 31 + 1) + part("play_number")).cast("decimal(38,0)")
    return (number * F.lit(2 ** 62) * 2 + part("play_id")).cast("decimal(38,0)")


def is_candidate() -> Column:
    """Scrimmage plays that are not kickoffs."""
    return (F.col("kickoff_play") == 0) & ((F.col("rush") + F.col("pass")) == 1)


def is_competitive() -> Column:
    """Scrimmage plays outside garbage time."""
    return is_candidate() & (FL.garbage() == 0)


def play_flags(plays: DataFrame) -> DataFrame:
    """Add garbage, success, pass/rush splits, havoc and first-down flags.

    ``EPA`` is re-read with NaN as NULL.
    """
    epa = nan_to_null("EPA")
    is_pass, is_rush = F.col("pass") == 1, F.col("rush") == 1
    return (
        plays.withColumn("EPA", epa)
        .withColumn("garbage", FL.garbage())
        .withColumn("success", FL.success())
        .withColumns({
            "success_pass": F.when(is_pass, F.col("success")),
            "success_rush": F.when(is_rush, F.col("success")),
            "EPA_pass": F.when(is_pass, F.col("EPA")),
            "EPA_rush": F.when(is_rush, F.col("EPA")),
            "tfl": flag(F.col("yards_gained") < 0),
            "fumb": F.col("fumble_vec"),
            "intercep": flag(F.col("play_type").contains("Inte")),
            "pbreak": flag(F.col("play_text").contains("broke")),
            "first_down": F.col("firstD_by_yards"),
        })
    )


def candidate_plays(plays: DataFrame) -> DataFrame:
    """Flagged scrimmage plays, garbage-time plays included."""
    return play_flags(plays.where(is_candidate()))


def competitive_plays(plays: DataFrame, keys=GAME_SIDE) -> DataFrame:
    """Non-garbage scrimmage plays with their group's garbage share and count.

    A group whose candidates are all garbage yields no row.  Groups within
    one game are small, so the shares come from a window over each group in
    the same pass; wider groups (a team's season) aggregate the shares and
    join them back instead, so a busy team never fills one window.
    """
    cand = candidate_plays(plays)
    if "game_id" in keys:
        w = Window.partitionBy(*keys)
        return cand.withColumns({
            "garbage_rate": F.avg("garbage").over(w),
            "n_garbage": F.sum("garbage").over(w),
        }).where(F.col("garbage") == 0)
    shares = cand.groupBy(*keys).agg(
        F.avg("garbage").alias("garbage_rate"),
        F.sum("garbage").alias("n_garbage"),
    )
    return cand.where(F.col("garbage") == 0).join(shares, list(keys), "inner")


# Values of a drive's first competitive play.
_FIRST = ("first_start", "first_end", "first_td")

_STRICT = ("intercep", "pbreak", "tfl", "fumb", "turnover", "first_down",
           "yards_gained")


def drive_cells(plays: DataFrame, special: bool = False) -> DataFrame:
    """Reduce scrimmage plays to one row per season, game side and drive.

    Counts and sums cover the non-garbage plays; ``n_cand`` and
    ``n_garbage`` count all candidates so that garbage shares stay exact.
    With ``special`` every play is read (not only scrimmage plays) and the
    cells also carry punt and field-goal sums, so one scan of the plays
    serves both the efficiency metrics and special teams.
    """
    if special:
        cand = play_flags(plays).withColumn("season", F.col("year"))
        is_cand = is_candidate()
    else:
        cand = candidate_plays(plays).withColumn("season", F.col("year"))
        is_cand = F.lit(True)
    kept = is_cand & (F.col("garbage") == 0)

    def k(c):
        return F.when(kept, c)

    epa = F.col("EPA")
    cand = cand.withColumns({
        "_order": F.when(kept, play_order()),
        "first_start": F.col("drive_start_yards_to_goal"),
        "first_end": F.col("drive_end_yards_to_goal"),
        "first_td": if_else(F.col("drive_result") == "TD", 1, 0),
    })
    aggs = [
        F.count(F.when(is_cand, 1)).alias("n_cand"),
        F.sum(F.when(is_cand, F.col("garbage"))).alias("n_garbage"),
        F.count(k(F.lit(1))).alias("n"),
        F.min(k(F.col("week"))).alias("week"),
        F.sum(k(epa)).alias("epa_sum"),
        F.count(k(epa)).alias("epa_cnt"),
        F.sum(k(F.col("EPA_rush"))).alias("epa_rush_sum"),
        F.count(k(F.col("EPA_rush"))).alias("epa_rush_cnt"),
        F.sum(k(F.col("EPA_pass"))).alias("epa_pass_sum"),
        F.count(k(F.col("EPA_pass"))).alias("epa_pass_cnt"),
        F.sum(k(F.when(F.col("success") == 1, epa))).alias("expl_sum"),
        F.count(k(F.when(F.col("success") == 1, epa))).alias("expl_cnt"),
        F.sum(k(F.when(epa > 0, epa))).alias("pos_sum"),
        F.count(k(F.when(epa > 0, epa))).alias("pos_cnt"),
        F.sum(k(F.col("success"))).alias("success"),
        F.sum(k(F.col("success_pass"))).alias("success_pass"),
        F.sum(k(F.col("success_rush"))).alias("success_rush"),
        F.sum(k(F.col("pass"))).alias("n_pass"),
        F.sum(k(F.col("rush"))).alias("n_rush"),
        F.sum(k(F.col("td_play"))).alias("tds"),
        F.sum(k(F.col("penalty_flag"))).alias("penalty"),
        F.sum(k(F.col("distance"))).alias("distance_sum"),
        F.count(k(F.col("distance"))).alias("distance_cnt"),
        F.min("_order").alias("first_ord"),
        *[F.min_by(c, "_order").alias(c) for c in _FIRST],
    ]
    for c in _STRICT:
        aggs.append(F.sum(k(F.col(c))).alias(f"{c}_sum"))
        aggs.append(F.count(k(F.when(F.col(c).isNull(), 1))).alias(f"{c}_nulls"))
    if special:
        punt, fg = F.col("punt") == 1, _fg_row()
        prob = nan_to_null("fg_make_prob")
        aggs += [
            F.count(F.when(punt, 1)).alias("st_punts"),
            F.sum(F.when(punt, nan_to_null("SHARP_RERUN"))).alias("st_sharp"),
            F.sum(F.when(punt, F.col("EPA"))).alias("st_epa"),
            F.count(F.when(fg, 1)).alias("st_fg_att"),
            F.count(F.when(fg & F.col("play_type").contains("Good"), 1)).alias("st_fg_make"),
            F.sum(F.when(fg, prob)).alias("st_prob"),
            F.count(F.when(fg & prob.isNull(), 1)).alias("st_prob_nulls"),
        ]
    return cand.groupBy("season", *GAME_SIDE, "drive_id").agg(*aggs)


_ADDITIVE = (
    "n_cand", "n_garbage", "n", "epa_sum", "epa_cnt", "epa_rush_sum",
    "epa_rush_cnt", "epa_pass_sum", "epa_pass_cnt", "expl_sum", "expl_cnt",
    "pos_sum", "pos_cnt", "success", "success_pass", "success_rush",
    "n_pass", "n_rush", "tds", "penalty", "distance_sum", "distance_cnt",
) + tuple(f"{c}_{s}" for c in _STRICT for s in ("sum", "nulls"))


def merge_cells(cells: DataFrame, keys) -> DataFrame:
    """Combine drive cells to one row per ``keys`` and drive.

    The first play of the merged drive is the earliest among the cells.
    """
    return cells.groupBy(*keys, "drive_id").agg(
        *[F.sum(c).alias(c) for c in _ADDITIVE],
        F.min("week").alias("week"),
        F.min("first_ord").alias("first_ord"),
        *[F.min_by(c, "first_ord").alias(c) for c in _FIRST],
    )


def rollup_drives(drives: DataFrame, keys, with_week: bool = True,
                  special: bool = False) -> DataFrame:
    """The 37 efficiency metrics per group from its drive rows.

    With ``special`` (cells built with ``special=True``) the six
    special-teams measures come along; groups with kicks but no competitive
    play are kept with NULL efficiency metrics, and groups without punt or
    field goal get NULL special-teams measures.
    """
    def s(c):
        return F.sum(c)

    def strict(c):
        return F.when(F.sum(f"{c}_nulls") == 0, F.sum(f"{c}_sum"))

    start, end = F.col("first_start"), F.col("first_end")
    agg = drives.groupBy(*keys).agg(
        F.min("week").alias("week"),
        s("n").alias("n"),
        s("n_cand").alias("n_cand"),
        s("n_garbage").alias("n_garbage"),
        F.coalesce(s("epa_sum"), F.lit(0.0)).alias("EPA_tot"),
        F.coalesce(s("epa_rush_sum"), F.lit(0.0)).alias("EPA_rush_tot"),
        F.coalesce(s("epa_pass_sum"), F.lit(0.0)).alias("EPA_pass_tot"),
        div(s("epa_rush_sum"), s("epa_rush_cnt")).alias("EPApp_rush"),
        div(s("epa_pass_sum"), s("epa_pass_cnt")).alias("EPApp_pass"),
        div(s("expl_sum"), s("expl_cnt")).alias("explosiveness"),
        div(s("pos_sum"), s("pos_cnt")).alias("exp_EPA_tot"),
        s("success").alias("success"),
        F.coalesce(s("success_pass"), F.lit(0)).alias("success_pass"),
        F.coalesce(s("success_rush"), F.lit(0)).alias("success_rush"),
        s("n_pass").alias("n_pass"),
        s("n_rush").alias("n_rush"),
        strict("intercep").alias("intercep"),
        strict("pbreak").alias("pbreak"),
        strict("tfl").alias("tfl"),
        strict("fumb").alias("fumb"),
        strict("turnover").alias("turnover"),
        strict("first_down").alias("first_downs"),
        strict("yards_gained").alias("yards"),
        F.count(F.when(F.col("n") > 0, 1)).alias("n_drive"),
        F.coalesce(s("tds"), F.lit(0)).alias("tds"),
        div(s("distance_sum"), s("distance_cnt")).alias("avg_distance"),
        F.coalesce(F.sum(start), F.lit(0)).alias("available_yards"),
        F.coalesce(F.sum(start - end), F.lit(0)).alias("drive_yards"),
        F.coalesce(s("penalty"), F.lit(0)).alias("penalty"),
        *(_special_sums() if special else []),
    )
    if special:
        kicks = (F.col("n_punts") + F.col("n_fg_att")) > 0
        agg = agg.where((F.col("n") > 0) | kicks)
    else:
        agg = agg.where(F.col("n") > 0)
    n = F.col("n")
    havoc_tot = (F.col("intercep") + F.col("pbreak") + F.col("tfl")
                 + F.col("fumb"))
    out = agg.withColumns({
        "EPApp": div("EPA_tot", n),
        "sr": div("success", n),
        "sr_pass": div("success_pass", "n_pass"),
        "sr_rush": div("success_rush", "n_rush"),
        "db_havoc": div(F.col("intercep") + F.col("pbreak"), "n_pass"),
        "f7_havoc": div(F.col("tfl") + F.col("fumb"), "n_rush"),
        "havoc": div(havoc_tot, F.col("n_pass") + F.col("n_rush")),
        "havoc_tot": havoc_tot,
        "td_rate": div("tds", "n_drive"),
        "to_rate": div("turnover", "n_drive"),
        "first_down_rate": div("first_downs", n),
        "ypp": div("yards", n),
        "available_yard_perc": div("drive_yards", "available_yards"),
        "penalty_rate": div("penalty", n),
        "garbage_rate": div("n_garbage", "n_cand"),
    })
    lead = list(keys) + (["week"] if with_week else [])
    out = out.select(*lead, *METRICS, *HAVOC_PARTS, "n_cand",
                     *(SPECIAL_TEAMS if special else []))
    if special:
        has_plays = F.col("n") > 0
        kicks = (F.col("n_punts") + F.col("n_fg_att")) > 0
        out = out.withColumns(
            {**{m: F.when(has_plays, F.col(m)) for m in METRICS},
             **{m: F.when(kicks, F.col(m)) for m in SPECIAL_TEAMS}})
    return out


def _special_sums():
    return [
        F.sum("st_punts").alias("n_punts"),
        F.coalesce(F.sum("st_sharp"), F.lit(0.0)).alias("SHARP_RERUN_tot"),
        F.coalesce(F.sum("st_epa"), F.lit(0.0)).alias("epa_punts"),
        F.sum("st_fg_att").alias("n_fg_att"),
        F.sum("st_fg_make").alias("n_fg_make"),
        F.coalesce(F.when(F.sum("st_prob_nulls") == 0, F.sum("st_prob")),
                   F.lit(0.0)).alias("exp_fg_make"),
    ]


def game_efficiency(plays: DataFrame, special: bool = False) -> DataFrame:
    """The 37 metrics per game side (game, offense, defense) and its week;
    with ``special`` also the six special-teams measures, from one scan."""
    return rollup_drives(drive_cells(plays, special), ("season",) + GAME_SIDE,
                         special=special)


def season_units(cells: DataFrame) -> DataFrame:
    """The 37 metrics per season, unit (offense or defense) and team.

    Each drive cell is emitted once for its offense and once for its
    defense, so both grains come from one pass over the cells and one
    roll-up keyed by (season, unit, team).
    """
    both = cells.select("*", F.inline(F.array(
        F.struct(F.lit("offense").alias("unit"), F.col("offense_play").alias("team")),
        F.struct(F.lit("defense").alias("unit"), F.col("defense_play").alias("team")),
    )))
    keys = ("season", "unit", "team")
    return rollup_drives(merge_cells(both, keys), keys, with_week=False)


def drive_attribution(plays: DataFrame) -> DataFrame:
    """Start, end, yards and touchdown of each drive, credited once, from
    its first non-garbage scrimmage play."""
    cells = drive_cells(plays).where(F.col("n") > 0)
    start, end = F.col("first_start"), F.col("first_end")
    return cells.select(
        *GAME_SIDE, "drive_id",
        F.col("first_td").alias("drive_td"),
        start.alias("available_yards"),
        end.alias("final_yards"),
        (start - end).alias("drive_yards"),
    )


def _fg_row() -> Column:
    return F.col("play_type").contains("Field Goal")


def punt_summary(plays: DataFrame) -> DataFrame:
    """Punts, summed punt score and summed punt EPA per game side."""
    return (
        plays.where(F.col("punt") == 1)
        .groupBy(*GAME_SIDE)
        .agg(
            F.count(F.lit(1)).alias("n_punts"),
            F.coalesce(F.sum(nan_to_null("SHARP_RERUN")), F.lit(0.0))
            .alias("SHARP_RERUN_tot"),
            F.coalesce(F.sum(nan_to_null("EPA")), F.lit(0.0)).alias("epa_punts"),
        )
    )


def field_goal_summary(plays: DataFrame) -> DataFrame:
    """Field-goal attempts, makes and expected makes per game side.

    Expected makes are NULL when one attempt lacks a make probability.
    """
    prob = nan_to_null("fg_make_prob")
    return (
        plays.where(_fg_row())
        .groupBy(*GAME_SIDE)
        .agg(
            F.count(F.lit(1)).alias("n_fg_att"),
            F.count(F.when(F.col("play_type").contains("Good"), 1))
            .alias("n_fg_make"),
            F.when(F.count(prob) == F.count(F.lit(1)), F.sum(prob))
            .alias("exp_fg_make"),
        )
    )


def special_teams(plays: DataFrame) -> DataFrame:
    """Punt and field-goal summaries of each game side, missing read as 0.

    One aggregation over the kicking plays gives what a full outer join of
    the two summaries would, without the join.
    """
    is_punt, is_fg = F.col("punt") == 1, _fg_row()
    prob = nan_to_null("fg_make_prob")
    return (
        plays.where(is_punt | is_fg)
        .groupBy(*GAME_SIDE)
        .agg(
            F.count(F.when(is_punt, 1)).alias("n_punts"),
            F.coalesce(F.sum(F.when(is_punt, nan_to_null("SHARP_RERUN"))),
                       F.lit(0.0)).alias("SHARP_RERUN_tot"),
            F.coalesce(F.sum(F.when(is_punt, nan_to_null("EPA"))),
                       F.lit(0.0)).alias("epa_punts"),
            F.count(F.when(is_fg, 1)).alias("n_fg_att"),
            F.count(F.when(is_fg & F.col("play_type").contains("Good"), 1))
            .alias("n_fg_make"),
            F.coalesce(
                F.when(F.count(F.when(is_fg, prob))
                       == F.count(F.when(is_fg, 1)),
                       F.sum(F.when(is_fg, prob))),
                F.lit(0.0)).alias("exp_fg_make"),
        )
    )
