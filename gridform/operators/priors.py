"""Team-game statistics and the priors carried into the next season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridform.functions.nulls import div
from gridform.operators import plays as PL

SPINE_COLUMNS = ("season", "week", "season_type", "game_id", "location",
                 "team", "opponent")

# Season metrics carried into the next season's preseason profile.
PROFILE_METRICS = (
    "EPApp", "EPApp_pass", "EPApp_rush", "explosiveness", "sr", "sr_rush",
    "sr_pass", "rush_rate", "havoc", "td_rate", "to_rate", "first_down_rate",
    "ypp", "available_yard_perc", "penalty_rate", "garbage_rate",
)


def attach_sides(spine: DataFrame, sides: DataFrame, metrics, special_metrics=(),
                 mirror_special_teams: bool = False) -> DataFrame:
    """A team's own offense as ``_off`` and its opponent's as ``_def``.

    ``sides`` holds one row per game side (game, offense, defense).  Each
    row is emitted twice (for its offense, as ``_off``, and for its
    defense, as ``_def``) and pivoted into one row per game, team and
    opponent, so the side table is read once and joined to the spine once.
    Special-teams measures are the team's own on both sides (``_def``
    repeats ``_off``) unless ``mirror_special_teams`` asks for the
    opponent's.
    """
    keys = ["game_id", "team", "opponent"]
    cols = list(metrics) + list(special_metrics)

    def role(own, team, opp):
        return F.struct(F.lit(own).alias("_own"), F.col(team).alias("team"),
                        F.col(opp).alias("opponent"),
                        *[F.col(m).alias(m) for m in cols])

    both = sides.select("game_id", F.inline(F.array(
        role(True, "offense_play", "defense_play"),
        role(False, "defense_play", "offense_play"))))
    own, other = F.col("_own"), ~F.col("_own")
    aggs = ([F.max(F.when(own, F.col(m))).alias(f"{m}_off") for m in cols]
            + [F.max(F.when(other, F.col(m))).alias(f"{m}_def") for m in metrics]
            + [F.max(F.when(other if mirror_special_teams else own, F.col(m)))
               .alias(f"{m}_def") for m in special_metrics])
    return spine.join(both.groupBy(*keys).agg(*aggs), keys, "left")


def team_game_stats(spine: DataFrame, plays: DataFrame,
                    mirror_special_teams: bool = False) -> DataFrame:
    """All 37 metrics for offense and defense plus six special-teams
    measures per team and game (93 columns)."""
    sides = PL.game_efficiency(plays, special=True)
    out = attach_sides(spine, sides, PL.METRICS, PL.SPECIAL_TEAMS,
                       mirror_special_teams)
    metric_cols = ([f"{m}_off" for m in PL.METRICS]
                   + [f"{m}_def" for m in PL.METRICS]
                   + [f"{m}_off" for m in PL.SPECIAL_TEAMS]
                   + [f"{m}_def" for m in PL.SPECIAL_TEAMS])
    return out.select(*SPINE_COLUMNS, *metric_cols)


def zero_filled_prior(df: DataFrame, keys=("season", "team"),
                      exclude=("season", "week", "game_id")) -> DataFrame:
    """Per team and season: each numeric column's mean with NULL read as 0,
    moved to week 0 of the next season.

    ``game_id`` is not averaged; the prior rows carry NULL there.
    """
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType)
               and f.name not in set(exclude) | set(keys)]
    agg = df.groupBy(*keys).agg(
        *[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c)
          for c in numeric])
    return agg.withColumns({
        "season": (F.col("season") + 1).cast("int"),
        "week": F.lit(0).cast("int"),
    })


def with_week_zero_prior(stats: DataFrame) -> DataFrame:
    """Team-game rows followed by next season's week-0 priors."""
    prior = zero_filled_prior(stats)
    return stats.unionByName(prior, allowMissingColumns=True)


def prior_season_profiles(plays: DataFrame) -> DataFrame:
    """Per next season and team: last season's 16 offense and 16 defense
    profile metrics, ``last_season_<metric>_offense`` / ``_defense``.

    Both units roll up in one pass (``season_units``) and are pivoted into
    one row per team-season.
    """
    units = PL.season_units(PL.drive_cells(plays)).withColumn(
        "rush_rate", div("n_rush", F.col("n_rush") + F.col("n_pass")))
    aggs = []
    for unit in ("offense", "defense"):
        for m in PROFILE_METRICS:
            aggs.append(F.max(F.when(F.col("unit") == unit, F.col(m)))
                        .alias(f"last_season_{m}_{unit}"))
    prof = units.groupBy("season", "team").agg(*aggs)
    return prof.withColumn("season", (F.col("season") + 1).cast("int"))


def usage_columns(returning: DataFrame) -> DataFrame:
    """Keys plus every column whose name contains ``usage``, in order."""
    keep = [c for c in returning.columns
            if c not in ("season", "team") and "usage" in c]
    return returning.select("season", "team", *keep)


def preseason_table(spine: DataFrame, plays: DataFrame, returning: DataFrame,
                    talent: DataFrame) -> DataFrame:
    """Team-seasons of the spine with both profiles, usage and talent."""
    teams = spine.select("season", "team").distinct()
    profiles = prior_season_profiles(plays)
    tal = talent.select(F.col("year").alias("season"),
                        F.col("school").alias("team"),
                        *[c for c in talent.columns if c not in ("year", "school")])
    return (teams.join(profiles, ["season", "team"], "left")
            .join(usage_columns(returning), ["season", "team"], "left")
            .join(tal, ["season", "team"], "left"))
