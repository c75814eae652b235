"""Opponent-adjusted EPA ratings refitted as plays stream in.

Each micro-batch of plays is reduced to per-game-side EPA sums and stored
as a delta folder named after the batch id (a replayed batch rewrites the
same delta).  The batch's games tell which weeks changed; for every season
touched, the snapshots from the earliest changed week to the season's end
are refitted from all deltas so far and overwrite only their own
(season, week) partitions.  Snapshots before that week stay as they are.
Plays can come before their game is scheduled: such games wait, and count as
changed once the schedule has them, also when no more plays arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.functions.nulls import nan_to_null
from gridform.operators import plays as PL
from gridform.operators import ratings as RT
from gridform.operators import ridge as RG
from gridform.operators import schedule as SCH
from gridform.sources.schemas import PLAYS
from gridform.sources.tables import read_games
from gridform.streaming import tables as TB
from gridform.streaming.live import feed_source, read_feed_stream

# Version of the delta and rating layout; raise it when they change.
STATE_VERSION = 5
RATINGS_COLUMNS = ["season", "week", "team", "side", "rating"]
_DELTA = ("game_id bigint, offense_play string, defense_play string, "
          "epa_sum double, n bigint")


def _side_sums(plays: DataFrame) -> DataFrame:
    return plays.where(PL.is_competitive()).groupBy(F.col("year").alias("season"), "game_id", "offense_play", "defense_play").agg(
        F.sum(nan_to_null("EPA")).alias("epa_sum"),
        F.count(F.lit(1)).alias("n"))


def _delta_paths(spark: SparkSession, root: str, upto: int, seasons) -> list[str]:
    """Season folders holding every game side's sums up to a batch: the
    newest snapshot (``c<batch>``) at or before it, then the deltas
    (``b<batch>``) after the snapshot."""
    p, fs = TB._fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name[:1] in ("b", "c") and name[1:].isdigit() and int(name[1:]) <= upto:
            if name[0] == "c" and not fs.exists(
                    jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                continue
            found.append((int(name[1:]), name))
    snaps = [b for b, n in found if n[0] == "c"]
    base = max(snaps) if snaps else -1
    keep = [n for b, n in found
            if (n[0] == "c" and b == base) or (n[0] == "b" and b > base)]
    out = []
    for name in sorted(keep):
        for season in seasons:
            leaf = jvm.org.apache.hadoop.fs.Path(p, f"{name}/season={season}")
            if fs.exists(leaf):
                out.append(f"{root}/{name}/season={season}")
    return out


def _seasons_stored(spark: SparkSession, root: str) -> list[int]:
    """Seasons that have a folder in any delta or snapshot."""
    p, fs = TB._fs(spark, root)
    seasons = set()
    if fs.exists(p):
        for st in fs.listStatus(p):
            if st.isDirectory():
                for sub in fs.listStatus(st.getPath()):
                    name = sub.getPath().getName()
                    if sub.isDirectory() and name.startswith("season="):
                        seasons.add(int(name.split("=", 1)[1]))
    return sorted(seasons)


def _snapshot(spark: SparkSession, root: str, upto: int, seasons) -> None:
    """Write the summed game sides up to a batch as one snapshot folder."""
    parts = []
    for season in seasons:
        paths = _delta_paths(spark, root, upto, [season])
        if paths:
            parts.append(spark.read.schema(_DELTA).parquet(*paths)
                         .withColumn("season", F.lit(season).cast("int")))
    if not parts:
        return
    allp = parts[0]
    for x in parts[1:]:
        allp = allp.unionByName(x)
    (allp.groupBy("season", "game_id", "offense_play", "defense_play")
     .agg(F.sum("epa_sum").alias("epa_sum"), F.sum("n").alias("n"))
     .write.mode("overwrite").partitionBy("season").parquet(f"{root}/c{upto:012d}"))


def _waiting(spark: SparkSession, root: str, before: int) -> tuple[int, int, DataFrame]:
    """Games whose plays came before the schedule knew them, as left by the
    batches before one: batch, step and (game_id) rows."""
    p, fs = TB._fs(spark, f"{root}/waiting")
    done = [tuple(map(int, s.getPath().getName().split("-"))) for s in (fs.listStatus(p) if fs.exists(p) else [])
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    last = max((d for d in done if d[0] < before), default=None)
    if last is None:
        return -1, 0, spark.createDataFrame([], "game_id bigint")
    return *last, spark.read.schema("game_id bigint").parquet(f"{root}/waiting/{last[0]}-{last[1]}")


def refit(spark: SparkSession, ids: DataFrame, games: DataFrame, root: str, upto: int, step: int,
          penalty: float) -> None:
    """Refit the ratings that games with new plays, or newly scheduled ones, touch.

    ``ids`` are those games.  In each of their seasons the snapshots from the
    earliest of their weeks on are fitted anew from the plays of all batches up to
    ``upto``.  Games that the schedule lacks wait for the next refit.
    """
    weeks = SCH.postseason_week(games).select(
        "game_id", "season", F.col("model_week").alias("week"), "home_team")
    # One row per season touched: a list bounded by seasons.
    rows = ids.join(weeks, "game_id").groupBy("season").agg(F.min("week").alias("from_week")).collect()
    if rows:
        changed = spark.createDataFrame(rows, "season int, from_week int")
        paths = _delta_paths(spark, f"{root}/deltas", upto, [r.season for r in rows])
        sides = (spark.read.schema(_DELTA).parquet(*paths)
                 .groupBy("game_id", "offense_play", "defense_play")
                 .agg(F.sum("epa_sum").alias("epa_sum"), F.sum("n").alias("n")))
        found = sides.join(weeks, "game_id").join(F.broadcast(changed), "season").select(
            "season", "week", F.lit("epa_per_play").alias("name"),
            F.col("offense_play").alias("offense"),
            F.col("defense_play").alias("defense"),
            F.when(F.col("offense_play") == F.col("home_team"), "home")
            .otherwise("away").alias("location"),
            (F.coalesce(F.col("epa_sum"), F.lit(0.0)) / F.col("n")).alias("value"),
            "from_week")
        cells = RG.ridge_cells(found, ("season", "name", "week", "from_week"))
        snaps = RG.expand_to_snapshots(cells, RT.season_last_week(weeks), ("season", "name", "week", "from_week"))
        snaps = snaps.where(F.col("snapshot_week") >= F.col("from_week"))
        fits = RG.fit_snapshots(snaps, ("season", "snapshot_week", "name"), penalty)
        (fits.where(F.col("side") != "location")
         .select("season", F.col("snapshot_week").alias("week"), "team", "side", "rating")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("season", "week").parquet(f"{root}/ratings"))
    ids.join(weeks, "game_id", "left_anti").write.mode("overwrite").parquet(f"{root}/waiting/{upto}-{step}")


def refit_batch(spark: SparkSession, batch: DataFrame, batch_id: int,
                games: DataFrame, root: str, penalty: float,
                snapshot_every: int = TB.COMPACT_EVERY) -> None:
    deltas = f"{root}/deltas"
    # Deltas are partitioned by season so a refit reads only its seasons.
    (_side_sums(batch)
     .write.mode("overwrite").partitionBy("season")
     .parquet(f"{deltas}/b{batch_id:012d}"))
    written = spark.read.schema(_DELTA + ", season int").parquet(f"{deltas}/b{batch_id:012d}")
    *_, waiting = _waiting(spark, root, batch_id)
    refit(spark, written.select("game_id").union(waiting).distinct(), games, root, batch_id, 0, penalty)
    if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
        _snapshot(spark, deltas, batch_id, _seasons_stored(spark, deltas))


def refit_newly_scheduled(spark: SparkSession, games: DataFrame, root: str, penalty: float) -> None:
    """Refit for games that the schedule has learned of since their plays came."""
    batch, step, waiting = _waiting(spark, root, 1 << 62)
    if not waiting.join(games, "game_id", "left_semi").isEmpty():
        refit(spark, waiting, games, root, batch, step + 1, penalty)


def run_weekly_ratings(spark: SparkSession, source_dir: str, games_dir: str,
                       file_glob: str, version: str = "",
                       max_files_per_trigger: int | None = None,
                       penalty: float = RG.DEFAULT_PENALTY,
                       snapshot_every: int = TB.COMPACT_EVERY) -> DataFrame:
    root = TB.stream_root(spark, "weekly_ratings", f"{source_dir}|{games_dir}|{file_glob}{version}",
                          STATE_VERSION)
    games = read_games(spark, games_dir)
    plays = read_feed_stream(spark, source_dir, file_glob, PLAYS, max_files_per_trigger)
    query = (plays.writeStream
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(lambda df, bid: refit_batch(spark, df, bid, games, root,
                                                       penalty, snapshot_every))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    refit_newly_scheduled(spark, games, root, penalty)
    schema = "season int, week int, team string, side string, rating double"
    p, fs = TB._fs(spark, f"{root}/ratings")
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/ratings").select(*RATINGS_COLUMNS)


def weekly_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent-adjusted EPA ratings refitted as each week's plays arrive."""
    source, pattern, version = feed_source(spark, data_dir, "plays")
    return run_weekly_ratings(spark, source, data_dir, pattern, version)
