"""Live per-game queries over streaming feeds.

Every query reads its feed with a declared schema, keeps running
aggregates in Spark's state store (no watermark, so late and repeated rows
always count) and writes the rows each micro-batch changed to a change-set
table (see ``tables``).  After all input has been processed the
result equals the batch query over the whole feed, whatever the batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.functions.nulls import div
from gridform.functions.numbers import category_rank, decimal_text
from gridform.operators import plays as PL
from gridform.operators.schedule import PREFERRED_PROVIDERS
from gridform.plans.common import cols, typed
from gridform.plans.plays import OFFENSE_GAME_EFFICIENCY
from gridform.sources.schemas import BETTING_LINES, PLAYS
from gridform.streaming import tables as TB

# Version of the state and result layout of these streams; raise it when an
# aggregation changes so that old checkpoints are not resumed.
STATE_VERSION = 2
EVERY_FILE = "*.parquet"


def feed_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    """(folder, file pattern, version) of a feed for streaming.

    A feed that is a folder is streamed with every Parquet file in it, season
    subfolders included, so files that land later are picked up.  A feed that
    is one file has its size and time as version: a replaced or grown file is
    a new source, read from its start.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    p, fs = TB._fs(spark, path)
    status = fs.getFileStatus(p)
    if status.isDirectory():
        return path, EVERY_FILE, ""
    return data_dir, f"{name}.parquet", f"{status.getLen()}-{status.getModificationTime()}"


def folder_columns(spark: SparkSession, path: str) -> list[str]:
    """Columns that a feed's folders name, as in ``season=2020/week=3``."""
    p, fs = TB._fs(spark, path)
    found: list[str] = []
    while p is not None:
        below = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and "=" in s.getPath().getName()]
        p = below[0] if below else None
        found += [p.getName().split("=")[0]] if p is not None else []
    return found


def from_folder(name: str, kind: str) -> Column:
    """A column's value in the name of the folder that a row's file lies in."""
    value = F.regexp_extract(F.col("_metadata.file_path"), f"/{name}=([^/]*)/", 1)
    return F.url_decode(F.nullif(value, F.lit(""))).try_cast(kind)


def read_feed_stream(spark: SparkSession, source_dir: str, file_glob: str,
                     schema, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """The Parquet files of a folder that match a pattern, as a stream; with
    ``EVERY_FILE`` also those in its subfolders.

    Columns that a partitioned feed keeps in its folder names are read from there.
    """
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", str(file_glob == EVERY_FILE).lower()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source_dir)
    named = folder_columns(spark, source_dir) if file_glob == EVERY_FILE else []
    return rows.withColumns({
        f.name: F.coalesce(f.name, from_folder(f.name, f.dataType.simpleString()))
        for f in schema.fields if f.name in named})


def game_efficiency_stream(plays: DataFrame) -> DataFrame:
    """Running per game and offense efficiency of competitive plays.

    The distinct drive count keeps the set of drive ids of each game side
    (a few dozen at most) in the state store.
    """
    cand = PL.candidate_plays(plays)
    kept = F.col("garbage") == 0

    def k(c):
        return F.when(kept, c)

    agg = cand.groupBy(*PL.GAME_SIDE).agg(
        F.count(F.lit(1)).alias("n_cand"),
        F.sum("garbage").alias("n_garbage"),
        F.count(k(F.lit(1))).alias("n"),
        F.min(k(F.col("week"))).alias("week"),
        F.sum(k(F.col("EPA"))).alias("epa_sum"),
        F.sum(k(F.col("success"))).alias("success"),
        F.sum(k(F.col("pass"))).alias("n_pass"),
        F.sum(k(F.col("rush"))).alias("n_rush"),
        F.sum(k(F.col("yards_gained"))).alias("yards_sum"),
        F.count(k(F.when(F.col("yards_gained").isNull(), 1))).alias("yards_nulls"),
        F.collect_set(k(F.col("drive_id"))).alias("drives"),
    ).where(F.col("n") > 0)
    out = agg.withColumns({
        "epa_tot": F.coalesce(F.col("epa_sum"), F.lit(0.0)),
        "yards": F.when(F.col("yards_nulls") == 0, F.col("yards_sum")),
        "n_drive": F.size("drives").cast("bigint"),
        "garbage_rate": div("n_garbage", "n_cand"),
    }).withColumns({
        "epa_pp": div("epa_tot", "n"),
        "sr": div("success", "n"),
        "ypp": div("yards", "n"),
    })
    return typed(out, OFFENSE_GAME_EFFICIENCY)


def run_game_efficiency(spark: SparkSession, source_dir: str, file_glob: str,
                        version: str = "", max_files_per_trigger: int | None = None,
                        compact_every: int = TB.COMPACT_EVERY) -> DataFrame:
    root = TB.stream_root(spark, "live_game_efficiency", f"{source_dir}|{file_glob}{version}",
                          STATE_VERSION)
    stream = game_efficiency_stream(read_feed_stream(
        spark, source_dir, file_glob, PLAYS, max_files_per_trigger))
    TB.run_to_end(spark, stream, f"{root}/table", f"{root}/checkpoint", PL.GAME_SIDE,
                  compact_every)
    return TB.read_current(spark, f"{root}/table", stream.schema, PL.GAME_SIDE)


def live_game_efficiency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and offense efficiency kept current as plays stream in."""
    return run_game_efficiency(spark, *feed_source(spark, data_dir, "plays"))


SCOREBOARD = cols(
    "game_id bigint, home string, away string, period int, home_score int, "
    "away_score int, last_wallclock timestamp, n_rows bigint")


def scoreboard_stream(plays: DataFrame) -> DataFrame:
    """Latest score and period per game; the latest row has the greatest
    wallclock (a missing one ranks lowest), then the greatest play id."""
    home_side = F.col("offense_play") == F.col("home")
    latest = F.struct(
        "home", "away", "period",
        F.when(home_side, F.col("offense_score"))
        .otherwise(F.col("defense_score")).alias("home_score"),
        F.when(home_side, F.col("defense_score"))
        .otherwise(F.col("offense_score")).alias("away_score"))
    agg = plays.groupBy("game_id").agg(
        F.max_by(latest, F.struct("wallclock", "play_id")).alias("s"),
        F.max("wallclock").alias("last_wallclock"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return typed(agg.select("game_id", "s.*", "last_wallclock", "n_rows"),
                 SCOREBOARD)


def run_scoreboard(spark: SparkSession, source_dir: str, file_glob: str,
                   version: str = "", max_files_per_trigger: int | None = None,
                   compact_every: int = TB.COMPACT_EVERY) -> DataFrame:
    root = TB.stream_root(spark, "live_scoreboard", f"{source_dir}|{file_glob}{version}",
                          STATE_VERSION)
    stream = scoreboard_stream(read_feed_stream(
        spark, source_dir, file_glob, PLAYS, max_files_per_trigger))
    TB.run_to_end(spark, stream, f"{root}/table", f"{root}/checkpoint", ["game_id"],
                  compact_every)
    return TB.read_current(spark, f"{root}/table", stream.schema, ["game_id"])


def live_scoreboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest score and period of every game from the streaming play feed."""
    return run_scoreboard(spark, *feed_source(spark, data_dir, "plays"))


PREFERRED = cols(
    "game_id bigint, season int, week int, season_type string, "
    "provider string, spread double, formatted_spread string, "
    "home_score int, away_score int, over_under double")


def preferred_line_stream(lines: DataFrame) -> DataFrame:
    """Best-ranked quote per game and the highest total, as quotes arrive."""
    last = len(PREFERRED_PROVIDERS) + 1
    rank = category_rank("provider", PREFERRED_PROVIDERS, missing_rank=last)
    pick = F.struct(
        "season", "week", "season_type",
        F.when(rank < last, F.col("provider")).alias("provider"),
        decimal_text("spread").alias("spread"), "formatted_spread",
        "home_score", "away_score")
    agg = lines.groupBy("game_id").agg(
        F.min_by(pick, F.struct(rank.alias("r"), F.col("line_seq"))).alias("q"),
        F.max(decimal_text("over_under")).alias("over_under"),
    )
    return typed(agg.select("game_id", "q.*", "over_under"), PREFERRED)


def run_preferred_line(spark: SparkSession, source_dir: str, file_glob: str,
                       version: str = "", max_files_per_trigger: int | None = None,
                       compact_every: int = TB.COMPACT_EVERY) -> DataFrame:
    root = TB.stream_root(spark, "live_preferred_line", f"{source_dir}|{file_glob}{version}",
                          STATE_VERSION)
    stream = preferred_line_stream(read_feed_stream(
        spark, source_dir, file_glob, BETTING_LINES, max_files_per_trigger))
    TB.run_to_end(spark, stream, f"{root}/table", f"{root}/checkpoint", ["game_id"],
                  compact_every)
    return TB.read_current(spark, f"{root}/table", stream.schema, ["game_id"])


def live_preferred_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's preferred line and highest total as quotes stream in."""
    return run_preferred_line(spark, *feed_source(spark, data_dir, "betting_lines"))
