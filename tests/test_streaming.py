"""Streaming queries: after all input, in any batching and across a
restart from the checkpoint, the result equals the batch reference."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from gridform.plans.common import reference_sql
from gridform.streaming import live
from tests.compare import assert_same_rows, duck_rows, spark_rows


def split_feed(src_dir: str, table: str, parts: int) -> str:
    """Copy a feed into ``parts`` Parquet files of consecutive rows."""
    out = tempfile.mkdtemp(prefix="feed-")
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(out, f"{table}-{i:03d}.parquet"))
    return out


CASES = [
    ("plays", live.run_game_efficiency, "live_game_efficiency_stream"),
    ("plays", live.run_scoreboard, "live_scoreboard_stream"),
    ("betting_lines", live.run_preferred_line, "live_preferred_line_stream"),
]


@pytest.mark.parametrize("table,run,name", CASES)
def test_stream_restart_equals_batch(spark, odd, table, run, name):
    parts = split_feed(odd, table, 4)
    glob = f"{table}-*.parquet"
    hidden = os.path.join(parts, "later")
    os.mkdir(hidden)
    for f in sorted(os.listdir(parts))[2:4]:
        os.rename(os.path.join(parts, f), os.path.join(hidden, f))
    first = run(spark, parts, glob, max_files_per_trigger=1)
    assert first.count() > 0
    for f in os.listdir(hidden):
        os.rename(os.path.join(hidden, f), os.path.join(parts, f))
    final = run(spark, parts, glob, max_files_per_trigger=1)
    cols = final.columns
    assert_same_rows(spark_rows(final, cols), duck_rows(reference_sql(name), odd, cols), cols)


QUERIES = [
    ("plays", live.live_game_efficiency_stream, "live_game_efficiency_stream"),
    ("plays", live.live_scoreboard_stream, "live_scoreboard_stream"),
    ("betting_lines", live.live_preferred_line_stream, "live_preferred_line_stream"),
]


@pytest.mark.parametrize("table,query,name", QUERIES)
def test_feed_folder_with_late_files_equals_batch(spark, odd, table, query, name):
    """A feed of part files, one in a season subfolder and one landing late."""
    parts, data = split_feed(odd, table, 3), tempfile.mkdtemp(prefix="feeds-")
    feed = os.path.join(data, f"{table}.parquet")
    os.makedirs(os.path.join(feed, "season=2020"))
    first, second, late = sorted(os.listdir(parts))
    os.rename(os.path.join(parts, first), os.path.join(feed, first))
    os.rename(os.path.join(parts, second), os.path.join(feed, "season=2020", second))
    assert query(spark, data).count() > 0
    os.rename(os.path.join(parts, late), os.path.join(feed, late))
    final = query(spark, data)
    cols = final.columns
    assert_same_rows(spark_rows(final, cols), duck_rows(reference_sql(name), odd, cols), cols)


@pytest.mark.parametrize("table,query,name", QUERIES)
@pytest.mark.parametrize("columns", [["season"], ["season_type", "week"]])
def test_feed_partitioned_by_spark_equals_batch(spark, odd, table, query, name, columns):
    """Folder names hold the columns; the files lack them."""
    data = tempfile.mkdtemp(prefix="feeds-")
    columns = [{"season": "year"}.get(c, c) if table == "plays" else c for c in columns]
    spark.read.parquet(f"{odd}/{table}.parquet").write.partitionBy(*columns).parquet(f"{data}/{table}.parquet")
    final = query(spark, data)
    cols = final.columns
    assert_same_rows(spark_rows(final, cols), duck_rows(reference_sql(name), odd, cols), cols)


def test_grown_file_is_read_anew(spark, odd):
    data = tempfile.mkdtemp(prefix="feeds-")
    plays = pq.read_table(os.path.join(odd, "plays.parquet"))
    for n in (500, plays.num_rows):
        pq.write_table(plays.slice(0, n), os.path.join(data, "plays.parquet"))
        rows = live.live_scoreboard_stream(spark, data).selectExpr("sum(n_rows)").first()[0]
        assert rows == n


STREAM_NAMES = {
    "live_game_efficiency_stream": "live_game_efficiency",
    "live_scoreboard_stream": "live_scoreboard",
    "live_preferred_line_stream": "live_preferred_line",
}


@pytest.mark.parametrize("table,run,name", CASES)
def test_compacted_stream_equals_batch(spark, odd, table, run, name):
    from gridform.streaming import tables as TB
    parts = split_feed(odd, table, 5)
    glob = f"{table}-*.parquet"
    df = run(spark, parts, glob, max_files_per_trigger=1, compact_every=2)
    root = TB.stream_root(spark, STREAM_NAMES[name], f"{parts}|{glob}", live.STATE_VERSION)
    local = root.replace("file:", "")
    assert any(n.startswith("c") for n in os.listdir(os.path.join(local, "table")))
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(reference_sql(name), odd, cols), cols)


@pytest.mark.parametrize("table,run,name", CASES)
def test_stream_single_batch_equals_batch(spark, sf001, table, run, name):
    df = run(spark, sf001, f"{table}.parquet")
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(reference_sql(name), sf001, cols), cols)


def test_weekly_ratings_stream_matches_batch_and_keeps_early_weeks(spark, sf001):
    import pyarrow.compute as pc

    from gridform.plans import ratings as R
    from gridform.sources.tables import read_games, read_plays
    from gridform.streaming import ratings as SR

    out = tempfile.mkdtemp(prefix="weeks-")
    t = pq.read_table(os.path.join(sf001, "plays.parquet"))
    season = pc.min(t["year"]).as_py()
    t = t.filter(pc.equal(t["year"], season))
    weeks = sorted(set(t["week"].to_pylist()))
    cut = weeks[len(weeks) // 2]
    early = t.filter(pc.less_equal(t["week"], cut))
    late = t.filter(pc.greater(t["week"], cut))
    pq.write_table(early, os.path.join(out, "plays-000.parquet"))
    first = SR.run_weekly_ratings(spark, out, sf001, "plays-*.parquet",
                                  max_files_per_trigger=1, snapshot_every=1)
    before = {(r.week, r.team, r.side): r.rating for r in first.collect()}
    pq.write_table(late, os.path.join(out, "plays-001.parquet"))
    final = SR.run_weekly_ratings(spark, out, sf001, "plays-*.parquet",
                                  max_files_per_trigger=1, snapshot_every=1)
    after = {(r.week, r.team, r.side): r.rating for r in final.collect()}
    for k, v in before.items():
        if k[0] <= cut:
            assert after[k] == pytest.approx(v, abs=1e-12)
    games = read_games(spark, sf001)
    batch = R.opponent_adjust_from(games, read_plays(spark, sf001).where(f"year = {season}"))
    want = {(r.week, r.team, r.side): r.rating
            for r in batch.where(f"season = {season}").collect()}
    have = {k: v for k, v in after.items() if k[0] > cut}
    for k, v in have.items():
        assert v == pytest.approx(want[k], abs=1e-9)
    assert {k for k in want if k[0] > cut} == set(have)


@pytest.mark.parametrize("more_plays", [False, True])
def test_game_scheduled_late_corrects_its_season(spark, sf001, more_plays):
    """A week-1 game enters the schedule only after the plays of its season."""
    import pyarrow.compute as pc

    from gridform.plans import ratings as R
    from gridform.sources.tables import read_games, read_plays
    from gridform.streaming import ratings as SR

    out, feeds = tempfile.mkdtemp(prefix="weeks-"), tempfile.mkdtemp(prefix="games-")
    games, plays = (pq.read_table(os.path.join(sf001, f"{t}.parquet")) for t in ("games", "plays"))
    season = pc.min(plays["year"]).as_py()
    plays = plays.filter(pc.equal(plays["year"], season))
    late = min(zip(plays["week"].to_pylist(), plays["game_id"].to_pylist()))[1]
    last = max(zip(plays["week"].to_pylist(), plays["game_id"].to_pylist()))[1]
    held_back = pc.equal(plays["game_id"], last) if more_plays else pc.less(plays["week"], 0)
    pq.write_table(games.filter(pc.not_equal(games["game_id"], late)), os.path.join(feeds, "games.parquet"))
    pq.write_table(plays.filter(pc.invert(held_back)), os.path.join(out, "plays-000.parquet"))
    run = lambda: {(r.week, r.team, r.side): r.rating for r in SR.run_weekly_ratings(
        spark, out, feeds, "plays-*.parquet").collect()}
    first = run()
    pq.write_table(games, os.path.join(feeds, "games.parquet"))
    if more_plays:
        pq.write_table(plays.filter(held_back), os.path.join(out, "plays-001.parquet"))
    second = run()
    batch = R.opponent_adjust_from(read_games(spark, sf001), read_plays(spark, sf001).where(f"year = {season}"))
    want = {(r.week, r.team, r.side): r.rating for r in batch.where(f"season = {season}").collect()}
    assert second == pytest.approx(want, abs=1e-9) and first != second
    assert run() == second
