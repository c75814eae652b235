"""Rating-page queries against a plain-Python model of the page rules."""

from __future__ import annotations

import duckdb
import pytest

from gridform.plans import pages as Q
from tests import page_model as M
from tests.compare import assert_same_rows, spark_rows


def load(data_dir, table):
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')").fetchall()


def model(data_dir):
    pages = load(data_dir, "rating_pages")
    rows = [r for p in pages for r in M.table_rows(p[0], p[1], p[2], p[6])]
    sec = M.sections(rows)
    aliases = dict((v, s) for v, s in load(data_dir, "team_aliases"))
    games = duckdb.sql(
        f"SELECT game_id, season, week, season_type, home_team, away_team "
        f"FROM read_parquet('{data_dir}/games.parquet')").fetchall()
    max_week = {}
    for g in games:
        max_week[g[1]] = max(max_week.get(g[1], 0), g[2])
    sides = {}
    for gid, season, week, stype, home, away in games:
        w = "B" if stype == "postseason" else str(week)
        sides.setdefault((season, w, home, away), []).append(gid)
        sides.setdefault((season, w, away, home), []).append(gid)
    return rows, sec, aliases, max_week, sides


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    import os
    root = os.environ["TEST_DATA_DIR"]
    d = os.path.join(root, request.param)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    return d, model(d)


def test_html_table_rows(spark, case):
    d, (rows, *_rest) = case
    df = Q.html_table_rows(spark, d)
    want = [(a, b, c, i, tuple(cells)) for a, b, c, i, cells in rows]
    assert_same_rows(spark_rows(df, df.columns), want, df.columns)


def test_section_rows(spark, case):
    d, (_, sec, *_r) = case
    df = Q.section_rows(spark, d)
    cols = ["page_id", "row_idx", "season", "kind", "team", "week", "opponent",
            "result", "final_score"]
    want = [tuple(s[c] for c in cols) for s in sec]
    assert_same_rows(spark_rows(df, cols), want, cols)


def test_recode_week(spark, case):
    d, (_, sec, aliases, max_week, _s) = case
    df = Q.recode_week(spark, d)
    want = []
    for s in sec:
        team = M.clean(s["team"], aliases, overrides=False)
        want.append((s["page_id"], s["row_idx"], s["season"], team, s["week"],
                     M.week_label(s["week"], s["season"], team, max_week)))
    assert_same_rows(spark_rows(df, df.columns), want, df.columns)


def _gr_rows(sec, aliases, max_week, sides):
    out = []
    for s in sec:
        if s["kind"] != "gr":
            continue
        team = M.clean(s["team"], aliases)
        opp = M.clean(s["opponent"], aliases)
        week = M.week_label(s["week"], s["season"], team, max_week)
        c = s["cells"]
        figures = [c[k - 1] for k in (5, 7, 8, 9, 11, 12, 13, 15, 16, 17, 19, 20, 21)]
        ids = sides.get((s["season"], week, team, opp), [None])
        for gid in ids:
            out.append((s["page_id"], s["row_idx"], gid, week, team, opp, s["season"],
                        s["result"], s["final_score"], *figures))
    return out


def test_game_ratings_page(spark, case):
    d, (_, sec, aliases, max_week, sides) = case
    df = Q.game_ratings_page(spark, d)
    assert_same_rows(spark_rows(df, df.columns), _gr_rows(sec, aliases, max_week, sides),
                     df.columns)


def _gs_rows(sec, aliases, max_week):
    out = []
    for s in sec:
        if s["kind"] != "gs":
            continue
        team = M.clean(s["team"], aliases)
        opp = M.clean(s["opponent"], aliases)
        week = M.week_label(s["week"], s["season"], team, max_week)
        c = s["cells"]
        figures = [c[k - 1] for k in (5, 7, 8, 9, 11, 12, 13, 15, 16, 17, 19, 20, 21)]
        out.append((s["page_id"], s["row_idx"], s["season"], team, week, opp,
                    s["result"], s["final_score"], *figures))
    return out


def test_game_splits_page(spark, case):
    d, (_, sec, aliases, max_week, _s) = case
    df = Q.game_splits_page(spark, d)
    assert_same_rows(spark_rows(df, df.columns), _gs_rows(sec, aliases, max_week),
                     df.columns)


def test_merge_ratings(spark, case):
    d, (_, sec, aliases, max_week, sides) = case
    gr = _gr_rows(sec, aliases, max_week, sides)
    gs = _gs_rows(sec, aliases, max_week)
    want = []
    for r in gr:
        key = (r[6], r[4], r[3], r[5], r[7], r[8])
        matches = [s for s in gs if (s[2], s[3], s[4], s[5], s[6], s[7]) == key] or [None]
        for s in matches:
            split = [None] * 13 if s is None else list(s[8:])
            want.append((r[2], M.first_number(r[3]), r[4], r[5], r[6], r[7], r[8], r[9],
                         *[M.first_number(x) for x in r[10:]],
                         *[M.first_number(x) for x in split]))
    df = Q.merge_ratings(spark, d)
    assert_same_rows(spark_rows(df, df.columns), want, df.columns)


def test_parse_number(spark, case):
    d, (rows, *_r) = case
    df = Q.parse_number(spark, d)
    want = [(p, i, k + 1, t, M.first_number(t))
            for p, _s, _k, i, cells in rows for k, t in enumerate(cells) if t is not None]
    assert_same_rows(spark_rows(df, df.columns), want, df.columns)


def test_parse_number_examples(spark):
    from pyspark.sql import functions as F
    from gridform.functions.numbers import parse_number
    df = spark.createDataFrame([(t,) for t in
                                [".873", "-.42", "61.2%", "35-7", "1,204", "B", None]], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [0.873, -0.42, 61.2, 35.0, 1204.0, None, None]


def test_unresolved_and_unmatched(spark, case):
    d, (_, sec, aliases, max_week, sides) = case
    schools = {r[1] for r in load(d, "teams")}
    counts = {}
    for s in sec:
        for name in (s["team"], s["opponent"]):
            if M.clean(name, aliases) not in schools:
                k = (s["season"], s["kind"], name)
                counts[k] = counts.get(k, 0) + 1
    df = Q.unresolved_team_names(spark, d)
    assert_same_rows(spark_rows(df, df.columns), [(*k, v) for k, v in counts.items()],
                     df.columns)
    per = {}
    for s in sec:
        if s["kind"] != "gr":
            continue
        team, opp = M.clean(s["team"], aliases), M.clean(s["opponent"], aliases)
        week = M.week_label(s["week"], s["season"], team, max_week)
        m = len(sides.get((s["season"], week, team, opp), []))
        row = per.setdefault(s["season"], [0, 0, 0, 0, 0])
        row[0] += 1
        row[1 if m == 0 else 2 if m == 1 else 3] += 1
        row[4] += max(m, 1)
    df = Q.unmatched_page_rows(spark, d)
    assert_same_rows(spark_rows(df, df.columns), [(k, *v) for k, v in per.items()],
                     df.columns)


@pytest.fixture
def own_feeds(tmp_path, sf001):
    """A copy of the page queries' feeds that a test may change."""
    import shutil
    for name in ("rating_pages", "games", "team_aliases", "teams"):
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def seasons_of(df):
    return {r.season: r["count"] for r in df.groupBy("season").count().collect()}


def test_refresh_after_a_stopped_first_write(spark, own_feeds):
    from gridform.session import output_path
    whole = seasons_of(Q.merge_ratings(spark, own_feeds))
    # What a stopped write leaves: rows of a version that no list names.
    part = f"{output_path(spark, Q.HISTORY, own_feeds)}/data/version=stopped/season=2020"
    spark.range(1).write.parquet(part)
    assert seasons_of(Q.replace_season(spark, own_feeds)) == whole


def test_refresh_takes_new_pages_and_drops_an_emptied_season(spark, own_feeds):
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    whole = seasons_of(Q.game_ratings_history(spark, own_feeds))
    latest, file = max(whole), f"{own_feeds}/rating_pages.parquet"
    pages = pq.read_table(file)

    def write(html):
        old = pc.not_equal(pages["season"], latest)
        column = pc.if_else(old, pages["html"], html)
        pq.write_table(pages.set_column(pages.column_names.index("html"), "html", column), file)

    write(pc.replace_substring_regex(pages["html"], r"\b35-17\b", "99-98"))
    changed = Q.replace_season(spark, own_feeds)
    assert seasons_of(changed) == whole
    assert {r.season for r in changed.where("final_score = '99-98'").select("season").collect()} <= {latest}
    write(pa.scalar("<html></html>"))
    assert seasons_of(Q.replace_season(spark, own_feeds)) == {s: n for s, n in whole.items() if s != latest}


def test_refresh_leaves_other_seasons(spark, sf001):
    from pyspark.sql import functions as F
    full = Q.game_ratings_history(spark, sf001)
    before = {s: n for s, n in full.groupBy("season").count().collect()}
    once = Q.replace_season(spark, sf001).count()
    twice = Q.replace_season(spark, sf001)
    after = {s: n for s, n in twice.groupBy("season").count().collect()}
    assert before == after
    assert once == sum(before.values())
    latest = max(before)
    assert twice.where(F.col("season") == latest).count() == before[latest]
