"""Score checks and name matching against plain Python over the same page rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from gridform.operators import scores as SC
from gridform.plans import pages
from gridform.session import output_path
from gridform.sources.sinks import read_dataset

SCORE = re.compile(r"([0-9]+)-([0-9]+)")


def pair(text):
    found = SCORE.fullmatch(text or "")
    return found and tuple(map(int, found.groups()))


def feed(folder: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_score_checks(spark, request, which):
    folder = request.getfixturevalue(which)
    quotes, sides = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for r in feed(folder, "betting_lines").itertuples():
        if r.home_score is not None and r.away_score is not None:
            quotes[r.game_id].add((r.home_score, r.away_score))
    for r in pages.game_ratings_page(spark, folder).collect():
        if r.game_id is not None and pair(r.final_score):
            sides[r.game_id][r.team].add(pair(r.final_score))
    want = {}
    for g in feed(folder, "games").itertuples():
        score = (g.home_points, g.away_points)
        if None in score:
            want[g.game_id] = (None, None, "unscored")
            continue
        seen, paged = quotes.get(g.game_id), sides.get(g.game_id)
        by_quotes = None if not seen else seen == {score}
        by_pages = None if not paged else all(
            (score if t == g.home_team else score[::-1]) in found for t, found in paged.items())
        both = {by_quotes, by_pages}
        want[g.game_id] = (by_quotes, by_pages, "conflict" if False in both else
                           "confirmed" if True in both else "unconfirmed")
    df = pages.score_reconciliation(spark, folder)
    got = {r.game_id: (r.quotes_agree, r.pages_agree, r.status) for r in df.collect()}
    assert got == want and df.count() == len(want)
    aside = read_dataset(spark, output_path(spark, pages.SCORE_CONFLICTS, folder), df.schema)
    assert {r.game_id for r in aside.collect()} == {i for i, w in want.items() if w[2] == "conflict"}


# Games made up for the tests: id, home, away, home points, away points.
GAMES = [(1, "A", "B", 20, 10), (2, "A", "B", 7, 3), (3, "C", "D", 1, 0), (4, "C", "D", None, 0), (5, "E", "F", 9, 9)]


def test_score_states(spark):
    games = spark.createDataFrame([(i, 2020, h, a, x, y) for i, h, a, x, y in GAMES],
                                  "game_id long, season int, home_team string, away_team string, home_points long, away_points long")
    lines = spark.createDataFrame([(1, 20, 10), (1, 20, 10), (2, 7, 3), (2, 3, 7), (3, None, 0), (4, 1, 0)],
                                  "game_id long, home_score int, away_score int")
    # Two games of A and B share their page rows, so each team has both scores.
    rows = [(i, t, s) for i in (1, 2) for t, s in (("A", "20-10"), ("A", "7-3"), ("B", "10-20"), ("B", "3-7"))]
    ratings = spark.createDataFrame(rows + [(3, "C", "1-0 OT"), (5, "E", "9-9"), (5, "F", "9-8"), (None, "A", "1-1")],
                                    "game_id long, team string, final_score string")
    got = {r.game_id: (r.quotes_agree, r.pages_agree, r.status) for r in SC.reconcile(games, lines, ratings).collect()}
    assert got == {1: (True, True, "confirmed"), 2: (False, True, "conflict"), 3: (None, None, "unconfirmed"),
                   4: (None, None, "unscored"), 5: (None, False, "conflict")}


def plain_names(sections, games) -> dict[str, tuple]:
    sightings, results = defaultdict(set), defaultdict(set)
    for season, team, opponent, text in sections:
        if pair(text):
            own, other = pair(text)
            for name, key in ((team, (season, own, other)), (opponent, (season, other, own))):
                if name is not None:
                    sightings[name].add(key)
    for g in games:
        if g.home_points is not None and g.away_points is not None:
            results[g.season, g.home_points, g.away_points].add(g.home_team)
            results[g.season, g.away_points, g.home_points].add(g.away_team)
    out = {}
    for name, keys in sightings.items():
        top = Counter(s for k in keys for s in results[k]).most_common(2) + [(None, 0)] * 2
        out[name] = (len(keys), top[0][0] if top[0][1] > top[1][1] else None, top[0][1], top[1][1])
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_names_by_results(spark, request, which):
    folder = request.getfixturevalue(which)
    sections = [(r.season, r.team, r.opponent, r.final_score) for r in pages.section_rows(spark, folder).collect()]
    want = plain_names(sections, feed(folder, "games").itertuples())
    df = pages.team_name_matching(spark, folder)
    assert {r.name: (r.n_sightings, r.school, r.n_agree, r.n_next) for r in df.collect()} == want
    assert df.count() == len(want)


def test_most_names_find_their_school(spark, sf001):
    """The alias table, which the matching never reads, confirms what it finds."""
    known = dict(pd.read_parquet(f"{sf001}/team_aliases.parquet").itertuples(index=False))
    found = [(r.name, r.school) for r in pages.team_name_matching(spark, sf001).collect() if r.n_agree >= 2 and r.school]
    assert found and sum(known.get(n, n) == s for n, s in found) >= .9 * len(found)
