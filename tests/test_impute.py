"""Nearest-neighbour imputation against a brute-force Gower search."""

from __future__ import annotations

import random
from collections import Counter

from gridform.operators.impute import knn_impute
from gridform.plans.ratings import impute_fits

PRED = ("offense", "defense", "location")


def brute(rows, k=5):
    out = []
    for r in rows:
        if all(r[p] is not None for p in PRED):
            out.append(r)
            continue
        donors = [d for d in rows if d["fit"] == r["fit"] and all(d[p] is not None for p in PRED)]
        obs = [p for p in PRED if r[p] is not None]
        new = dict(r)
        for j in PRED:
            if r[j] is not None:
                continue

            def dist(d):
                return 0.0 if not obs else sum(d[p] != r[p] for p in obs) / len(obs)

            near = sorted(donors, key=lambda d: (dist(d), d[j]))[:k]
            if near:
                c = Counter(d[j] for d in near)
                top = max(c.values())
                new[j] = min(v for v, n in c.items() if n == top)
        out.append(new)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        r = {"rid": i, "fit": rng.randint(1, 3),
             "offense": rng.choice("ABCDEFG"), "defense": rng.choice("ABCDEFG"),
             "location": rng.choice(["home", "away"]), "value": float(i)}
        # Made-up gaps for the test: some rows miss one, two or all predictors.
        for p in PRED:
            if rng.random() < 0.15:
                r[p] = None
        rows.append(r)
    df = spark.createDataFrame(
        [(r["rid"], r["fit"], r["offense"], r["defense"], r["location"], r["value"]) for r in rows],
        "rid int, fit int, offense string, defense string, location string, value double")
    got = {r.rid: (r.offense, r.defense, r.location)
           for r in knn_impute(df, ["fit"], PRED).collect()}
    want = {r["rid"]: (r["offense"], r["defense"], r["location"]) for r in brute(rows)}
    assert got == want


def test_complete_rows_pass_through(spark):
    df = spark.createDataFrame([(1, "A", "B", "home")],
                               "fit int, offense string, defense string, location string")
    assert knn_impute(df, ["fit"], PRED).collect() == df.collect()


def test_donors_come_from_all_weeks_of_a_fit(spark):
    # Made-up rows: the only donors of week 3's gap played in weeks 1 and 2.
    rows = [(2022, 1, "tds", "A", "B", "home"), (2022, 2, "tds", "A", "B", "home"),
            (2022, 3, "tds", "A", None, "home"), (2021, 1, "tds", "A", "Z", "home")]
    long = spark.createDataFrame(
        rows, "season int, week int, name string, offense string, defense string, location string")
    got = sorted((r.season, r.snapshot_week, r.week, r.defense) for r in impute_fits(long).collect())
    assert got == [(2021, 1, 1, "Z"), (2022, 1, 1, "B"), (2022, 2, 1, "B"), (2022, 2, 2, "B"),
                   (2022, 3, 1, "B"), (2022, 3, 2, "B"), (2022, 3, 3, "B")]
