"""Team strengths from wins and losses alone, and what they promise.

Every team has a positive strength s and beats an opponent of strength t with
chance s / (s + t).  The strengths of a season are those under which each team is
expected to win as often as it did; one win and one loss against an imaginary
team of strength 1 keep them finite and fix their scale.

Spark reduces games to one cell per pair of teams, so a season has at most T^2 / 2
cells (per week, for projections) for T teams, whatever the number of games.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The solver travels with the task, so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Strengths this close count as equal in the ranking.
EQUAL = 1.0001
BOWL_WINS = 6


def pair_cells(games: DataFrame, *keys: str) -> DataFrame:
    """Games of each pair of teams (a before b) per key: ``n``, ``scored`` (with
    both scores) and ``wins`` of a, a tie being half a win."""
    home_first = F.col("home_team") < F.col("away_team")
    margin = F.when(home_first, 1).otherwise(-1) * (F.col("home_points") - F.col("away_points"))
    return (games.where("home_team <> away_team")
            .groupBy(*keys, F.least("home_team", "away_team").alias("a"),
                     F.greatest("home_team", "away_team").alias("b"))
            .agg(F.count("*").alias("n"), F.count(margin).alias("scored"),
                 F.sum(F.when(margin > 0, 1.0).when(margin == 0, 0.5).otherwise(0.0)).alias("wins")))


def solve_strengths(a: np.ndarray, b: np.ndarray, n: np.ndarray, wins: np.ndarray,
                    teams: int, tolerance: float = 1e-11) -> np.ndarray:
    """Strengths of ``teams`` numbered teams from ``n`` games of each pair, of
    which a won ``wins``.

    Newton's method on the logarithms; a step that overshoots is halved.  It ends
    when no team's expected wins are off by more than ``tolerance`` of its games.
    """
    won = np.bincount(a, wins, teams) + np.bincount(b, n - wins, teams) + 1.0
    played = np.bincount(a, n, teams) + np.bincount(b, n, teams) + 2.0
    place = np.arange(teams)

    def off(log: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pair, own = 1 / (1 + np.exp(log[b] - log[a])), 1 / (1 + np.exp(-log))
        expected = np.bincount(a, n * pair, teams) + np.bincount(b, n * (1 - pair), teams) + 2 * own
        return won - expected, n * pair * (1 - pair), 2 * own * (1 - own)

    log = np.zeros(teams)
    gap, between, alone = off(log)
    for _ in range(200):
        if (np.abs(gap) <= tolerance * played).all():
            break
        slope = np.zeros((teams, teams))
        np.add.at(slope, (a, b), -between)
        slope += slope.T
        slope[place, place] = alone - slope.sum(axis=1)
        step = np.linalg.solve(slope, gap)
        while True:
            trial = off(log + step)
            if np.linalg.norm(trial[0]) < np.linalg.norm(gap) or np.abs(step).max() < 1e-14:
                break
            step = step / 2
        log, (gap, between, alone) = log + step, trial
    return np.exp(log)


def _numbered(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted team names, and the numbers of a and b."""
    names, codes = np.unique(np.concatenate([cells["a"], cells["b"]]).astype(object), return_inverse=True)
    return names, codes[:len(cells)], codes[len(cells):]


def rank_seasons(games: DataFrame) -> DataFrame:
    """Strength and rank of every team of every season with a scored game.

    ``rank`` is one more than the number of teams clearly stronger.
    """
    cells = pair_cells(games, "season").where("scored > 0")

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        names, a, b = _numbered(pdf)
        n, wins = pdf["scored"].to_numpy(float), pdf["wins"].to_numpy(float)
        strength = solve_strengths(a, b, n, wins, len(names))
        ordered = np.sort(strength)
        return pd.DataFrame({
            "season": pdf["season"].iloc[0], "team": names,
            "games": (np.bincount(a, n, len(names)) + np.bincount(b, n, len(names))).astype(int),
            "wins": np.bincount(a, wins, len(names)) + np.bincount(b, n - wins, len(names)),
            "strength": strength,
            "rank": 1 + len(names) - np.searchsorted(ordered, EQUAL * strength, side="right")})

    return cells.groupBy("season").applyInPandas(
        rank, "season int, team string, games bigint, wins double, strength double, rank int")


def at_least(need: np.ndarray, team: np.ndarray, n: np.ndarray, chance: np.ndarray,
             top: int = BOWL_WINS) -> np.ndarray:
    """Exact chance of each team to win ``need`` more games (``top`` at most).

    Row k says that a team plays ``n[k]`` games which it wins with ``chance[k]``
    each.  Only 0 to ``top`` wins are told apart, so many games cost no more.
    """
    won = np.zeros((len(need), top + 1))
    won[:, 0] = 1.0
    order = np.argsort(team, kind="stable")
    turn = np.arange(len(team)) - np.searchsorted(team[order], team[order])
    for k in range(turn.max(initial=-1) + 1):        # the kth row of every team that has one
        rows = order[turn == k]
        games, p, own = n[rows], chance[rows], won[team[rows]]
        few, ways = np.zeros((len(rows), top)), np.ones(len(rows))
        for i in range(top):
            few[:, i] = ways * p ** i * np.exp(np.log1p(-p) * np.maximum(games - i, 0))
            ways = ways * np.maximum(games - i, 0) / (i + 1)
        new = np.zeros_like(own)
        for i in range(top):
            new[:, i] = (own[:, :i + 1] * few[:, i::-1]).sum(axis=1)
        beyond = np.maximum(1 - np.cumsum(few, axis=1), 0)       # more than i of these games
        new[:, top] = own[:, top] + (own[:, :top] * beyond[:, ::-1]).sum(axis=1)
        won[team[rows]] = new
    need = np.clip(need, 0, top)
    return np.minimum(np.where(np.arange(top + 1) >= need[:, None], won, 0).sum(axis=1), 1.0)


def project_seasons(games: DataFrame, bowl_wins: int = BOWL_WINS) -> DataFrame:
    """Every team's outlook before each week of its season.

    Strengths and wins come from the games of earlier weeks; the games of this
    and later weeks are won by chance, whatever their scores.
    """
    cells = pair_cells(games, "season", "week")

    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        names, a, b = _numbered(pdf)
        week, size = pdf["week"].to_numpy(), len(names)
        n, scored, wins = (pdf[c].to_numpy(float) for c in ("n", "scored", "wins"))
        out = []
        for now in np.unique(week):
            past = (week < now) & (scored > 0)
            strength = solve_strengths(a[past], b[past], scored[past], wins[past], size)
            have = (np.bincount(a[past], wins[past], size)
                    + np.bincount(b[past], scored[past] - wins[past], size))
            left = week >= now
            team, other = np.concatenate([a[left], b[left]]), np.concatenate([b[left], a[left]])
            games_left = np.concatenate([n[left], n[left]])
            chance = strength[team] / (strength[team] + strength[other])
            need = np.ceil(bowl_wins - have).astype(int)
            out.append(pd.DataFrame({
                "season": pdf["season"].iloc[0], "week": now, "team": names, "wins": have,
                "games_left": np.bincount(team, games_left, size).astype(int),
                "expected_wins": have + np.bincount(team, games_left * chance, size),
                "bowl_chance": at_least(need, team, games_left, chance, bowl_wins)}))
        return pd.concat(out)

    return cells.groupBy("season").applyInPandas(
        project, "season int, week int, team string, wins double, games_left bigint, "
                 "expected_wins double, bowl_chance double")
