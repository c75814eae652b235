"""The efficiency formulas in plain pandas, one group of plays at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd

LEADS = {1: 43, 2: 37, 3: 27, 4: 22}


def flagged(plays: pd.DataFrame) -> pd.DataFrame:
    """Scrimmage plays with garbage and success flags."""
    p = plays[(plays.kickoff_play == 0) & (plays["rush"] + plays["pass"] == 1)].copy()
    p["garbage"] = p.score_diff.abs() > p.period.map(LEADS).fillna(np.inf)
    need = p.distance * p.down.map({1: .5, 2: .7, 3: 1, 4: 1})
    p["success"] = np.where(p.down <= 2, p.yards_gained > need, p.yards_gained >= need)
    return p


def ratio(a, b):
    return a / b if a is not None and b else None


def strict(values: pd.Series):
    """Sum, or None as soon as a value is missing."""
    return None if values.isna().any() else float(values.sum())


def mean(values: pd.Series):
    return None if values.isna().all() else float(values.mean())


def efficiency(group: pd.DataFrame) -> dict | None:
    """All metrics of one group of flagged plays; None if all are garbage."""
    p = group[~group.garbage].sort_values(["drive_number", "play_number", "play_id"])
    if p.empty:
        return None
    n, passes, runs = len(p), p[p["pass"] == 1], p[p["rush"] == 1]
    drives = p.drop_duplicates("drive_id")
    parts = [strict(p.play_type.str.contains("Inte").astype(float)),
             strict(p.play_text.str.contains("broke").astype(object).where(p.play_text.notna()).astype(float)),
             strict(p.yards_gained.lt(0).astype(float).where(p.yards_gained.notna())), strict(p.fumble_vec)]
    add = lambda *v: None if None in v else sum(v)
    start, end = drives.drive_start_yards_to_goal, drives.drive_end_yards_to_goal
    yards, firsts = strict(p.yards_gained), strict(p.firstD_by_yards)
    out = {
        "n": n, "EPA_tot": p.EPA.sum(), "EPApp": p.EPA.sum() / n, "EPA_rush_tot": runs.EPA.sum(),
        "EPA_pass_tot": passes.EPA.sum(), "EPApp_rush": mean(runs.EPA), "EPApp_pass": mean(passes.EPA),
        "explosiveness": mean(p.EPA[p.success]), "success": p.success.sum(), "sr": p.success.sum() / n,
        "success_pass": passes.success.sum(), "n_pass": len(passes), "sr_pass": ratio(passes.success.sum(), len(passes)),
        "success_rush": runs.success.sum(), "n_rush": len(runs), "sr_rush": ratio(runs.success.sum(), len(runs)),
        "db_havoc": ratio(add(*parts[:2]), len(passes)), "f7_havoc": ratio(add(*parts[2:]), len(runs)),
        "havoc": ratio(add(*parts), n), "havoc_tot": add(*parts), "n_drive": len(drives), "tds": p.td_play.sum(),
        "td_rate": p.td_play.sum() / len(drives), "to_rate": ratio(strict(p.turnover), len(drives)),
        "first_downs": firsts, "first_down_rate": ratio(firsts, n), "yards": yards, "ypp": ratio(yards, n),
        "avg_distance": mean(p.distance), "available_yards": start.sum(), "drive_yards": (start - end).sum(),
        "available_yard_perc": ratio((start - end).sum(), start.sum()), "penalty": p.penalty_flag.sum(),
        "penalty_rate": p.penalty_flag.sum() / n, "garbage_rate": group.garbage.mean(), "n_garbage": group.garbage.sum(),
        "exp_EPA_tot": mean(p.EPA[p.EPA > 0]),
        "rush_rate": len(runs) / n}
    return {k: None if v is None else float(v) for k, v in out.items()}


def rolled_up(plays: pd.DataFrame, *keys: str) -> dict[tuple, dict]:
    """Metrics per group of the keys."""
    found = {key: efficiency(g) for key, g in flagged(plays).groupby(list(keys))}
    return {key: metrics for key, metrics in found.items() if metrics}
