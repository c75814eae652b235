"""Physical-plan properties that keep the queries cheap on large inputs."""

from __future__ import annotations

import re

from gridform.plans import pages, plays, schedule, season
from gridform.sources.html import html_table_rows
from gridform.sources.tables import read_pages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str):
    out = []
    for line in plan.split("\n"):
        m = re.search(r"FileScan parquet \[([^\]]*)\]", line)
        if m:
            pushed = re.search(r"PushedFilters: \[([^\]]*)\]", line)
            out.append((m.group(1).split(","), pushed.group(1) if pushed else ""))
    return out


def test_flagship_prunes_pushes_and_shuffles_twice(spark, sf001):
    plan = physical(plays.offense_game_efficiency(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Window" not in plan and "SortMergeJoin" not in plan
    (columns, pushed), = scans(plan)
    assert len(columns) < 20
    assert "EqualTo(kickoff_play,0)" in pushed
    assert not any(n in plan for n in PYTHON_NODES)


def test_preferred_line_is_one_aggregation(spark, sf001):
    plan = physical(schedule.preferred_line(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Window" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_special_teams_needs_no_join(spark, sf001):
    plan = physical(plays.special_teams(spark, sf001))
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_page_parsing_stays_in_the_jvm(spark, sf001):
    plan = physical(html_table_rows(read_pages(spark, sf001)))
    assert not any(n in plan for n in PYTHON_NODES)
    section_plan = physical(pages.section_rows(spark, sf001))
    # The per-page window reuses the page partitioning of the parse.
    assert section_plan.count("Exchange hashpartitioning") == 1


def test_season_rollup_shares_drive_cells(spark, sf001):
    plan = physical(plays.season_efficiency_rollup(spark, sf001))
    assert "Window" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_play_rollups_aggregate_by_hash(spark, sf001):
    for query in (plays.season_efficiency_rollup, plays.game_drive_rates,
                  plays.drive_attribution, season.team_game_stats):
        assert "SortAggregate" not in physical(query(spark, sf001)), query.__name__
