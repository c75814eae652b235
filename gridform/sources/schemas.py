"""Declared schemas of the landed feeds.

Each feed is read with its declared schema; a file that lacks a declared
column, or stores it with another type, is rejected before any job runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GAMES = _struct(
    ("game_id", _L), ("season", _I), ("week", _I), ("season_type", _S),
    ("start_date", _S), ("start_time_tbd", _B), ("completed", _B),
    ("neutral_site", _B), ("conference_game", _B), ("attendance", _L),
    ("venue_id", _I), ("venue", _S),
    ("home_id", _I), ("home_team", _S), ("home_conference", _S),
    ("home_division", _S), ("home_points", _L),
    ("home_line_scores", T.ArrayType(_I)), ("home_pregame_elo", _L),
    ("home_postgame_elo", _L),
    ("away_id", _I), ("away_team", _S), ("away_conference", _S),
    ("away_division", _S), ("away_points", _L),
    ("away_line_scores", T.ArrayType(_I)), ("away_pregame_elo", _L),
    ("away_postgame_elo", _L),
    ("excitement_index", _D), ("highlights", _S), ("notes", _S),
)

BETTING_LINES = _struct(
    ("game_id", _L), ("line_seq", _I), ("season", _I), ("season_type", _S),
    ("week", _I), ("start_date", _S), ("home_team", _S),
    ("home_conference", _S), ("home_score", _I), ("away_team", _S),
    ("away_conference", _S), ("away_score", _I), ("provider", _S),
    ("spread", _S), ("formatted_spread", _S), ("spread_open", _S),
    ("over_under", _S), ("over_under_open", _S), ("home_moneyline", _S),
    ("away_moneyline", _S),
)

PLAYS = _struct(
    ("play_id", _L), ("game_id", _L), ("drive_id", _L), ("drive_number", _I),
    ("play_number", _I), ("year", _I), ("week", _I), ("season_type", _S),
    ("wallclock", _TS), ("period", _I), ("offense_play", _S),
    ("defense_play", _S), ("home", _S), ("away", _S), ("offense_score", _I),
    ("defense_score", _I), ("score_diff", _I), ("down", _I), ("distance", _I),
    ("yards_to_goal", _I), ("yards_gained", _I), ("play_type", _S),
    ("play_text", _S), ("EPA", _D), ("kickoff_play", _I), ("punt", _I),
    ("rush", _I), ("pass", _I), ("fumble_vec", _I), ("firstD_by_yards", _I),
    ("td_play", _I), ("turnover", _I), ("penalty_flag", _I),
    ("drive_result", _S), ("drive_start_yards_to_goal", _I),
    ("drive_end_yards_to_goal", _I), ("fg_make_prob", _D),
    ("SHARP_RERUN", _D),
)

TEAMS = _struct(
    ("team_id", _I), ("school", _S), ("abbreviation", _S),
    ("conference", _S), ("division", _S),
)

TEAM_ALIASES = _struct(("variant", _S), ("school", _S))

RETURNING_USAGE = _struct(
    ("season", _I), ("team", _S), ("conference", _S), ("total_ppa", _D),
    ("total_passing_ppa", _D), ("total_receiving_ppa", _D),
    ("total_rushing_ppa", _D), ("percent_ppa", _D),
    ("percent_passing_ppa", _D), ("percent_receiving_ppa", _D),
    ("percent_rushing_ppa", _D), ("usage", _D), ("passing_usage", _D),
    ("receiving_usage", _D), ("rushing_usage", _D),
)

TEAM_TALENT = _struct(("year", _I), ("school", _S), ("talent", _D))

RATING_PAGES = _struct(
    ("page_id", _L), ("season", _I), ("kind", _S), ("page_no", _I),
    ("url", _S), ("fetched_at", _TS), ("html", _S),
)

FEEDS: dict[str, T.StructType] = {
    "games": GAMES,
    "betting_lines": BETTING_LINES,
    "plays": PLAYS,
    "teams": TEAMS,
    "team_aliases": TEAM_ALIASES,
    "returning_usage": RETURNING_USAGE,
    "team_talent": TEAM_TALENT,
    "rating_pages": RATING_PAGES,
}
