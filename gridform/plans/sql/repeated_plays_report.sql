-- Per season: rows, distinct complete rows, repeats and games with repeats.
WITH g AS (
  SELECT year, game_id, count(*) AS c
  FROM plays
  GROUP BY play_id, game_id, drive_id, drive_number, play_number, year, week, season_type, wallclock, period, offense_play, defense_play, home, away, offense_score, defense_score, score_diff, down, distance, yards_to_goal, yards_gained, play_type, play_text, EPA, kickoff_play, punt, rush, pass, fumble_vec, firstD_by_yards, td_play, turnover, penalty_flag, drive_result, drive_start_yards_to_goal, drive_end_yards_to_goal, fg_make_prob, SHARP_RERUN
)
SELECT year AS season, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct,
       (sum(c) - count(*))::BIGINT AS n_repeated,
       count(DISTINCT game_id) FILTER (WHERE c > 1) AS n_games_affected
FROM g GROUP BY year
