-- First non-garbage scrimmage play of each drive within its game side.
WITH kept AS (
  SELECT * FROM (SELECT *, CASE WHEN (period = 1 AND abs(score_diff) > 43) OR (period = 2 AND abs(score_diff) > 37)
              OR (period = 3 AND abs(score_diff) > 27) OR (period = 4 AND abs(score_diff) > 22)
         THEN 1 ELSE 0 END AS garbage,
    CASE WHEN down = 1 AND yards_gained > 0.5::DOUBLE * distance THEN 1
         WHEN down = 2 AND yards_gained > 0.7::DOUBLE * distance THEN 1
         WHEN down IN (3, 4) AND yards_gained >= distance THEN 1 ELSE 0 END AS success,
    CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa_c FROM plays WHERE kickoff_play = 0 AND rush + pass = 1)
  WHERE garbage = 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, offense_play, defense_play, drive_id
                               ORDER BY drive_number, play_number, play_id) AS rn
  FROM kept
)
SELECT game_id, offense_play, defense_play, drive_id,
       CASE WHEN drive_result = 'TD' THEN 1 WHEN drive_result IS NOT NULL THEN 0 END AS drive_td,
       drive_start_yards_to_goal AS available_yards,
       drive_end_yards_to_goal AS final_yards,
       drive_start_yards_to_goal - drive_end_yards_to_goal AS drive_yards
FROM ranked WHERE rn = 1
