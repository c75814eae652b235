-- Non-garbage scrimmage plays with their game side's garbage share.
WITH cand AS (
  SELECT *, CASE WHEN (period = 1 AND abs(score_diff) > 43) OR (period = 2 AND abs(score_diff) > 37)
              OR (period = 3 AND abs(score_diff) > 27) OR (period = 4 AND abs(score_diff) > 22)
         THEN 1 ELSE 0 END AS garbage,
    CASE WHEN down = 1 AND yards_gained > 0.5::DOUBLE * distance THEN 1
         WHEN down = 2 AND yards_gained > 0.7::DOUBLE * distance THEN 1
         WHEN down IN (3, 4) AND yards_gained >= distance THEN 1 ELSE 0 END AS success,
    CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa_c FROM plays WHERE kickoff_play = 0 AND rush + pass = 1
), side AS (
  SELECT game_id, offense_play, defense_play,
         avg(garbage) AS garbage_rate, sum(garbage)::BIGINT AS n_garbage
  FROM cand GROUP BY ALL
)
SELECT play_id, game_id, drive_id, offense_play, defense_play, garbage_rate, n_garbage
FROM cand JOIN side USING (game_id, offense_play, defense_play)
WHERE garbage = 0
