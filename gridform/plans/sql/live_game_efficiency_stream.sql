-- Final state of the streaming game-side efficiency: the batch result over the whole feed.
WITH cand AS (
  SELECT *, CASE WHEN (period = 1 AND abs(score_diff) > 43) OR (period = 2 AND abs(score_diff) > 37)
              OR (period = 3 AND abs(score_diff) > 27) OR (period = 4 AND abs(score_diff) > 22)
         THEN 1 ELSE 0 END AS garbage,
    CASE WHEN down = 1 AND yards_gained > 0.5::DOUBLE * distance THEN 1
         WHEN down = 2 AND yards_gained > 0.7::DOUBLE * distance THEN 1
         WHEN down IN (3, 4) AND yards_gained >= distance THEN 1 ELSE 0 END AS success,
    CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa_c
  FROM plays WHERE kickoff_play = 0 AND rush + pass = 1
), side AS (
  SELECT game_id, offense_play, defense_play,
         avg(garbage) AS garbage_rate, sum(garbage)::BIGINT AS n_garbage
  FROM cand GROUP BY ALL
)
SELECT k.game_id, k.offense_play, k.defense_play, min(k.week) AS week,
       count(*) AS n, coalesce(sum(epa_c), 0) AS epa_tot,
       coalesce(sum(epa_c), 0) / count(*) AS epa_pp,
       sum(success)::BIGINT AS success, sum(success) / count(*) AS sr,
       sum(pass)::BIGINT AS n_pass, sum(rush)::BIGINT AS n_rush,
       CASE WHEN count(yards_gained) = count(*) THEN sum(yards_gained)::BIGINT END AS yards,
       CASE WHEN count(yards_gained) = count(*) THEN sum(yards_gained) / count(*) END AS ypp,
       count(DISTINCT drive_id) AS n_drive,
       any_value(s.garbage_rate) AS garbage_rate, any_value(s.n_garbage) AS n_garbage
FROM cand k JOIN side s USING (game_id, offense_play, defense_play)
WHERE garbage = 0
GROUP BY k.game_id, k.offense_play, k.defense_play
