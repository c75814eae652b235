-- Per game side: rush/pass EPA and split success of non-garbage plays.
WITH kept AS (
  SELECT * FROM (SELECT *, CASE WHEN (period = 1 AND abs(score_diff) > 43) OR (period = 2 AND abs(score_diff) > 37)
              OR (period = 3 AND abs(score_diff) > 27) OR (period = 4 AND abs(score_diff) > 22)
         THEN 1 ELSE 0 END AS garbage,
    CASE WHEN down = 1 AND yards_gained > 0.5::DOUBLE * distance THEN 1
         WHEN down = 2 AND yards_gained > 0.7::DOUBLE * distance THEN 1
         WHEN down IN (3, 4) AND yards_gained >= distance THEN 1 ELSE 0 END AS success,
    CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa_c FROM plays WHERE kickoff_play = 0 AND rush + pass = 1)
  WHERE garbage = 0
)
SELECT game_id, offense_play, defense_play,
       coalesce(sum(CASE WHEN rush = 1 THEN epa_c END), 0) AS epa_rush_tot,
       coalesce(sum(CASE WHEN pass = 1 THEN epa_c END), 0) AS epa_pass_tot,
       avg(CASE WHEN rush = 1 THEN epa_c END) AS epapp_rush,
       avg(CASE WHEN pass = 1 THEN epa_c END) AS epapp_pass,
       avg(CASE WHEN success = 1 THEN epa_c END) AS explosiveness,
       avg(CASE WHEN epa_c > 0 THEN epa_c END) AS exp_epa_tot,
       coalesce(sum(CASE WHEN pass = 1 THEN success END), 0)::BIGINT AS success_pass,
       sum(pass)::BIGINT AS n_pass,
       coalesce(sum(CASE WHEN pass = 1 THEN success END), 0) / nullif(sum(pass), 0) AS sr_pass,
       coalesce(sum(CASE WHEN rush = 1 THEN success END), 0)::BIGINT AS success_rush,
       sum(rush)::BIGINT AS n_rush,
       coalesce(sum(CASE WHEN rush = 1 THEN success END), 0) / nullif(sum(rush), 0) AS sr_rush,
       avg(distance) AS avg_distance
FROM kept GROUP BY game_id, offense_play, defense_play
