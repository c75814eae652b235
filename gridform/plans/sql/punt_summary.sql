-- Per game side: punts, summed punt score and summed punt EPA.
SELECT game_id, offense_play, defense_play, count(*) AS n_punts,
       coalesce(sum(CASE WHEN isnan(SHARP_RERUN) THEN NULL ELSE SHARP_RERUN END), 0) AS SHARP_RERUN_tot,
       coalesce(sum(CASE WHEN isnan(EPA) THEN NULL ELSE EPA END), 0) AS epa_punts
FROM plays WHERE punt = 1 GROUP BY ALL
