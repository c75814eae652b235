-- Full join of the punt and field-goal summaries, missing numbers read as 0.
WITH p AS (
  SELECT game_id, offense_play, defense_play, count(*) AS n_punts,
         coalesce(sum(CASE WHEN isnan(SHARP_RERUN) THEN NULL ELSE SHARP_RERUN END), 0) AS SHARP_RERUN_tot,
         coalesce(sum(CASE WHEN isnan(EPA) THEN NULL ELSE EPA END), 0) AS epa_punts
  FROM plays WHERE punt = 1 GROUP BY ALL
), k AS (
  SELECT game_id, offense_play, defense_play, count(*) AS n_fg_att,
         count(*) FILTER (WHERE contains(play_type, 'Good')) AS n_fg_make,
         CASE WHEN count(CASE WHEN isnan(fg_make_prob) THEN NULL ELSE fg_make_prob END) = count(*)
              THEN sum(fg_make_prob) END AS exp_fg_make
  FROM plays WHERE contains(play_type, 'Field Goal') GROUP BY ALL
)
SELECT game_id, offense_play, defense_play,
       coalesce(n_punts, 0) AS n_punts, coalesce(SHARP_RERUN_tot, 0) AS SHARP_RERUN_tot,
       coalesce(epa_punts, 0) AS epa_punts, coalesce(n_fg_att, 0) AS n_fg_att,
       coalesce(n_fg_make, 0) AS n_fg_make, coalesce(exp_fg_make, 0) AS exp_fg_make
FROM p FULL JOIN k USING (game_id, offense_play, defense_play)
