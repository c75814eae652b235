-- Per game side: havoc counts (NULL if any input is NULL) and rates.
WITH kept AS (
  SELECT *,
         CASE WHEN contains(play_type, 'Inte') THEN 1 WHEN NOT contains(play_type, 'Inte') THEN 0 END AS i,
         CASE WHEN contains(play_text, 'broke') THEN 1 WHEN NOT contains(play_text, 'broke') THEN 0 END AS b,
         CASE WHEN yards_gained < 0 THEN 1 WHEN yards_gained >= 0 THEN 0 END AS t,
         fumble_vec AS f
  FROM (SELECT *, CASE WHEN (period = 1 AND abs(score_diff) > 43) OR (period = 2 AND abs(score_diff) > 37)
              OR (period = 3 AND abs(score_diff) > 27) OR (period = 4 AND abs(score_diff) > 22)
         THEN 1 ELSE 0 END AS garbage,
    CASE WHEN down = 1 AND yards_gained > 0.5::DOUBLE * distance THEN 1
         WHEN down = 2 AND yards_gained > 0.7::DOUBLE * distance THEN 1
         WHEN down IN (3, 4) AND yards_gained >= distance THEN 1 ELSE 0 END AS success,
    CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa_c FROM plays WHERE kickoff_play = 0 AND rush + pass = 1)
  WHERE garbage = 0
), agg AS (
  SELECT game_id, offense_play, defense_play,
         sum(pass)::BIGINT AS n_pass, sum(rush)::BIGINT AS n_rush,
         CASE WHEN count(i) = count(*) THEN sum(i)::BIGINT END AS intercep,
         CASE WHEN count(b) = count(*) THEN sum(b)::BIGINT END AS pbreak,
         CASE WHEN count(t) = count(*) THEN sum(t)::BIGINT END AS tfl,
         CASE WHEN count(f) = count(*) THEN sum(f)::BIGINT END AS fumb
  FROM kept GROUP BY ALL
)
SELECT *, (intercep + pbreak) / nullif(n_pass, 0) AS db_havoc,
       (tfl + fumb) / nullif(n_rush, 0) AS f7_havoc,
       intercep + pbreak + tfl + fumb AS havoc_tot,
       (intercep + pbreak + tfl + fumb) / nullif(n_pass + n_rush, 0) AS havoc
FROM agg
