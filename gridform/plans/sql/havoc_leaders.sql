-- Top ten defenses per season by havoc events per non-garbage scrimmage play.
WITH kept AS (
  SELECT * FROM (SELECT *, CASE WHEN (period = 1 AND abs(score_diff) > 43) OR (period = 2 AND abs(score_diff) > 37)
              OR (period = 3 AND abs(score_diff) > 27) OR (period = 4 AND abs(score_diff) > 22)
         THEN 1 ELSE 0 END AS garbage,
    CASE WHEN down = 1 AND yards_gained > 0.5::DOUBLE * distance THEN 1
         WHEN down = 2 AND yards_gained > 0.7::DOUBLE * distance THEN 1
         WHEN down IN (3, 4) AND yards_gained >= distance THEN 1 ELSE 0 END AS success,
    CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa_c FROM plays WHERE kickoff_play = 0 AND rush + pass = 1)
  WHERE garbage = 0
), team AS (
  SELECT year AS season, defense_play AS team, count(*) AS n,
         sum(CASE WHEN yards_gained < 0 THEN 1 ELSE 0 END + coalesce(fumble_vec, 0)
             + CASE WHEN contains(play_type, 'Inte') THEN 1 ELSE 0 END
             + CASE WHEN contains(play_text, 'broke') THEN 1 ELSE 0 END)::BIGINT AS havoc_events
  FROM kept GROUP BY ALL
), ranked AS (
  SELECT season, row_number() OVER (PARTITION BY season ORDER BY havoc_events / n DESC, n DESC,
                                    team ASC) AS rank,
         team, n, havoc_events, havoc_events / n AS havoc_rate
  FROM team
)
SELECT * FROM ranked WHERE rank <= 10
