-- Preferred-spread error against the final margin, per season and season type.
WITH pref AS (
  SELECT * FROM (
    SELECT game_id, season, week, season_type,
           CASE WHEN coalesce(nullif(list_position(['consensus', 'teamrankings', 'numberfire', 'Caesars', 'Caesars (Pennsylvania)', 'William Hill (New Jersey)', 'SugarHouse', 'Bovada'], provider), 0), 9) < 9 THEN provider END AS provider,
           CASE WHEN regexp_full_match(regexp_replace(spread, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(spread, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS spread, formatted_spread, home_score, away_score,
           row_number() OVER (PARTITION BY game_id ORDER BY coalesce(nullif(list_position(['consensus', 'teamrankings', 'numberfire', 'Caesars', 'Caesars (Pennsylvania)', 'William Hill (New Jersey)', 'SugarHouse', 'Bovada'], provider), 0), 9), line_seq) AS rn,
           max(CASE WHEN regexp_full_match(regexp_replace(over_under, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(over_under, '^\s+|\s+$', '', 'g') AS DOUBLE) END) OVER (PARTITION BY game_id) AS over_under
    FROM betting_lines) WHERE rn = 1
), s AS (
  SELECT g.season, g.season_type, p.home_score - p.away_score + p.spread AS err
  FROM games g JOIN pref p ON p.game_id = g.game_id
  WHERE p.spread IS NOT NULL AND p.home_score IS NOT NULL AND p.away_score IS NOT NULL
)
SELECT season, season_type, count(*) AS n_games, avg(err) AS mean_error, avg(abs(err)) AS mean_abs_error,
       sqrt(avg(err * err)) AS rmse,
       avg(CASE WHEN err > 0 THEN 1.0 ELSE 0.0 END) AS home_cover_share,
       avg(CASE WHEN err < 0 THEN 1.0 ELSE 0.0 END) AS home_loss_share,
       avg(CASE WHEN err = 0 THEN 1.0 ELSE 0.0 END) AS push_share
FROM s GROUP BY ALL
