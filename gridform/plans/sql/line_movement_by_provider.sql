-- Open-to-close movement of spreads and totals per season and provider, distinct quotes.
WITH q AS (
  SELECT * FROM betting_lines
  QUALIFY row_number() OVER (PARTITION BY game_id, line_seq ORDER BY provider) = 1
), m AS (
  SELECT season, provider,
         CASE WHEN regexp_full_match(regexp_replace(spread, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(spread, '^\s+|\s+$', '', 'g') AS DOUBLE) END - CASE WHEN regexp_full_match(regexp_replace(spread_open, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(spread_open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS d_spread,
         CASE WHEN regexp_full_match(regexp_replace(over_under, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(over_under, '^\s+|\s+$', '', 'g') AS DOUBLE) END - CASE WHEN regexp_full_match(regexp_replace(over_under_open, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(over_under_open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS d_total
  FROM q
)
SELECT season, provider, count(d_spread) AS n_spreads, avg(abs(d_spread)) AS mean_abs_spread_move,
       avg(CASE WHEN d_spread IS NULL THEN NULL WHEN d_spread <> 0 THEN 1.0 ELSE 0.0 END) AS moved_share,
       avg(CASE WHEN d_spread IS NULL THEN NULL WHEN d_spread < 0 THEN 1.0 ELSE 0.0 END) AS toward_home_share,
       count(d_total) AS n_totals, avg(abs(d_total)) AS mean_abs_total_move
FROM m GROUP BY ALL
