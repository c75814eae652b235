-- Implied home chances of moneylines against results, per provider and tenth of the chance.
WITH q AS (
  SELECT DISTINCT game_id, line_seq, provider,
         regexp_replace(home_moneyline, '^\s+|\s+$', '', 'g') AS hm, regexp_replace(away_moneyline, '^\s+|\s+$', '', 'g') AS am
  FROM betting_lines
), n AS (
  SELECT *, CAST(hm AS DOUBLE) AS h0, CAST(am AS DOUBLE) AS a0 FROM q
  WHERE regexp_full_match(hm, '[+-]?[0-9]+') AND regexp_full_match(am, '[+-]?[0-9]+')
), c AS (
  SELECT provider, CASE WHEN h0 > 0 THEN 100 / (h0 + 100) ELSE -h0 / (100 - h0) END AS h,
         CASE WHEN a0 > 0 THEN 100 / (a0 + 100) ELSE -a0 / (100 - a0) END AS a,
         home_points > away_points AS won
  FROM n JOIN games USING (game_id)
  WHERE abs(h0) >= 100 AND abs(a0) >= 100 AND home_points <> away_points
)
SELECT provider, CAST(floor(10 * (h / (h + a))) AS INT) AS chance_band, count(*) AS n_quotes, avg(h / (h + a)) AS mean_chance,
       avg(CAST(won AS INT)) AS home_win_share, avg(h + a - 1) AS mean_hold
FROM c GROUP BY 1, 2
