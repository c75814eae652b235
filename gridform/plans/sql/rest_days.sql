-- Days since each team's previous game of the season (7 for the first).
WITH e AS (
  SELECT game_id, season, home_team AS team, 'home' AS side, CAST(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)) AS DATE) AS d FROM games
  UNION ALL
  SELECT game_id, season, away_team, 'away', CAST(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)) AS DATE) FROM games
), r AS (
  SELECT *, CASE WHEN d IS NULL THEN 7
                 ELSE coalesce(d - lag(d) OVER (PARTITION BY season, team ORDER BY d NULLS LAST, game_id), 7)
            END AS rest
  FROM e
)
SELECT g.game_id, g.season, g.home_team, g.away_team, h.rest AS home_rest, a.rest AS away_rest
FROM games g
JOIN r h ON h.game_id = g.game_id AND h.side = 'home'
JOIN r a ON a.game_id = g.game_id AND a.side = 'away'
