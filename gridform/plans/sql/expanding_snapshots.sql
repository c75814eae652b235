-- Each team-game row in every snapshot from its model week to its season's last model week.
WITH s AS (
  SELECT game_id, season, week, season_type, 'home' AS location, home_team AS team, away_team AS opponent FROM games
  UNION ALL
  SELECT game_id, season, week, season_type, 'away', away_team, home_team FROM games
), m AS (
  SELECT *, CASE WHEN season_type = 'regular' THEN week ELSE (SELECT max(week) FROM games) + 1 END AS model_week
  FROM s
), l AS (SELECT season, max(model_week) AS last_week FROM m GROUP BY season)
SELECT m.season, unnest(range(model_week, last_week + 1)) AS snapshot_week, game_id, location, team,
       opponent, model_week
FROM m JOIN l USING (season)
