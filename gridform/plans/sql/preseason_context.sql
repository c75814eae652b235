-- Scheduled team-seasons with returning usage and talent.
WITH t AS (
  SELECT DISTINCT season, home_team AS team FROM games
  UNION
  SELECT DISTINCT season, away_team FROM games
)
SELECT t.season, t.team, u.usage, u.passing_usage, u.receiving_usage, u.rushing_usage, k.talent
FROM t
LEFT JOIN returning_usage u ON u.season = t.season AND u.team = t.team
LEFT JOIN team_talent k ON k.year = t.season AND k.school = t.team
