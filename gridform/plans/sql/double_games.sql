-- Two rows per game with the side's margin and outcome.
WITH s AS (
  SELECT game_id, season, week, CASE WHEN season_type = 'regular' THEN 'REG' ELSE 'BOWL' END AS game_type,
         home_team AS team, away_team AS opp, home_points - away_points AS result FROM games
  UNION ALL
  SELECT game_id, season, week, CASE WHEN season_type = 'regular' THEN 'REG' ELSE 'BOWL' END,
         away_team, home_team, away_points - home_points FROM games
)
SELECT *, CASE WHEN result > 0 THEN 1.0 WHEN result < 0 THEN 0.0 WHEN result = 0 THEN 0.5 END AS outcome
FROM s
