-- Flags for non-FBS sides; games between two non-FBS teams are left out.
WITH f AS (SELECT DISTINCT school FROM teams WHERE division = 'FBS'), x AS (
  SELECT game_id, season, home_team, away_team,
         CASE WHEN home_team IN (SELECT school FROM f) THEN 0 ELSE 1 END AS fcs_h,
         CASE WHEN away_team IN (SELECT school FROM f) THEN 0 ELSE 1 END AS fcs_a
  FROM games
)
SELECT * FROM x WHERE fcs_h = 0 OR fcs_a = 0
