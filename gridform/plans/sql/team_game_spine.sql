-- Two rows per game: each team with its opponent and role.
SELECT * FROM (
  SELECT season, week, season_type, game_id, 'home' AS location, home_team AS team, away_team AS opponent FROM games
  UNION ALL
  SELECT season, week, season_type, game_id, 'away', away_team, home_team FROM games
) WHERE team <> opponent
