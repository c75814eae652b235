-- Postseason games move to one week after the largest week of all games.
SELECT game_id, season, season_type, week,
       CASE WHEN season_type = 'regular' THEN week ELSE (SELECT max(week) FROM games) + 1 END AS model_week
FROM games
