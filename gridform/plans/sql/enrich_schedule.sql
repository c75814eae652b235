-- Game type, location, margin and kickoff shifted 7 hours from UTC.
SELECT game_id, season, week, season_type,
       CASE WHEN season_type = 'regular' THEN 'REG' ELSE 'BOWL' END AS game_type,
       CASE WHEN neutral_site THEN 'Neutral' ELSE 'Home' END AS location,
       home_points - away_points AS result,
       (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR) AS kickoff,
       CAST(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)) AS DATE) AS date,
       strftime(CAST(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)) AS DATE), '%a') AS day,
       strftime(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)), '%H:%M:%S') AS time
FROM games
