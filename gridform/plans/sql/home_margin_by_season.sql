-- Average home margin and home win share at non-neutral sites.
SELECT season, season_type, count(*) AS n_games, avg(home_points - away_points) AS avg_margin,
       avg(CASE WHEN home_points > away_points THEN 1.0 ELSE 0.0 END) AS home_win_share
FROM games
WHERE NOT neutral_site AND home_points IS NOT NULL AND away_points IS NOT NULL
GROUP BY ALL
