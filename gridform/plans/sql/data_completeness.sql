-- Per season: coverage of the play and quote feeds, canceled games and orphan feed rows.
SELECT g.season, count(*) AS n_games,
       count(*) FILTER (WHERE home_points IS NULL OR away_points IS NULL) AS n_no_score,
       count(*) FILTER (WHERE game_id IN (SELECT game_id FROM plays)) AS n_with_plays,
       count(*) FILTER (WHERE game_id IN (SELECT game_id FROM betting_lines)) AS n_with_quotes,
       coalesce(any_value(op.n), 0) AS orphan_play_games,
       coalesce(any_value(oq.n), 0) AS orphan_quote_games
FROM games g
LEFT JOIN (SELECT year AS season, count(DISTINCT game_id) AS n FROM plays
           WHERE game_id NOT IN (SELECT game_id FROM games) GROUP BY 1) op ON op.season = g.season
LEFT JOIN (SELECT season, count(DISTINCT game_id) AS n FROM betting_lines
           WHERE game_id NOT IN (SELECT game_id FROM games) GROUP BY 1) oq ON oq.season = g.season
GROUP BY g.season
