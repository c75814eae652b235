-- Per season and provider: games, distinct quotes and rows.
SELECT season, provider, count(DISTINCT game_id) AS n_games,
       count(DISTINCT (game_id, line_seq)) AS n_quotes, count(*) AS n_rows
FROM betting_lines GROUP BY ALL
