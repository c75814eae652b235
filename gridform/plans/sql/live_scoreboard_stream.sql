-- Latest row per game (greatest wallclock, NULL lowest, then greatest play_id) and feed counts.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY wallclock DESC NULLS LAST, play_id DESC) AS rn,
         max(wallclock) OVER (PARTITION BY game_id) AS lw,
         count(*) OVER (PARTITION BY game_id) AS n
  FROM plays
)
SELECT game_id, home, away, period,
       CASE WHEN offense_play = home THEN offense_score ELSE defense_score END AS home_score,
       CASE WHEN offense_play = home THEN defense_score ELSE offense_score END AS away_score,
       lw AS last_wallclock, n AS n_rows
FROM r WHERE rn = 1
