-- Fourth-down choices per season and team, valued by the league's mean EPA in the same situation.
WITH p AS (
  SELECT year AS season, offense_play AS team, CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa,
         CASE WHEN rush + pass = 1 THEN 'go' WHEN punt = 1 THEN 'punt' WHEN contains(play_type, 'Field Goal') THEN 'kick' END AS choice,
         CASE WHEN distance <= 1 THEN 1 WHEN distance <= 3 THEN 2 WHEN distance <= 6 THEN 3 ELSE 4 END AS d,
         ceil(yards_to_goal / 10.0) AS z
  FROM (SELECT *, row_number() OVER (PARTITION BY play_id) AS copy FROM plays)
  WHERE copy = 1 AND down = 4 AND distance IS NOT NULL AND yards_to_goal IS NOT NULL
), k AS (SELECT * FROM p WHERE choice IS NOT NULL),
v AS (SELECT d, z, choice, avg(epa) AS value FROM k GROUP BY ALL),
s AS (SELECT d, z, avg(CAST(choice = 'go' AS INT)) AS share FROM k GROUP BY ALL),
b AS (SELECT d, z, max(value) AS best FROM v GROUP BY ALL)
SELECT season, team, count(*) AS n_fourth, count(*) FILTER (choice = 'go') AS n_go,
       avg(CAST(choice = 'go' AS INT)) AS go_rate, avg(share) AS expected_go_rate, avg(best - value) AS epa_lost
FROM k JOIN v USING (d, z, choice) JOIN s USING (d, z) JOIN b USING (d, z) GROUP BY 1, 2
