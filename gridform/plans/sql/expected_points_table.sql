-- Mean points of the next score of the half, by down, distance and field zone.
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY play_id) AS copy FROM plays) WHERE copy = 1
), last AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, drive_id ORDER BY play_number DESC, play_id DESC) AS place FROM p
), scores AS (
  SELECT game_id, drive_id, drive_number, offense_play, CASE WHEN period IN (1, 2) THEN 1 WHEN period IN (3, 4) THEN 2 END AS half,
         CASE drive_result WHEN 'TD' THEN 7 WHEN 'FG' THEN 3 WHEN 'SAFETY' THEN -2 END AS worth
  FROM last WHERE place = 1 AND drive_result IN ('TD', 'FG', 'SAFETY')
), r AS (
  SELECT play_id, game_id, drive_number, offense_play, down, CASE WHEN period <= 2 THEN 1 ELSE 2 END AS half,
         CASE WHEN distance <= 3 THEN '1-3' WHEN distance <= 6 THEN '4-6' WHEN distance <= 9 THEN '7-9' ELSE '10+' END AS distance_band,
         CAST(ceil(yards_to_goal / 10.0) AS INT) AS field_zone
  FROM p WHERE period BETWEEN 1 AND 4 AND kickoff_play = 0 AND (rush + pass + punt = 1 OR contains(play_type, 'Field Goal'))
           AND down IS NOT NULL AND distance IS NOT NULL AND yards_to_goal IS NOT NULL
), v AS (
  SELECT r.*, s.worth, s.offense_play AS scorer,
         row_number() OVER (PARTITION BY r.play_id ORDER BY s.drive_number, s.drive_id) AS place
  FROM r LEFT JOIN scores s ON s.game_id = r.game_id AND s.half = r.half AND s.drive_number >= r.drive_number
)
SELECT down, distance_band, field_zone, count(*) AS n,
       avg(CASE WHEN worth IS NULL THEN 0 WHEN scorer = offense_play THEN worth ELSE -worth END) AS expected_points
FROM v WHERE place = 1 GROUP BY 1, 2, 3
