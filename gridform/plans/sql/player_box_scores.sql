-- Rushing, passing and receiving totals of the players named in the play texts.
WITH t AS (
  SELECT game_id, offense_play AS team, play_text AS x, coalesce(yards_gained, 0) AS y, coalesce(td_play, 0) AS td,
         CASE WHEN regexp_matches(play_text, '(?s)^.*? run for ') THEN 1
              WHEN regexp_matches(play_text, '(?s)^.*? -?[0-9]+ Yd Run') THEN 2
              WHEN regexp_matches(play_text, '(?s)^.*? pass complete to .*? for ') THEN 3
              WHEN regexp_matches(play_text, '(?s)^.*? -?[0-9]+ Yd pass from .*? \(') THEN 4
              WHEN regexp_matches(play_text, '(?s)^.*? pass incomplete') THEN 5
              WHEN regexp_matches(play_text, '(?s)^.*? pass intercepted') THEN 6 END AS form
  FROM (SELECT *, row_number() OVER (PARTITION BY play_id) AS copy FROM plays) WHERE copy = 1
), r AS (
  SELECT game_id, team, y, td, CASE WHEN form <= 2 THEN 'run' WHEN form <= 4 THEN 'hit' WHEN form = 5 THEN 'miss' ELSE 'int' END AS k,
         CASE form WHEN 1 THEN regexp_extract(x, '(?s)^(.*?) run for ', 1)
                   WHEN 2 THEN regexp_extract(x, '(?s)^(.*?) -?[0-9]+ Yd Run', 1)
                   WHEN 3 THEN regexp_extract(x, '(?s)^(.*?) pass complete to .*? for ', 1)
                   WHEN 4 THEN regexp_extract(x, '(?s)^.*? -?[0-9]+ Yd pass from (.*?) \(', 1)
                   WHEN 5 THEN regexp_extract(x, '(?s)^(.*?) pass incomplete', 1)
                   ELSE regexp_extract(x, '(?s)^(.*?) pass intercepted', 1) END AS player
  FROM t WHERE form IS NOT NULL
  UNION ALL
  SELECT game_id, team, y, td, 'catch',
         CASE form WHEN 3 THEN regexp_extract(x, '(?s)^.*? pass complete to (.*?) for ', 1)
                   ELSE regexp_extract(x, '(?s)^(.*?) -?[0-9]+ Yd pass from .*? \(', 1) END
  FROM t WHERE form IN (3, 4)
)
SELECT game_id, team, regexp_replace(player, '^\s+|\s+$', '', 'g') AS player,
       count(*) FILTER (k = 'run') AS carries,
       coalesce(sum(y) FILTER (k = 'run'), 0) AS rush_yards, coalesce(sum(td) FILTER (k = 'run'), 0) AS rush_tds,
       count(*) FILTER (k IN ('hit', 'miss', 'int')) AS attempts, count(*) FILTER (k = 'hit') AS completions,
       count(*) FILTER (k = 'int') AS interceptions,
       coalesce(sum(y) FILTER (k = 'hit'), 0) AS pass_yards, coalesce(sum(td) FILTER (k = 'hit'), 0) AS pass_tds,
       count(*) FILTER (k = 'catch') AS catches,
       coalesce(sum(y) FILTER (k = 'catch'), 0) AS catch_yards, coalesce(sum(td) FILTER (k = 'catch'), 0) AS catch_tds
FROM r GROUP BY 1, 2, 3
