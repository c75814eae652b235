-- Zero-filled per-game means of a team's season, as week 0 of the next season.
WITH tge AS (
WITH eff AS (
WITH cand AS (
  SELECT *, CASE WHEN (period = 1 AND abs(score_diff) > 43) OR (period = 2 AND abs(score_diff) > 37)
              OR (period = 3 AND abs(score_diff) > 27) OR (period = 4 AND abs(score_diff) > 22)
         THEN 1 ELSE 0 END AS garbage,
    CASE WHEN down = 1 AND yards_gained > 0.5::DOUBLE * distance THEN 1
         WHEN down = 2 AND yards_gained > 0.7::DOUBLE * distance THEN 1
         WHEN down IN (3, 4) AND yards_gained >= distance THEN 1 ELSE 0 END AS success,
    CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa_c
  FROM plays WHERE kickoff_play = 0 AND rush + pass = 1
), side AS (
  SELECT game_id, offense_play, defense_play,
         avg(garbage) AS garbage_rate, sum(garbage)::BIGINT AS n_garbage
  FROM cand GROUP BY ALL
)
SELECT k.game_id, k.offense_play, k.defense_play, min(k.week) AS week,
       count(*) AS n, coalesce(sum(epa_c), 0) AS epa_tot,
       coalesce(sum(epa_c), 0) / count(*) AS epa_pp,
       sum(success)::BIGINT AS success, sum(success) / count(*) AS sr,
       sum(pass)::BIGINT AS n_pass, sum(rush)::BIGINT AS n_rush,
       CASE WHEN count(yards_gained) = count(*) THEN sum(yards_gained)::BIGINT END AS yards,
       CASE WHEN count(yards_gained) = count(*) THEN sum(yards_gained) / count(*) END AS ypp,
       count(DISTINCT drive_id) AS n_drive,
       any_value(s.garbage_rate) AS garbage_rate, any_value(s.n_garbage) AS n_garbage
FROM cand k JOIN side s USING (game_id, offense_play, defense_play)
WHERE garbage = 0
GROUP BY k.game_id, k.offense_play, k.defense_play
), spine AS (
SELECT * FROM (
  SELECT season, week, season_type, game_id, 'home' AS location, home_team AS team, away_team AS opponent FROM games
  UNION ALL
  SELECT season, week, season_type, game_id, 'away', away_team, home_team FROM games
) WHERE team <> opponent
), st AS (
  SELECT game_id, offense_play, defense_play, count(*) FILTER (WHERE punt = 1) AS n_punts
  FROM plays WHERE punt = 1 OR contains(play_type, 'Field Goal') GROUP BY ALL
)
SELECT s.season, s.week, s.game_id, s.location, s.team, s.opponent,
       o.n AS n_off, o.epa_pp AS epa_pp_off, o.sr AS sr_off,
       d.n AS n_def, d.epa_pp AS epa_pp_def, d.sr AS sr_def,
       st.n_punts AS n_punts_off, st.n_punts AS n_punts_def
FROM spine s
LEFT JOIN eff o ON o.game_id = s.game_id AND o.offense_play = s.team AND o.defense_play = s.opponent
LEFT JOIN eff d ON d.game_id = s.game_id AND d.offense_play = s.opponent AND d.defense_play = s.team
LEFT JOIN st ON st.game_id = s.game_id AND st.offense_play = s.team AND st.defense_play = s.opponent
)
SELECT season + 1 AS season, 0 AS week, team,
       avg(coalesce(n_off, 0)) AS n_off, avg(coalesce(epa_pp_off, 0)) AS epa_pp_off,
       avg(coalesce(sr_off, 0)) AS sr_off, avg(coalesce(n_def, 0)) AS n_def,
       avg(coalesce(epa_pp_def, 0)) AS epa_pp_def, avg(coalesce(sr_def, 0)) AS sr_def
FROM tge GROUP BY season, team
