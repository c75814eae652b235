-- Per game side: drive, touchdown, turnover, first-down, field-position and penalty rates.
WITH kept AS (
  SELECT * FROM (SELECT *, CASE WHEN (period = 1 AND abs(score_diff) > 43) OR (period = 2 AND abs(score_diff) > 37)
              OR (period = 3 AND abs(score_diff) > 27) OR (period = 4 AND abs(score_diff) > 22)
         THEN 1 ELSE 0 END AS garbage,
    CASE WHEN down = 1 AND yards_gained > 0.5::DOUBLE * distance THEN 1
         WHEN down = 2 AND yards_gained > 0.7::DOUBLE * distance THEN 1
         WHEN down IN (3, 4) AND yards_gained >= distance THEN 1 ELSE 0 END AS success,
    CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa_c FROM plays WHERE kickoff_play = 0 AND rush + pass = 1)
  WHERE garbage = 0
), firsts AS (
  SELECT game_id, offense_play, defense_play,
         coalesce(sum(drive_start_yards_to_goal), 0)::BIGINT AS available_yards,
         coalesce(sum(drive_start_yards_to_goal - drive_end_yards_to_goal), 0)::BIGINT AS drive_yards
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, offense_play, defense_play, drive_id
                                     ORDER BY drive_number, play_number, play_id) AS rn FROM kept)
  WHERE rn = 1 GROUP BY ALL
), agg AS (
  SELECT game_id, offense_play, defense_play, count(*) AS n,
         count(DISTINCT drive_id) AS n_drive,
         coalesce(sum(td_play), 0)::BIGINT AS tds,
         CASE WHEN count(turnover) = count(*) THEN sum(turnover) END AS turnovers,
         CASE WHEN count(firstD_by_yards) = count(*) THEN sum(firstD_by_yards)::BIGINT END AS first_downs,
         coalesce(sum(penalty_flag), 0)::BIGINT AS penalty
  FROM kept GROUP BY ALL
)
SELECT a.game_id, a.offense_play, a.defense_play, n, n_drive, tds,
       tds / nullif(n_drive, 0) AS td_rate, turnovers / nullif(n_drive, 0) AS to_rate,
       first_downs, first_downs / nullif(n, 0) AS first_down_rate,
       available_yards, drive_yards, drive_yards / nullif(available_yards, 0) AS available_yard_perc,
       penalty, penalty / nullif(n, 0) AS penalty_rate
FROM agg a JOIN firsts f USING (game_id, offense_play, defense_play)
