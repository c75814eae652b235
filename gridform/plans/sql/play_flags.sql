-- Per play flags; NULL inputs give NULL havoc flags.
SELECT play_id, game_id, drive_id, garbage, success,
       CASE WHEN pass = 1 THEN success END AS success_pass,
       CASE WHEN rush = 1 THEN success END AS success_rush,
       CASE WHEN pass = 1 THEN epa_c END AS epa_pass,
       CASE WHEN rush = 1 THEN epa_c END AS epa_rush,
       CASE WHEN yards_gained < 0 THEN 1 WHEN yards_gained >= 0 THEN 0 END AS tfl,
       fumble_vec AS fumb,
       CASE WHEN contains(play_type, 'Inte') THEN 1 WHEN NOT contains(play_type, 'Inte') THEN 0 END AS intercep,
       CASE WHEN contains(play_text, 'broke') THEN 1 WHEN NOT contains(play_text, 'broke') THEN 0 END AS pbreak,
       firstD_by_yards AS first_down
FROM (SELECT *, CASE WHEN (period = 1 AND abs(score_diff) > 43) OR (period = 2 AND abs(score_diff) > 37)
              OR (period = 3 AND abs(score_diff) > 27) OR (period = 4 AND abs(score_diff) > 22)
         THEN 1 ELSE 0 END AS garbage,
    CASE WHEN down = 1 AND yards_gained > 0.5::DOUBLE * distance THEN 1
         WHEN down = 2 AND yards_gained > 0.7::DOUBLE * distance THEN 1
         WHEN down IN (3, 4) AND yards_gained >= distance THEN 1 ELSE 0 END AS success,
    CASE WHEN isnan(EPA) THEN NULL ELSE EPA END AS epa_c FROM plays)
