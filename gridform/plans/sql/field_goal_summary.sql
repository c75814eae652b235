-- Per game side: field-goal attempts, makes and expected makes.
SELECT game_id, offense_play, defense_play, count(*) AS n_fg_att,
       count(*) FILTER (WHERE contains(play_type, 'Good')) AS n_fg_make,
       CASE WHEN count(CASE WHEN isnan(fg_make_prob) THEN NULL ELSE fg_make_prob END) = count(*)
            THEN sum(fg_make_prob) END AS exp_fg_make
FROM plays WHERE contains(play_type, 'Field Goal') GROUP BY ALL
