-- Against-the-spread record per team and season.
WITH pref AS (
  SELECT * FROM (
    SELECT game_id, season, week, season_type,
           CASE WHEN coalesce(nullif(list_position(['consensus', 'teamrankings', 'numberfire', 'Caesars', 'Caesars (Pennsylvania)', 'William Hill (New Jersey)', 'SugarHouse', 'Bovada'], provider), 0), 9) < 9 THEN provider END AS provider,
           CASE WHEN regexp_full_match(regexp_replace(spread, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(spread, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS spread, formatted_spread, home_score, away_score,
           row_number() OVER (PARTITION BY game_id ORDER BY coalesce(nullif(list_position(['consensus', 'teamrankings', 'numberfire', 'Caesars', 'Caesars (Pennsylvania)', 'William Hill (New Jersey)', 'SugarHouse', 'Bovada'], provider), 0), 9), line_seq) AS rn,
           max(CASE WHEN regexp_full_match(regexp_replace(over_under, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(over_under, '^\s+|\s+$', '', 'g') AS DOUBLE) END) OVER (PARTITION BY game_id) AS over_under
    FROM betting_lines) WHERE rn = 1
), s AS (
  SELECT g.season, g.home_team, g.away_team,
         CASE WHEN p.home_score + p.spread > p.away_score THEN 'Win'
              WHEN p.home_score + p.spread < p.away_score THEN 'Lose' ELSE 'Push' END AS hb
  FROM games g LEFT JOIN pref p ON p.game_id = g.game_id
), sides AS (
  SELECT season, home_team AS team, hb AS bet FROM s
  UNION ALL
  SELECT season, away_team, CASE hb WHEN 'Win' THEN 'Lose' WHEN 'Lose' THEN 'Win' ELSE 'Push' END FROM s
)
SELECT season, team, count(*) AS games,
       count(*) FILTER (WHERE bet = 'Win') AS wins,
       count(*) FILTER (WHERE bet = 'Lose') AS losses,
       count(*) FILTER (WHERE bet = 'Push') AS pushes,
       count(*) FILTER (WHERE bet = 'Win')
         / nullif(count(*) FILTER (WHERE bet IN ('Win', 'Lose')), 0) AS cover_rate
FROM sides GROUP BY ALL
