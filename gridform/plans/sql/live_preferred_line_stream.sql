-- Final state of the streaming preferred line: the batch result over all quotes.
WITH pref AS (
  SELECT * FROM (
    SELECT game_id, season, week, season_type,
           CASE WHEN coalesce(nullif(list_position(['consensus', 'teamrankings', 'numberfire', 'Caesars', 'Caesars (Pennsylvania)', 'William Hill (New Jersey)', 'SugarHouse', 'Bovada'], provider), 0), 9) < 9 THEN provider END AS provider,
           CASE WHEN regexp_full_match(regexp_replace(spread, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(spread, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS spread, formatted_spread, home_score, away_score,
           row_number() OVER (PARTITION BY game_id ORDER BY coalesce(nullif(list_position(['consensus', 'teamrankings', 'numberfire', 'Caesars', 'Caesars (Pennsylvania)', 'William Hill (New Jersey)', 'SugarHouse', 'Bovada'], provider), 0), 9), line_seq) AS rn,
           max(CASE WHEN regexp_full_match(regexp_replace(over_under, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(over_under, '^\s+|\s+$', '', 'g') AS DOUBLE) END) OVER (PARTITION BY game_id) AS over_under
    FROM betting_lines) WHERE rn = 1
)
SELECT game_id, season, week, season_type, provider, spread, formatted_spread,
       home_score, away_score, over_under FROM pref
