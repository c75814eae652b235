-- One row per game with an FBS team: local kickoff, rest days, preferred line, settlement.
WITH pref AS (
  SELECT * FROM (
    SELECT game_id, season, week, season_type,
           CASE WHEN coalesce(nullif(list_position(['consensus', 'teamrankings', 'numberfire', 'Caesars', 'Caesars (Pennsylvania)', 'William Hill (New Jersey)', 'SugarHouse', 'Bovada'], provider), 0), 9) < 9 THEN provider END AS provider,
           CASE WHEN regexp_full_match(regexp_replace(spread, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(spread, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS spread, formatted_spread, home_score, away_score,
           row_number() OVER (PARTITION BY game_id, season, week, season_type ORDER BY coalesce(nullif(list_position(['consensus', 'teamrankings', 'numberfire', 'Caesars', 'Caesars (Pennsylvania)', 'William Hill (New Jersey)', 'SugarHouse', 'Bovada'], provider), 0), 9), line_seq) AS rn,
           max(CASE WHEN regexp_full_match(regexp_replace(over_under, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(over_under, '^\s+|\s+$', '', 'g') AS DOUBLE) END) OVER (PARTITION BY game_id, season, week, season_type) AS over_under
    FROM betting_lines) WHERE rn = 1
), e AS (
  SELECT game_id, season, home_team AS team, 'home' AS side, CAST(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)) AS DATE) AS d FROM games
  UNION ALL
  SELECT game_id, season, away_team, 'away', CAST(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)) AS DATE) FROM games
), r AS (
  SELECT *, CASE WHEN d IS NULL THEN 7
                 ELSE coalesce(d - lag(d) OVER (PARTITION BY season, team ORDER BY d NULLS LAST, game_id), 7)
            END AS rest
  FROM e
), f AS (SELECT DISTINCT school FROM teams WHERE division = 'FBS')
SELECT g.season, CAST(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)) AS DATE) AS date, strftime(CAST(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)) AS DATE), '%a') AS day,
       strftime(timezone('UTC', (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR)), '%H:%M:%S') AS time, g.week, g.home_team, g.away_team,
       p.spread, p.over_under, g.game_id, g.season_type, g.neutral_site, g.conference_game,
       g.venue_id, g.venue, g.home_id, g.home_conference, g.home_pregame_elo, g.home_postgame_elo,
       g.away_id, g.away_conference, g.away_pregame_elo, g.away_postgame_elo, g.highlights, g.notes,
       h.rest AS home_rest, a.rest AS away_rest, (try_cast(start_date AS TIMESTAMPTZ) - INTERVAL 7 HOUR) AS start_date,
       p.home_score, p.away_score, p.provider, p.formatted_spread, -p.spread AS spread_home_pos,
       p.home_score - p.away_score AS result,
       CASE WHEN p.home_score + p.spread > p.away_score THEN 'Win'
            WHEN p.home_score + p.spread < p.away_score THEN 'Lose' ELSE 'Push' END AS home_bet
FROM games g
JOIN r h ON h.game_id = g.game_id AND h.side = 'home'
JOIN r a ON a.game_id = g.game_id AND a.side = 'away'
LEFT JOIN pref p ON p.game_id = g.game_id AND p.season = g.season AND p.week = g.week
                AND p.season_type = g.season_type
WHERE g.home_team IN (SELECT school FROM f) OR g.away_team IN (SELECT school FROM f)
