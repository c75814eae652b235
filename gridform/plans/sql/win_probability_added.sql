-- The home team's chance before every play from other seasons' games, and its change.
WITH p AS (
  SELECT play_id, game_id, season, drive_number, play_number, least(period, 5) AS period, offense_play = home_team AS home,
         greatest(-28, least(28, CASE WHEN offense_play = home_team THEN score_diff ELSE -score_diff END)) AS lead,
         CAST(home_points > away_points AS INT) AS won
  FROM (SELECT *, row_number() OVER (PARTITION BY play_id) AS copy FROM plays) JOIN
       (SELECT game_id, season, home_team, home_points, away_points FROM games) USING (game_id)
  WHERE copy = 1 AND score_diff IS NOT NULL AND home_points <> away_points
), s AS (SELECT season, period, lead, home, count(*) AS n, sum(won) AS w FROM p GROUP BY ALL),
c AS (
  SELECT a.season, a.period, a.lead, a.home,
         (coalesce(sum(b.w), 0) + 1) / (coalesce(sum(b.n), 0) + 2) AS chance
  FROM s a LEFT JOIN s b ON b.season <> a.season AND b.period = a.period AND b.lead = a.lead AND b.home = a.home
  GROUP BY ALL
)
SELECT play_id, game_id, p.season, chance AS home_win_chance,
       lead(chance, 1, won) OVER (PARTITION BY game_id ORDER BY drive_number, play_number, play_id) - chance AS home_gain
FROM p JOIN c ON c.season = p.season AND c.period = p.period AND c.lead = p.lead AND c.home = p.home
