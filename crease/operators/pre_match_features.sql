-- what was known of both teams and the venue before each match
WITH raw AS (
  SELECT batting_team AS raw_name FROM deliveries UNION SELECT bowling_team FROM deliveries
  UNION SELECT team1 FROM matches UNION SELECT team2 FROM matches UNION SELECT toss_winner FROM matches UNION SELECT winner FROM matches
),
keys AS (
  SELECT lower(trim(regexp_replace(alias, '\s+', ' ', 'g'))) AS k, MIN(team_name) AS team_name FROM team_names GROUP BY 1
),
names AS (
  SELECT r.raw_name, COALESCE(k.team_name, trim(r.raw_name)) AS clean_name
  FROM raw r LEFT JOIN keys k ON k.k = lower(trim(regexp_replace(r.raw_name, '\s+', ' ', 'g'))) AND k.k <> ''
  WHERE r.raw_name IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY match_id ORDER BY venue NULLS FIRST, season NULLS FIRST, city NULLS FIRST, date NULLS FIRST, team1 NULLS FIRST,
      team2 NULLS FIRST, toss_winner NULLS FIRST, toss_decision NULLS FIRST, result NULLS FIRST, dl_applied NULLS FIRST, winner NULLS FIRST,
      win_by_runs NULLS FIRST, win_by_wickets NULLS FIRST, player_of_match NULLS FIRST, umpire1 NULLS FIRST, umpire2 NULLS FIRST, umpire3 NULLS FIRST
  ) AS place FROM matches
),
records AS (
  SELECT r.match_id, r.date, lower(r.venue) AS venue, a.clean_name AS team1, b.clean_name AS team2, t.clean_name AS toss_winner, w.clean_name AS winner
  FROM ranked r
  LEFT JOIN names a ON a.raw_name = r.team1 LEFT JOIN names b ON b.raw_name = r.team2
  LEFT JOIN names t ON t.raw_name = r.toss_winner LEFT JOIN names w ON w.raw_name = r.winner
  WHERE place = 1 AND lower(trim(result)) IS DISTINCT FROM 'no result'
),
sides AS (
  SELECT match_id, date, team1 AS team, team2 AS opponent, toss_winner, winner FROM records
  UNION SELECT match_id, date, team2, team1, toss_winner, winner FROM records
),
versions AS (
  SELECT DISTINCT *, MAX(logged_at) OVER (PARTITION BY match_id, inning, "over", ball, batsman, non_striker, bowler) AS latest FROM deliveries
),
totals AS (
  SELECT v.match_id, v.inning, n.clean_name AS team, SUM(v.total_runs) AS runs
  FROM versions v JOIN names n ON n.raw_name = v.batting_team
  WHERE v.logged_at = v.latest AND v.inning IN (1, 2) GROUP BY 1, 2, 3
),
firsts AS (SELECT match_id, SUM(runs) AS runs FROM totals WHERE inning = 1 GROUP BY 1),
history AS (
  SELECT s.match_id, s.team, COUNT(e.match_id) AS played, AVG(CASE WHEN e.winner = s.team THEN 1.0 WHEN e.match_id IS NOT NULL THEN 0.0 END) AS win_share,
         AVG(CASE WHEN e.opponent = s.opponent THEN CASE WHEN e.winner = s.team THEN 1.0 ELSE 0.0 END END) AS opponent_win_share
  FROM sides s LEFT JOIN sides e ON e.team = s.team AND e.date < s.date GROUP BY 1, 2
),
scoring AS (
  SELECT s.match_id, s.team, AVG(t.runs) AS runs_per_innings
  FROM sides s JOIN sides e ON e.team = s.team AND e.date < s.date JOIN totals t ON t.match_id = e.match_id AND t.team = e.team GROUP BY 1, 2
),
grounds AS (
  SELECT r.match_id, AVG(f.runs) AS venue_runs
  FROM records r JOIN records e ON e.venue = r.venue AND e.date < r.date JOIN firsts f ON f.match_id = e.match_id GROUP BY 1
)
SELECT s.match_id, s.date, s.team, s.opponent, h.played, CAST(h.win_share AS DOUBLE) AS win_share, CAST(h.opponent_win_share AS DOUBLE) AS opponent_win_share,
       c.runs_per_innings, g.venue_runs, COALESCE(s.toss_winner = s.team, FALSE) AS won_toss, COALESCE(s.winner = s.team, FALSE) AS won
FROM sides s JOIN history h ON h.match_id = s.match_id AND h.team = s.team
LEFT JOIN scoring c ON c.match_id = s.match_id AND c.team = s.team LEFT JOIN grounds g ON g.match_id = s.match_id
