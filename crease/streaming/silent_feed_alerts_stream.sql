-- log times after which an unfinished innings had no ball for more than ten minutes
WITH balls AS (SELECT DISTINCT * FROM deliveries WHERE match_id <> 0 AND inning IN (1, 2)),
times AS (
  SELECT match_id, inning, logged_at AS t, LEAD(logged_at) OVER (PARTITION BY match_id, inning ORDER BY logged_at) AS resumed_at
  FROM (SELECT DISTINCT match_id, inning, logged_at FROM balls)
),
silences AS (SELECT * FROM times WHERE resumed_at IS NULL OR resumed_at > t + INTERVAL 10 MINUTE),
known AS (
  SELECT s.match_id, s.inning, s.t, s.resumed_at, b.inning AS ball_inning, b."over", b.ball, b.total_runs, b.wide_runs, b.noball_runs, b.dismissal_kind,
         b.logged_at = MAX(b.logged_at) OVER (
           PARTITION BY s.match_id, s.inning, s.t, b.inning, b."over", b.ball, b.batsman, b.non_striker, b.bowler
         ) AS latest
  FROM silences s JOIN balls b ON b.match_id = s.match_id AND b.logged_at <= s.t
),
states AS (
  SELECT match_id, inning, t, resumed_at,
         COUNT(DISTINCT CASE WHEN ball_inning = inning AND wide_runs = 0 AND noball_runs = 0 THEN "over" * 1000000 + ball END) AS legal_balls,
         COUNT(DISTINCT CASE WHEN ball_inning = inning AND dismissal_kind <> '' THEN "over" * 1000000 + ball END) AS wickets,
         SUM(CASE WHEN ball_inning = inning THEN total_runs END) AS runs, SUM(CASE WHEN ball_inning = 1 THEN total_runs END) AS first_runs
  FROM known WHERE latest GROUP BY 1, 2, 3, 4
)
SELECT match_id, inning, t AS silent_since, resumed_at, legal_balls, wickets
FROM states WHERE legal_balls < 120 AND wickets < 10 AND NOT (inning = 2 AND COALESCE(runs > first_runs, FALSE))
