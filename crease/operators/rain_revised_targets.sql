-- for rain-hit matches, the score needed if play ends early, by overs and wickets left
WITH RECURSIVE balls AS (
  SELECT DISTINCT d.*
  FROM deliveries d
  JOIN (
    SELECT match_id, inning, "over", ball, batsman, non_striker, bowler, MAX(logged_at) AS latest
    FROM deliveries GROUP BY ALL
  ) l
    ON d.match_id = l.match_id AND d.inning = l.inning AND d."over" = l."over" AND d.ball = l.ball
   AND d.batsman IS NOT DISTINCT FROM l.batsman AND d.non_striker IS NOT DISTINCT FROM l.non_striker
   AND d.bowler IS NOT DISTINCT FROM l.bowler AND d.logged_at = l.latest
  WHERE d.match_id <> 0 AND d.inning = 1 AND d."over" BETWEEN 1 AND 20
),
counted AS (
  SELECT "over", SUM(total_runs) AS runs, COUNT(*) FILTER (WHERE dismissal_kind <> '') AS wickets,
         COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS legal
  FROM balls GROUP BY 1
),
rates AS (
  SELECT o."over", COALESCE(c.runs / c.legal, 0) AS r, COALESCE(LEAST(1, c.wickets / c.legal), 0) AS p
  FROM range(1, 21) o("over") LEFT JOIN counted c ON c."over" = o."over" AND c.legal > 0
),
expected(b, e) AS (
  SELECT 0, [0.0::DOUBLE, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]
  UNION ALL
  SELECT b + 1, [0.0::DOUBLE] || [r + p * e[w] + (1 - p) * e[w + 1] FOR w IN range(1, 11)]
  FROM expected JOIN rates ON rates."over" = 20 - b // 6
  WHERE b < 120
),
totals AS (
  SELECT match_id, CAST(SUM(total_runs) AS BIGINT) AS first_innings_runs FROM balls
  WHERE match_id IN (SELECT match_id FROM matches WHERE dl_applied = 1) GROUP BY 1
),
par AS (
  SELECT t.match_id, CAST(x.b // 6 AS INTEGER) AS overs_left, CAST(w.w AS INTEGER) AS wickets_left, t.first_innings_runs,
         t.first_innings_runs * (1 - x.e[w.w + 1] / NULLIF((SELECT e[11] FROM expected WHERE b = 120), 0)) AS par_runs
  FROM totals t, expected x, range(1, 11) w(w)
  WHERE x.b % 6 = 0 AND x.b BETWEEN 6 AND 114
)
SELECT *, CAST(FLOOR(par_runs) + 1 AS INTEGER) AS target FROM par
