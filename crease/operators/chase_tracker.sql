-- state of every run chase at each second-innings ball
WITH tg AS (
  SELECT match_id, CAST(SUM(total_runs) + 1 AS BIGINT) AS target FROM deliveries WHERE inning = 1 GROUP BY match_id
),
c AS (
  SELECT d.match_id, d."over", d.ball, d.logged_at, tg.target,
         SUM(d.total_runs) OVER w AS runs_so_far,
         SUM(CASE WHEN d.wide_runs = 0 AND d.noball_runs = 0 THEN 1 ELSE 0 END) OVER w AS legal_so_far
  FROM deliveries d JOIN tg ON tg.match_id = d.match_id
  WHERE d.inning = 2
  WINDOW w AS (PARTITION BY d.match_id ORDER BY d."over", d.ball, d.logged_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT match_id, "over", ball, logged_at, target, CAST(runs_so_far AS BIGINT) AS runs_so_far,
       CAST(target - runs_so_far AS BIGINT) AS runs_needed, CAST(120 - legal_so_far AS BIGINT) AS legal_balls_left
FROM c
