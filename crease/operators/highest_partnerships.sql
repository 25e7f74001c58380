-- the ten partnerships with the most runs over all innings, ties kept
WITH b AS (
  SELECT match_id, inning, "over", ball, logged_at, total_runs, CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END AS w FROM deliveries
),
t AS (
  SELECT match_id, inning, "over", ball, logged_at,
         SUM(total_runs) AS runs, COUNT(*) AS balls, SUM(w) AS wickets
  FROM b GROUP BY 1, 2, 3, 4, 5
),
n AS (
  SELECT *, 1 + COALESCE(SUM(wickets) OVER (PARTITION BY match_id, inning ORDER BY "over", ball, logged_at
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS partnership
  FROM t
),
p AS (
  SELECT match_id, inning, CAST(partnership AS INTEGER) AS partnership,
       CAST(SUM(runs) AS BIGINT) AS runs, CAST(SUM(balls) AS BIGINT) AS balls,
       bool_or(wickets > 0) AS ended_by_wicket
FROM n GROUP BY 1, 2, 3
),
k AS (SELECT *, CAST(RANK() OVER (ORDER BY runs DESC) AS INTEGER) AS rank FROM p)
SELECT rank, match_id, inning, partnership, runs, balls, ended_by_wicket FROM k WHERE rank <= 10
