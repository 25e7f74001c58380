-- career bowling per bowler
WITH c AS (
  SELECT bowler,
         COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS legal_balls,
         CAST(SUM(total_runs - bye_runs - legbye_runs - penalty_runs) AS BIGINT) AS runs_conceded,
         CAST(SUM(CASE WHEN lower(trim(dismissal_kind)) IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket') THEN 1 ELSE 0 END) AS BIGINT) AS wickets
  FROM deliveries GROUP BY bowler
)
SELECT bowler, legal_balls, runs_conceded, wickets,
       CASE WHEN legal_balls > 0 THEN CAST(runs_conceded AS DOUBLE) * 6 / legal_balls END AS economy,
       CASE WHEN wickets > 0 THEN CAST(runs_conceded AS DOUBLE) / wickets END AS average
FROM c
