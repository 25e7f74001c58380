-- share of legal balls without a run, per bowler
SELECT bowler,
       COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS legal_balls,
       COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0 AND total_runs = 0) AS dot_balls,
       CASE WHEN COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) > 0
            THEN CAST(COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0 AND total_runs = 0) AS DOUBLE)
                 / COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) END AS dot_share
FROM deliveries
GROUP BY bowler
