-- bowling figures of every bowler in every innings
SELECT match_id, inning, bowler,
       COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS legal_balls,
       CAST(SUM(total_runs - bye_runs - legbye_runs - penalty_runs) AS BIGINT) AS runs_conceded,
       CAST(SUM(CASE WHEN lower(trim(dismissal_kind)) IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket') THEN 1 ELSE 0 END) AS BIGINT) AS wickets,
       CASE WHEN COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) > 0
            THEN CAST(SUM(total_runs - bye_runs - legbye_runs - penalty_runs) AS DOUBLE) * 6
                 / COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) END AS economy
FROM deliveries GROUP BY 1, 2, 3
