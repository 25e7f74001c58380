-- rain-affected match records with the innings as played
WITH p AS (
  SELECT match_id,
         CAST(SUM(total_runs) FILTER (WHERE inning = 1) AS BIGINT) AS first_innings_runs,
         CAST(SUM(total_runs) FILTER (WHERE inning = 2) AS BIGINT) AS second_innings_runs,
         COUNT(*) FILTER (WHERE inning = 2 AND wide_runs = 0 AND noball_runs = 0) AS second_innings_legal_balls
  FROM deliveries WHERE inning IN (1, 2) GROUP BY match_id
)
SELECT m.match_id, m.winner,
       CASE WHEN m.win_by_runs <> 0 THEN CAST(m.win_by_runs AS VARCHAR) || ' runs'
            ELSE CAST(m.win_by_wickets AS VARCHAR) || ' wickets' END AS recorded_margin,
       p.first_innings_runs, p.second_innings_runs,
       CAST(COALESCE(p.second_innings_legal_balls, 0) AS BIGINT) AS second_innings_legal_balls
FROM matches m LEFT JOIN p ON p.match_id = m.match_id
WHERE m.dl_applied = 1
