-- both super-over totals of every match with super-over balls, with the recorded winner
WITH s AS (
  SELECT match_id,
         CAST(COALESCE(SUM(total_runs) FILTER (WHERE inning = 3), 0) AS BIGINT) AS inning3_runs,
         CAST(COALESCE(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) FILTER (WHERE inning = 3), 0) AS BIGINT) AS inning3_wickets,
         CAST(COALESCE(SUM(total_runs) FILTER (WHERE inning = 4), 0) AS BIGINT) AS inning4_runs,
         CAST(COALESCE(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) FILTER (WHERE inning = 4), 0) AS BIGINT) AS inning4_wickets
  FROM deliveries WHERE inning IN (3, 4) GROUP BY match_id
),
w AS (
  SELECT match_id, CASE WHEN COUNT(*) = 1 THEN MIN(winner) END AS recorded_winner
  FROM (SELECT DISTINCT match_id, winner FROM matches) GROUP BY match_id
)
SELECT s.*, w.recorded_winner FROM s LEFT JOIN w ON w.match_id = s.match_id
