-- runs and balls per match in ten-minute windows of feed time
WITH b AS (
  SELECT match_id, total_runs,
         time_bucket(INTERVAL 10 MINUTE, CAST(logged_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS ws
  FROM deliveries
)
SELECT match_id, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end,
       CAST(SUM(total_runs) AS BIGINT) AS runs, COUNT(*) AS balls
FROM b GROUP BY match_id, ws
