-- balls logged two days or more after the start of the match day, per match
WITH s AS (
  SELECT match_id, CAST(MIN(date) AS TIMESTAMP) AS start FROM matches GROUP BY match_id
),
b AS (
  SELECT d.match_id, CAST(d.logged_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS t, s.start
  FROM deliveries d JOIN s ON s.match_id = d.match_id
)
SELECT match_id, COUNT(*) AS late_balls,
       CAST(epoch_us(MAX(t)) - epoch_us(MIN(start)) AS DOUBLE) / 3600000000.0 AS max_delay_hours
FROM b WHERE t >= start + INTERVAL 48 HOUR
GROUP BY match_id
