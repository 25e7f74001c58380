-- balls per match id that has no match record
SELECT match_id, COUNT(*) AS balls, CAST(SUM(total_runs) AS BIGINT) AS runs,
       MIN(logged_at) AS first_logged_at, MAX(logged_at) AS last_logged_at
FROM deliveries
WHERE match_id NOT IN (SELECT match_id FROM matches)
GROUP BY match_id
