-- mean and highest first-innings total per venue
WITH f AS (SELECT match_id, SUM(total_runs) AS total FROM deliveries WHERE inning = 1 GROUP BY 1)
SELECT v.venue, COUNT(*) AS matches, CAST(AVG(f.total) AS DOUBLE) AS avg_first_innings,
       CAST(MAX(f.total) AS BIGINT) AS max_first_innings
FROM f JOIN (SELECT DISTINCT match_id, venue FROM matches) v ON v.match_id = f.match_id
GROUP BY v.venue
