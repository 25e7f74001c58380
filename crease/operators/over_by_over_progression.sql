-- runs and wickets of every over with running totals within the innings
WITH o AS (
  SELECT match_id, inning, "over", CAST(SUM(total_runs) AS BIGINT) AS runs,
         CAST(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) AS BIGINT) AS wickets
  FROM deliveries GROUP BY match_id, inning, "over"
)
SELECT match_id, inning, "over", runs, wickets,
       CAST(SUM(runs) OVER (PARTITION BY match_id, inning ORDER BY "over") AS BIGINT) AS cum_runs,
       CAST(SUM(wickets) OVER (PARTITION BY match_id, inning ORDER BY "over") AS BIGINT) AS cum_wickets
FROM o
