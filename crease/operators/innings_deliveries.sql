-- balls of innings 1 to 4 with their side and dismissal flag
SELECT match_id, inning,
       CASE WHEN inning IN (1, 3) THEN 1 ELSE 2 END AS side,
       batting_team, total_runs,
       CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END AS dismissal
FROM deliveries
WHERE inning IN (1, 2, 3, 4)
