-- runs and wickets per (match_id, inning, batting_team) for innings 1 to 4
SELECT match_id, inning, batting_team,
       CAST(SUM(total_runs) AS BIGINT) AS runs,
       CAST(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) AS INTEGER) AS wickets
FROM deliveries
WHERE inning IN (1, 2, 3, 4)
GROUP BY match_id, inning, batting_team
