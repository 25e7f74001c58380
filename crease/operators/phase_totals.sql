-- runs, wickets and balls per match, inning and phase of the innings
SELECT match_id, inning,
       CASE WHEN "over" <= 6 THEN 'powerplay' WHEN "over" <= 15 THEN 'middle' ELSE 'death' END AS phase,
       CAST(SUM(total_runs) AS BIGINT) AS runs, CAST(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) AS BIGINT) AS wickets, COUNT(*) AS balls
FROM deliveries
GROUP BY 1, 2, 3
