-- totals of inning 1 per match and batting team, named as side 1 of its pair
SELECT match_id, CAST(1 AS INTEGER) AS inning, batting_team AS batting_team_1,
       CAST(SUM(total_runs) AS BIGINT) AS total_runs_team_1,
       CAST(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) AS INTEGER) AS wickets_team_1
FROM deliveries
WHERE inning = 1
GROUP BY match_id, batting_team
