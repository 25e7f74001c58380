-- totals of inning 2 per match and batting team, named as side 2 of its pair
SELECT match_id, CAST(2 AS INTEGER) AS inning, batting_team AS batting_team_2,
       CAST(SUM(total_runs) AS BIGINT) AS total_runs_team_2,
       CAST(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) AS INTEGER) AS wickets_team_2
FROM deliveries
WHERE inning = 2
GROUP BY match_id, batting_team
