-- fours and sixes per match, inning and batting team
SELECT match_id, inning, batting_team,
       COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours,
       COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes,
       CAST(4 * COUNT(*) FILTER (WHERE batsman_runs = 4) + 6 * COUNT(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS boundary_runs
FROM deliveries
GROUP BY match_id, inning, batting_team
