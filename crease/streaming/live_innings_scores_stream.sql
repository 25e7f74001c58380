-- final running score per match, inning and batting team after every ball has arrived
SELECT match_id, inning, batting_team, CAST(SUM(total_runs) AS BIGINT) AS runs,
       COUNT(*) FILTER (WHERE dismissal_kind IS NOT NULL AND dismissal_kind <> '') AS wickets,
       COUNT(*) AS balls, MAX(logged_at) AS last_logged_at
FROM deliveries GROUP BY 1, 2, 3
