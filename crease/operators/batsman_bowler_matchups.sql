-- every batsman against every bowler: balls faced, runs, dot balls, boundaries, dismissals to the bowler
SELECT batsman, bowler,
       COUNT(*) FILTER (WHERE wide_runs = 0) AS balls,
       CAST(SUM(batsman_runs) AS BIGINT) AS runs,
       COUNT(*) FILTER (WHERE wide_runs = 0 AND total_runs = 0) AS dot_balls,
       COUNT(*) FILTER (WHERE batsman_runs IN (4, 6)) AS boundaries,
       COUNT(*) FILTER (WHERE lower(trim(dismissal_kind)) IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')
                          AND player_dismissed = batsman) AS dismissals
FROM deliveries
GROUP BY batsman, bowler
