-- batting card of every innings
WITH outs AS (
  SELECT DISTINCT match_id, inning, player_dismissed AS batsman FROM deliveries
  WHERE player_dismissed IS NOT NULL AND dismissal_kind IS NOT NULL AND NOT regexp_full_match(dismissal_kind, '\s*')
)
SELECT c.match_id, c.inning, c.batsman, c.runs, c.balls, c.fours, c.sixes, (o.batsman IS NOT NULL) AS "out"
FROM (
  SELECT match_id, inning, batsman, CAST(SUM(batsman_runs) AS BIGINT) AS runs,
         COUNT(*) FILTER (WHERE wide_runs = 0) AS balls,
         COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours,
         COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes
  FROM deliveries GROUP BY 1, 2, 3
) c LEFT JOIN outs o ON o.match_id = c.match_id AND o.inning = c.inning AND o.batsman = c.batsman
