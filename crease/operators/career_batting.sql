-- career batting per batsman
WITH c AS (
  SELECT batsman, COUNT(DISTINCT (match_id, inning)) AS innings, CAST(SUM(batsman_runs) AS BIGINT) AS runs,
         COUNT(*) FILTER (WHERE wide_runs = 0) AS balls
  FROM deliveries GROUP BY batsman
),
o AS (
  SELECT player_dismissed AS batsman, COUNT(DISTINCT (match_id, inning)) AS dismissals FROM deliveries
  WHERE player_dismissed IS NOT NULL AND dismissal_kind IS NOT NULL AND NOT regexp_full_match(dismissal_kind, '\s*')
  GROUP BY 1
)
SELECT c.batsman, c.innings, c.runs, c.balls, CAST(COALESCE(o.dismissals, 0) AS BIGINT) AS dismissals,
       CASE WHEN COALESCE(o.dismissals, 0) > 0 THEN CAST(c.runs AS DOUBLE) / o.dismissals END AS average,
       CASE WHEN c.balls > 0 THEN CAST(c.runs AS DOUBLE) * 100 / c.balls END AS strike_rate
FROM c LEFT JOIN o ON o.batsman = c.batsman
