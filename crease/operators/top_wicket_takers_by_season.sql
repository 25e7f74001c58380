-- the ten leading wicket takers of each season, ties kept
WITH r AS (
  SELECT s.season, d.bowler, CAST(SUM(CASE WHEN lower(trim(dismissal_kind)) IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket') THEN 1 ELSE 0 END) AS BIGINT) AS wickets
  FROM deliveries d JOIN (SELECT DISTINCT match_id, season FROM matches) s ON s.match_id = d.match_id
  GROUP BY 1, 2
),
k AS (SELECT *, CAST(RANK() OVER (PARTITION BY season ORDER BY wickets DESC) AS INTEGER) AS rank FROM r)
SELECT season, rank, bowler, wickets FROM k WHERE rank <= 10 AND wickets > 0
