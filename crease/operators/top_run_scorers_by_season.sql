-- the ten leading run scorers of each season, ties kept
WITH r AS (
  SELECT s.season, d.batsman, CAST(SUM(d.batsman_runs) AS BIGINT) AS runs
  FROM deliveries d JOIN (SELECT DISTINCT match_id, season FROM matches) s ON s.match_id = d.match_id
  GROUP BY 1, 2
),
k AS (SELECT *, CAST(RANK() OVER (PARTITION BY season ORDER BY runs DESC) AS INTEGER) AS rank FROM r)
SELECT season, rank, batsman, runs FROM k WHERE rank <= 10
