-- matches, balls, runs, wickets, fours and sixes per season
WITH ms AS (SELECT DISTINCT match_id, season FROM matches),
b AS (
  SELECT ms.season, COUNT(*) AS balls, CAST(SUM(d.total_runs) AS BIGINT) AS runs,
         CAST(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) AS BIGINT) AS wickets,
         COUNT(*) FILTER (WHERE d.batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE d.batsman_runs = 6) AS sixes
  FROM deliveries d JOIN ms ON ms.match_id = d.match_id GROUP BY 1
),
m AS (SELECT season, COUNT(*) AS matches FROM ms GROUP BY 1)
SELECT m.season, m.matches, COALESCE(b.balls, 0) AS balls, COALESCE(b.runs, 0) AS runs,
       COALESCE(b.wickets, 0) AS wickets, COALESCE(b.fours, 0) AS fours, COALESCE(b.sixes, 0) AS sixes
FROM m LEFT JOIN b ON b.season = m.season
