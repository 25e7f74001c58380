-- the ten highest regulation innings totals among recorded matches, ties kept
WITH t AS (
  SELECT match_id, inning, batting_team, CAST(SUM(total_runs) AS BIGINT) AS runs,
         CAST(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) AS INTEGER) AS wickets
  FROM deliveries WHERE inning IN (1, 2) AND match_id IN (SELECT match_id FROM matches)
  GROUP BY 1, 2, 3
),
k AS (SELECT *, CAST(RANK() OVER (ORDER BY runs DESC) AS INTEGER) AS rank FROM t)
SELECT rank, match_id, inning, batting_team, runs, wickets FROM k WHERE rank <= 10
