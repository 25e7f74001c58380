-- played, won, lost and no-result records per season and team (distinct records)
WITH r AS (SELECT DISTINCT * FROM matches),
t AS (
  SELECT season, team1 AS team, result, winner FROM r
  UNION ALL
  SELECT season, team2, result, winner FROM r WHERE team2 IS DISTINCT FROM team1
),
c AS (
  SELECT season, team, COUNT(*) AS played,
         COUNT(*) FILTER (WHERE NOT coalesce(lower(trim(result)) = 'no result', false) AND winner = team) AS won,
         COUNT(*) FILTER (WHERE coalesce(lower(trim(result)) = 'no result', false)) AS no_result
  FROM t WHERE team IS NOT NULL GROUP BY 1, 2
)
SELECT season, team, played, won, played - won - no_result AS lost, no_result FROM c
