-- match records lacking inning 1 or inning 2
WITH p AS (
  SELECT match_id, bool_or(inning = 1) AS h1, bool_or(inning = 2) AS h2 FROM deliveries GROUP BY match_id
)
SELECT r.match_id, r.result, coalesce(p.h1, false) AS has_inning_1, coalesce(p.h2, false) AS has_inning_2,
       coalesce(r.result <> 'no result', true) AS would_fail
FROM (SELECT DISTINCT match_id, result FROM matches) r LEFT JOIN p ON p.match_id = r.match_id
WHERE NOT (coalesce(p.h1, false) AND coalesce(p.h2, false))
