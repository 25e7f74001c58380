-- how often the toss winner won, per toss decision (distinct records with a result)
WITH r AS (
  SELECT * FROM (SELECT DISTINCT * FROM matches)
  WHERE NOT coalesce(lower(trim(result)) = 'no result', false)
)
SELECT toss_decision, COUNT(*) AS matches,
       COUNT(*) FILTER (WHERE winner = toss_winner) AS toss_winner_won,
       CAST(COUNT(*) FILTER (WHERE winner = toss_winner) AS DOUBLE) / COUNT(*) AS share
FROM r GROUP BY 1
