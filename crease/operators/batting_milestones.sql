-- fifties, hundreds and highest innings score per batsman
WITH s AS (
  SELECT batsman, match_id, inning, SUM(batsman_runs) AS score FROM deliveries GROUP BY 1, 2, 3
)
SELECT batsman, COUNT(*) FILTER (WHERE score >= 50 AND score < 100) AS fifties,
       COUNT(*) FILTER (WHERE score >= 100) AS hundreds, CAST(MAX(score) AS BIGINT) AS highest
FROM s GROUP BY batsman
