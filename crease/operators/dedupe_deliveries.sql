-- one current row per ball: latest logged version, exact repeats once
SELECT DISTINCT d.*
FROM deliveries d
JOIN (
  SELECT match_id, inning, "over", ball, batsman, non_striker, bowler, MAX(logged_at) AS latest
  FROM deliveries GROUP BY ALL
) l
  ON d.match_id = l.match_id AND d.inning = l.inning AND d."over" = l."over" AND d.ball = l.ball
 AND d.batsman IS NOT DISTINCT FROM l.batsman AND d.non_striker IS NOT DISTINCT FROM l.non_striker
 AND d.bowler IS NOT DISTINCT FROM l.bowler AND d.logged_at = l.latest
