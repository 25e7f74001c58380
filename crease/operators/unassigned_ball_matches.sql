-- the match of every distinct ball without one, where its players and its log time fit exactly one
WITH lost AS (SELECT DISTINCT * FROM deliveries WHERE match_id = 0),
held AS (SELECT * FROM deliveries WHERE match_id <> 0),
starts AS (SELECT match_id, inning, MIN(logged_at) AS first_logged FROM held GROUP BY 1, 2),
batting AS (SELECT DISTINCT match_id, inning, batsman FROM held),
bowling AS (SELECT DISTINCT match_id, inning, bowler FROM held),
fits AS (
  SELECT l.inning, l.batsman, l.bowler, l.logged_at, COUNT(*) AS n, MIN(s.match_id) AS only_match
  FROM (SELECT DISTINCT inning, batsman, bowler, logged_at FROM lost) l
  JOIN batting b ON b.inning = l.inning AND b.batsman = l.batsman
  JOIN bowling w ON w.inning = l.inning AND w.bowler = l.bowler AND w.match_id = b.match_id
  JOIN starts s ON s.inning = l.inning AND s.match_id = b.match_id
   AND l.logged_at BETWEEN s.first_logged AND s.first_logged + INTERVAL 72 HOURS
  GROUP BY 1, 2, 3, 4
),
found AS (
  SELECT l.*, COALESCE(f.n, 0) AS fitting_matches, CASE WHEN f.n = 1 THEN f.only_match END AS found_match_id
  FROM lost l LEFT JOIN fits f
    ON f.inning = l.inning AND f.batsman = l.batsman AND f.bowler = l.bowler AND f.logged_at = l.logged_at
)
SELECT inning, "over", ball, batsman, bowler, total_runs, logged_at, fitting_matches, found_match_id,
       CASE WHEN found_match_id IS NOT NULL THEN EXISTS (
         SELECT 1 FROM held h WHERE h.match_id = f.found_match_id AND h.inning = f.inning AND h."over" = f."over" AND h.ball = f.ball
       ) END AS place_taken
FROM found f
