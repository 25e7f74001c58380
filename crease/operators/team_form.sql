-- wins in each team's previous five decided matches, before every match
-- (one record per match: smallest venue, ties broken on the other columns in table order)
WITH d AS (SELECT DISTINCT * FROM matches),
one AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY venue NULLS FIRST, season NULLS FIRST, city NULLS FIRST, date NULLS FIRST, team1 NULLS FIRST, team2 NULLS FIRST, toss_winner NULLS FIRST, toss_decision NULLS FIRST, result NULLS FIRST, dl_applied NULLS FIRST, winner NULLS FIRST, win_by_runs NULLS FIRST, win_by_wickets NULLS FIRST, player_of_match NULLS FIRST, umpire1 NULLS FIRST, umpire2 NULLS FIRST, umpire3 NULLS FIRST) AS rn FROM d
  ) WHERE rn = 1 AND NOT coalesce(lower(trim(result)) = 'no result', false)
),
t AS (
  SELECT team1 AS team, match_id, date, CASE WHEN winner = team1 THEN 1 ELSE 0 END AS won FROM one
  UNION ALL
  SELECT team2, match_id, date, CASE WHEN winner = team2 THEN 1 ELSE 0 END FROM one WHERE team2 IS DISTINCT FROM team1
)
SELECT team, match_id, date,
       CAST(COUNT(*) OVER w AS INTEGER) AS prior_matches,
       CAST(COALESCE(SUM(won) OVER w, 0) AS INTEGER) AS prior_wins
FROM t WHERE team IS NOT NULL
WINDOW w AS (PARTITION BY team ORDER BY date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
