-- record between every two teams that met (distinct records)
WITH r AS (
  SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b,
         coalesce(lower(trim(result)) = 'no result', false) AS nr, winner
  FROM (SELECT DISTINCT * FROM matches)
)
SELECT team_a, team_b, COUNT(*) AS matches,
       COUNT(*) FILTER (WHERE NOT nr AND winner = team_a) AS wins_a,
       COUNT(*) FILTER (WHERE NOT nr AND winner = team_b) AS wins_b,
       COUNT(*) FILTER (WHERE nr) AS no_result
FROM r GROUP BY 1, 2
