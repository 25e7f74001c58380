-- current match records after the change feed: the latest change per id decides
WITH l AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM match_updates
  ) WHERE rn = 1
)
SELECT match_id, season, city, date, team1, team2, toss_winner, toss_decision, result, dl_applied, winner,
       win_by_runs, win_by_wickets, player_of_match, venue, umpire1, umpire2, umpire3
FROM matches WHERE match_id NOT IN (SELECT match_id FROM l)
UNION ALL
SELECT match_id, season, city, date, team1, team2, toss_winner, toss_decision, result, dl_applied, winner,
       win_by_runs, win_by_wickets, player_of_match, venue, umpire1, umpire2, umpire3
FROM l WHERE op = 'U'
