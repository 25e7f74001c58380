-- distinct matches naming each player as player of the match
SELECT player_of_match, COUNT(DISTINCT match_id) AS awards
FROM matches WHERE player_of_match IS NOT NULL GROUP BY 1
