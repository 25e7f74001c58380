-- canonical team name (or null) of every team spelling in the data
WITH raw AS (
  SELECT batting_team AS raw_name FROM deliveries UNION ALL SELECT bowling_team FROM deliveries
  UNION ALL SELECT team1 FROM matches UNION ALL SELECT team2 FROM matches
  UNION ALL SELECT toss_winner FROM matches UNION ALL SELECT winner FROM matches
),
keys AS (
  SELECT lower(trim(regexp_replace(alias, '\s+', ' ', 'g'))) AS k, MIN(team_name) AS team_name
  FROM team_names GROUP BY 1
)
SELECT r.raw_name, k.team_name
FROM (SELECT DISTINCT raw_name FROM raw WHERE raw_name IS NOT NULL) r
LEFT JOIN keys k ON k.k = lower(trim(regexp_replace(r.raw_name, '\s+', ' ', 'g'))) AND k.k <> ''
