-- runs, wickets and players by season, team and venue with all subtotals
WITH raw AS (
  SELECT batting_team AS raw_name FROM deliveries UNION SELECT bowling_team FROM deliveries
),
keys AS (
  SELECT lower(trim(regexp_replace(alias, '\s+', ' ', 'g'))) AS k, MIN(team_name) AS team_name FROM team_names GROUP BY 1
),
names AS (
  SELECT r.raw_name, COALESCE(k.team_name, trim(r.raw_name)) AS clean_name
  FROM raw r LEFT JOIN keys k ON k.k = lower(trim(regexp_replace(r.raw_name, '\s+', ' ', 'g'))) AND k.k <> ''
),
clean AS (
  SELECT d.* REPLACE (
    NULLIF(b.clean_name, '') AS batting_team, NULLIF(w.clean_name, '') AS bowling_team, NULLIF(batsman, '') AS batsman,
    NULLIF(non_striker, '') AS non_striker, NULLIF(bowler, '') AS bowler, NULLIF(player_dismissed, '') AS player_dismissed,
    NULLIF(dismissal_kind, '') AS dismissal_kind, NULLIF(fielder, '') AS fielder
  )
  FROM deliveries d LEFT JOIN names b ON b.raw_name = d.batting_team LEFT JOIN names w ON w.raw_name = d.bowling_team
),
versions AS (
  SELECT DISTINCT *, MAX(logged_at) OVER (PARTITION BY match_id, inning, "over", ball, batsman, non_striker, bowler) AS latest FROM clean
),
places AS (SELECT match_id, MIN(season) AS season, upper(MIN(venue)) AS venue FROM matches GROUP BY 1),
balls AS (
  SELECT p.season, v.batting_team AS team, p.venue, v.match_id, v.batsman, v.total_runs, v.dismissal_kind
  FROM versions v JOIN places p ON p.match_id = v.match_id
  WHERE v.logged_at = v.latest
)
SELECT CAST(GROUPING(season, team, venue) AS INTEGER) AS level, season, team, venue,
       COUNT(DISTINCT match_id) AS matches, COUNT(DISTINCT batsman) AS batsmen, COUNT(*) AS balls,
       CAST(SUM(total_runs) AS BIGINT) AS runs, COUNT(dismissal_kind) AS wickets
FROM balls GROUP BY CUBE (season, team, venue)
