-- the report over cleaned inputs: latest ball versions without unassigned balls, canonical team names, distinct records
WITH balls AS (
  WITH raw AS (
    SELECT batting_team AS raw_name FROM deliveries UNION ALL SELECT bowling_team FROM deliveries
    UNION ALL SELECT team1 FROM matches UNION ALL SELECT team2 FROM matches
    UNION ALL SELECT toss_winner FROM matches UNION ALL SELECT winner FROM matches
  ),
  keys AS (
    SELECT lower(trim(regexp_replace(alias, '\s+', ' ', 'g'))) AS k, MIN(team_name) AS team_name
    FROM team_names GROUP BY 1
  ),
  names AS (
    SELECT r.raw_name, coalesce(k.team_name, trim(r.raw_name)) AS clean_name
    FROM (SELECT DISTINCT raw_name FROM raw WHERE raw_name IS NOT NULL) r
    LEFT JOIN keys k ON k.k = lower(trim(regexp_replace(r.raw_name, '\s+', ' ', 'g'))) AND k.k <> ''
  ),
  latest AS (
    SELECT DISTINCT d.*
    FROM deliveries d
    JOIN (
      SELECT match_id, inning, "over", ball, batsman, non_striker, bowler, MAX(logged_at) AS latest
      FROM deliveries GROUP BY ALL
    ) l
      ON d.match_id = l.match_id AND d.inning = l.inning AND d."over" = l."over" AND d.ball = l.ball
     AND d.batsman IS NOT DISTINCT FROM l.batsman AND d.non_striker IS NOT DISTINCT FROM l.non_striker
     AND d.bowler IS NOT DISTINCT FROM l.bowler AND d.logged_at = l.latest
    WHERE d.match_id <> 0
  )
  SELECT b.match_id, b.inning, coalesce(n.clean_name, trim(b.batting_team)) AS batting_team, b.total_runs,
         b.dismissal_kind
  FROM latest b LEFT JOIN names n ON n.raw_name = b.batting_team
),
recs AS (
  WITH raw AS (
    SELECT batting_team AS raw_name FROM deliveries UNION ALL SELECT bowling_team FROM deliveries
    UNION ALL SELECT team1 FROM matches UNION ALL SELECT team2 FROM matches
    UNION ALL SELECT toss_winner FROM matches UNION ALL SELECT winner FROM matches
  ),
  keys AS (
    SELECT lower(trim(regexp_replace(alias, '\s+', ' ', 'g'))) AS k, MIN(team_name) AS team_name
    FROM team_names GROUP BY 1
  ),
  names AS (
    SELECT r.raw_name, coalesce(k.team_name, trim(r.raw_name)) AS clean_name
    FROM (SELECT DISTINCT raw_name FROM raw WHERE raw_name IS NOT NULL) r
    LEFT JOIN keys k ON k.k = lower(trim(regexp_replace(r.raw_name, '\s+', ' ', 'g'))) AND k.k <> ''
  )
  SELECT DISTINCT m.match_id, m.season, m.city, m.date,
         coalesce(n1.clean_name, trim(m.team1)) AS team1, coalesce(n2.clean_name, trim(m.team2)) AS team2,
         m.toss_winner, m.toss_decision, m.result, m.dl_applied,
         coalesce(nw.clean_name, trim(m.winner)) AS winner, m.win_by_runs, m.win_by_wickets,
         m.player_of_match, m.venue, m.umpire1, m.umpire2, m.umpire3
  FROM matches m
  LEFT JOIN names n1 ON n1.raw_name = m.team1
  LEFT JOIN names n2 ON n2.raw_name = m.team2
  LEFT JOIN names nw ON nw.raw_name = m.winner
),
t AS (
  SELECT match_id, inning, batting_team,
         CAST(SUM(total_runs) AS BIGINT) AS runs,
         CAST(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) AS INTEGER) AS wickets
  FROM balls WHERE inning IN (1, 2, 3, 4)
  GROUP BY match_id, inning, batting_team
),
pairs AS (
  SELECT a.match_id,
         a.batting_team AS batting_team_1, a.runs AS total_runs_team_1, a.wickets AS wickets_team_1,
         b.batting_team AS batting_team_2, b.runs AS total_runs_team_2, b.wickets AS wickets_team_2,
         a.inning AS first_inning
  FROM t a JOIN t b
    ON a.match_id = b.match_id AND ((a.inning = 1 AND b.inning = 2) OR (a.inning = 3 AND b.inning = 4))
),
j AS (
  SELECT m.match_id, p.batting_team_1, p.total_runs_team_1, p.wickets_team_1,
         p.batting_team_2, p.total_runs_team_2, p.wickets_team_2,
         m.team1, m.team2, m.result, m.dl_applied, m.winner, m.win_by_runs, m.win_by_wickets
  FROM recs m LEFT JOIN pairs p ON p.match_id = m.match_id
),
r AS (
  SELECT *,
         CASE WHEN result = 'no result' THEN 'R1'
              WHEN result = 'tie' AND total_runs_team_1 > total_runs_team_2 THEN 'R2'
              WHEN result = 'tie' AND total_runs_team_1 < total_runs_team_2 THEN 'R3'
              WHEN result = 'tie' THEN 'R4'
              WHEN dl_applied = 1 THEN 'R5'
              WHEN total_runs_team_1 > total_runs_team_2 THEN 'R6'
              ELSE 'R7' END AS rule
  FROM j
),
report AS (
  SELECT CAST(match_id AS VARCHAR) AS match_id,
         CASE WHEN rule = 'R1' THEN team1 ELSE batting_team_1 END AS team_1,
         CASE WHEN rule = 'R1' THEN 'no result'
              ELSE CAST(total_runs_team_1 AS VARCHAR) || '/' || CAST(wickets_team_1 AS VARCHAR) END AS score_team_1,
         CASE WHEN rule = 'R1' THEN team2 ELSE batting_team_2 END AS team_2,
         CASE WHEN rule = 'R1' THEN 'no result'
              ELSE CAST(total_runs_team_2 AS VARCHAR) || '/' || CAST(wickets_team_2 AS VARCHAR) END AS score_team_2,
         CASE WHEN rule = 'R1' THEN 'no result'
              WHEN rule IN ('R2', 'R6') THEN batting_team_1
              WHEN rule IN ('R3', 'R7') THEN batting_team_2
              WHEN rule = 'R4' THEN 'tie'
              ELSE winner END AS Winning_Team,
         CASE WHEN rule = 'R1' THEN 'no result'
              WHEN rule IN ('R2', 'R6') THEN CAST(total_runs_team_1 - total_runs_team_2 AS VARCHAR) || ' runs'
              WHEN rule IN ('R3', 'R7') THEN CAST(10 - wickets_team_2 AS VARCHAR) || ' wickets'
              WHEN rule = 'R4' THEN 'super over'
              WHEN win_by_runs <> 0 THEN CAST(win_by_runs AS VARCHAR) || ' runs'
              ELSE CAST(win_by_wickets AS VARCHAR) || ' wickets' END AS Win_by,
         rule, winner, win_by_runs, win_by_wickets, match_id AS id
  FROM r
)
SELECT match_id, team_1, score_team_1, team_2, score_team_2, Winning_Team, Win_by FROM report
