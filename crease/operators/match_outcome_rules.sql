-- the match report with the rule that decided each row
WITH t AS (
  SELECT match_id, inning, batting_team,
         CAST(SUM(total_runs) AS BIGINT) AS runs,
         CAST(SUM(CASE WHEN dismissal_kind IS NOT NULL AND dismissal_kind <> '' THEN 1 ELSE 0 END) AS INTEGER) AS wickets
  FROM deliveries WHERE inning IN (1, 2, 3, 4)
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
  FROM matches m LEFT JOIN pairs p ON p.match_id = m.match_id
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
SELECT match_id, team_1, score_team_1, team_2, score_team_2, Winning_Team, Win_by, rule FROM report
