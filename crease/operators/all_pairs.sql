-- super-over and regulation pairs as one bag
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
)
SELECT match_id, batting_team_1, total_runs_team_1, wickets_team_1,
       batting_team_2, total_runs_team_2, wickets_team_2
FROM pairs
