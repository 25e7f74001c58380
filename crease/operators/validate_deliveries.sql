-- one row per ball and consistency rule it breaks
WITH b AS (
  SELECT d.*, d.match_id IN (SELECT match_id FROM matches) AS known FROM deliveries d
),
r AS (
  SELECT match_id, inning, "over", ball, logged_at, 'inning_range' AS rule FROM b WHERE inning NOT IN (1, 2, 3, 4)
  UNION ALL
  SELECT match_id, inning, "over", ball, logged_at, 'extras_sum' FROM b
  WHERE extra_runs <> wide_runs + bye_runs + legbye_runs + noball_runs + penalty_runs
  UNION ALL
  SELECT match_id, inning, "over", ball, logged_at, 'total_sum' FROM b WHERE total_runs <> batsman_runs + extra_runs
  UNION ALL
  SELECT match_id, inning, "over", ball, logged_at, 'negative_runs' FROM b
  WHERE least(wide_runs, bye_runs, legbye_runs, noball_runs, penalty_runs, batsman_runs, extra_runs, total_runs) < 0
  UNION ALL
  SELECT match_id, inning, "over", ball, logged_at, 'super_over_flag' FROM b
  WHERE (is_super_over = 1) <> (inning IN (3, 4))
  UNION ALL
  SELECT match_id, inning, "over", ball, logged_at, 'unknown_match' FROM b WHERE NOT known
)
SELECT * FROM r
