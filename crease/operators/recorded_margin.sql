-- margin recorded on each match record as text
SELECT match_id,
       CASE WHEN win_by_runs <> 0 THEN CAST(win_by_runs AS VARCHAR) || ' runs'
            ELSE CAST(win_by_wickets AS VARCHAR) || ' wickets' END AS recorded_margin
FROM matches
