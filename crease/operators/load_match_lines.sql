-- typed match records from the raw export, header lines dropped, fields by position
WITH h AS (SELECT file_name, line AS header FROM match_lines WHERE line_no = 1),
f AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f
  FROM match_lines l LEFT JOIN h ON h.file_name = l.file_name
  WHERE l.line IS DISTINCT FROM h.header
)
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS match_id, f[5] AS team1, f[6] AS team2, f[9] AS result,
       CAST(f[10] AS INTEGER) AS dl_applied, f[11] AS winner, CAST(f[12] AS INTEGER) AS win_by_runs,
       CAST(f[13] AS INTEGER) AS win_by_wickets
FROM f
