-- typed ball rows from the raw export, header lines dropped, fields by position
WITH h AS (SELECT file_name, line AS header FROM delivery_lines WHERE line_no = 1),
f AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f
  FROM delivery_lines l LEFT JOIN h ON h.file_name = l.file_name
  WHERE l.line IS DISTINCT FROM h.header
)
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS match_id, CAST(f[2] AS INTEGER) AS inning,
       f[3] AS batting_team, CAST(f[18] AS INTEGER) AS total_runs,
       CASE WHEN f[20] <> '' THEN 1 ELSE 0 END AS dismissal
FROM f
