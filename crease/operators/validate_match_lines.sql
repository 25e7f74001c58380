-- raw match lines the typed reader cannot accept, with the first reason
WITH h AS (SELECT file_name, line AS header FROM match_lines WHERE line_no = 1),
d AS (
  SELECT l.file_name, l.line_no, l.line FROM match_lines l LEFT JOIN h ON h.file_name = l.file_name
  WHERE l.line IS DISTINCT FROM h.header
),
f AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f,
         line_no > MIN(line_no) OVER (PARTITION BY file_name, line) AS dup
  FROM d
),
r AS (
  SELECT file_name, line_no,
         CASE WHEN len(f) < 13 THEN 'too_few_fields'
              WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[10], '-?[0-9]+')
                        AND regexp_full_match(f[12], '-?[0-9]+') AND regexp_full_match(f[13], '-?[0-9]+'))
                THEN 'bad_integer'
              WHEN dup THEN 'duplicate_line' END AS reason
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
