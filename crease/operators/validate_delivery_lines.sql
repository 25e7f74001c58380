-- raw ball lines the typed reader cannot accept, with the first reason
WITH h AS (SELECT file_name, line AS header FROM delivery_lines WHERE line_no = 1),
f AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f
  FROM delivery_lines l LEFT JOIN h ON h.file_name = l.file_name
  WHERE l.line IS DISTINCT FROM h.header
),
r AS (
  SELECT file_name, line_no,
         CASE WHEN len(f) < 20 THEN 'too_few_fields'
              WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
                        AND regexp_full_match(f[18], '-?[0-9]+')) THEN 'bad_integer'
              WHEN TRY_CAST(f[2] AS BIGINT) NOT IN (1, 2, 3, 4) THEN 'bad_inning' END AS reason
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
