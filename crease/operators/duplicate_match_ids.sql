-- match ids on more than one record, with records and distinct versions
SELECT match_id, CAST(SUM(n) AS BIGINT) AS records, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS n FROM matches GROUP BY ALL) g
GROUP BY match_id HAVING SUM(n) > 1
