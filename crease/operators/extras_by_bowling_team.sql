-- extras conceded per season and bowling team
SELECT s.season, d.bowling_team,
       CAST(SUM(d.wide_runs) AS BIGINT) AS wides, CAST(SUM(d.noball_runs) AS BIGINT) AS noballs,
       CAST(SUM(d.bye_runs) AS BIGINT) AS byes, CAST(SUM(d.legbye_runs) AS BIGINT) AS legbyes,
       CAST(SUM(d.penalty_runs) AS BIGINT) AS penalties
FROM deliveries d JOIN (SELECT DISTINCT match_id, season FROM matches) s ON s.match_id = d.match_id
GROUP BY s.season, d.bowling_team
