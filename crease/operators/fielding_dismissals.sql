-- dismissals each fielder took part in: catches, run-outs, stumpings and all wicket balls naming them
SELECT fielder,
       COUNT(*) FILTER (WHERE lower(trim(dismissal_kind)) = 'caught') AS catches,
       COUNT(*) FILTER (WHERE lower(trim(dismissal_kind)) = 'run out') AS run_outs,
       COUNT(*) FILTER (WHERE lower(trim(dismissal_kind)) = 'stumped') AS stumpings,
       COUNT(*) AS dismissals
FROM deliveries
WHERE fielder IS NOT NULL AND NOT regexp_full_match(fielder, '\s*')
  AND dismissal_kind IS NOT NULL AND dismissal_kind <> ''
GROUP BY fielder
