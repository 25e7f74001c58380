-- dismissals per kind, case and surrounding spaces ignored
SELECT lower(trim(dismissal_kind)) AS kind, COUNT(*) AS dismissals
FROM deliveries
WHERE dismissal_kind IS NOT NULL AND lower(trim(dismissal_kind)) <> ''
GROUP BY 1
