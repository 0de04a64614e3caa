SELECT NOC, COUNT(*) AS medals FROM athlete_entries
WHERE Medal IS NOT NULL AND NOC IS NOT NULL
GROUP BY NOC ORDER BY medals DESC, NOC ASC LIMIT 20
