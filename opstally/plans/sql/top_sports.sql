SELECT Sport, COUNT(*) AS entries FROM athlete_entries WHERE Sport IS NOT NULL
GROUP BY Sport ORDER BY entries DESC, Sport ASC LIMIT 15
