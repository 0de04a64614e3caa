SELECT Year, Medal, COUNT(*) AS medal_count FROM athlete_entries
WHERE Medal IS NOT NULL GROUP BY Year, Medal
