SELECT Year, COUNT(*) AS entries FROM athlete_entries WHERE Year IS NOT NULL GROUP BY Year
