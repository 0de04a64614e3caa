SELECT COUNT(*) AS row_count, COUNT(DISTINCT Name) AS athlete_count,
       COUNT(DISTINCT Team) AS team_count, COUNT(Medal) AS medal_count
FROM athlete_entries
