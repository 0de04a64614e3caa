SELECT COALESCE(CAST(Team AS VARCHAR), '<NA>') AS category, COUNT(*) AS row_count
FROM athlete_entries GROUP BY 1 ORDER BY row_count DESC, category ASC LIMIT 30
