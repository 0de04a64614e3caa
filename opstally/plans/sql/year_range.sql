SELECT CAST(MIN(Year) AS INTEGER) AS year_min, CAST(MAX(Year) AS INTEGER) AS year_max FROM athlete_entries
