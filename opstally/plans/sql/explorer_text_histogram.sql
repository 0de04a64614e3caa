SELECT Medal AS split_value, Sport AS category, count(*) AS entries
FROM athlete_entries WHERE Sport IS NOT NULL GROUP BY ALL
