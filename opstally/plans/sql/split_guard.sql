SELECT 'Sex' AS split_column, 'bar' AS chart_type, COUNT(DISTINCT Sex) AS distinct_values,
       COUNT(DISTINCT Sex) <= 12 AS split_kept
FROM athlete_entries
