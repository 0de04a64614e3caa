SELECT cp, CAST(row_number() OVER (ORDER BY cp) AS INTEGER) AS position
FROM (SELECT DISTINCT cp FROM heart_patients WHERE sex = 0 AND cp IS NOT NULL)
