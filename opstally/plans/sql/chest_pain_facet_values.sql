SELECT cp::VARCHAR AS value, row_number() OVER (ORDER BY cp)::INT AS position
FROM (SELECT DISTINCT cp FROM heart_patients WHERE sex = 1 AND cp IS NOT NULL)
