SELECT CAST(Model AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY Model) AS INTEGER) AS position
FROM (SELECT DISTINCT Model FROM car_models WHERE Model IS NOT NULL)
