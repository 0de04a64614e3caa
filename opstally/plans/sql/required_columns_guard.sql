WITH req AS (
  SELECT * FROM (VALUES (1, 'Manufacturer', false), (2, 'Model', false), (3, 'Sales_in_thousands', true))
    AS r(k, column_name, is_measure)),
c AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'car_models'),
g AS (
  SELECT req.k, req.column_name, c.column_name IS NOT NULL AS present,
         CASE WHEN req.is_measure THEN COALESCE(c.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT',
                                                              'FLOAT', 'DOUBLE')
                                                OR c.data_type LIKE 'DECIMAL%', false) END AS numeric
  FROM req LEFT JOIN c ON c.column_name = req.column_name)
SELECT column_name, present, numeric,
       bool_and(present AND COALESCE(numeric, true)) OVER () AS usable
FROM g
