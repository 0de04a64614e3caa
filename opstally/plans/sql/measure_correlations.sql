WITH names AS (
  SELECT column_name AS c, column_index AS i FROM duckdb_columns()
  WHERE table_name = 'car_models' AND column_name NOT IN ('Manufacturer', 'Model', 'Vehicle_type', 'Latest_Launch')),
cells AS (
  SELECT r, c, CASE WHEN regexp_matches(trim(CAST(v AS VARCHAR), e' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(trim(CAST(v AS VARCHAR), e' \t\n\r') AS DOUBLE) END AS x
  FROM (UNPIVOT (SELECT row_number() OVER () AS r, CAST(COLUMNS(* EXCLUDE (Manufacturer, Model, Vehicle_type, Latest_Launch)) AS VARCHAR)
                 FROM car_models) ON * EXCLUDE (r) INTO NAME c VALUE v))
SELECT a.c AS column_a, b.c AS column_b, COUNT(p.x) AS row_count,
       CASE WHEN MIN(p.x) < MAX(p.x) AND MIN(p.y) < MAX(p.y) THEN corr(p.x, p.y) END AS correlation
FROM names a JOIN names b ON a.i < b.i
LEFT JOIN (SELECT s.c AS ca, t.c AS cb, s.x, t.x AS y FROM cells s JOIN cells t USING (r)
           WHERE s.x IS NOT NULL AND t.x IS NOT NULL) p ON p.ca = a.c AND p.cb = b.c
GROUP BY ALL
