WITH rows AS (
  SELECT CAST(Sport AS VARCHAR) AS x_value, CAST(Sex AS VARCHAR) AS split_value, y
  FROM (SELECT *, CASE WHEN Age IS NULL OR Age = '' OR Age = 'NA' THEN NULL ELSE CASE WHEN regexp_matches(regexp_replace(CAST(Age AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(Age AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS y FROM athlete_entries)
  WHERE Sport IS NOT NULL AND y IS NOT NULL),
top AS (SELECT x_value FROM rows GROUP BY x_value ORDER BY COUNT(*) DESC, x_value ASC LIMIT 30)
SELECT x_value, split_value, AVG(y) AS value FROM rows WHERE x_value IN (SELECT x_value FROM top)
GROUP BY x_value, split_value
