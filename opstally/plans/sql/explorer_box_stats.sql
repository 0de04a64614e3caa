WITH rows AS (
  SELECT CAST(Sport AS VARCHAR) AS x_value, CAST(Sex AS VARCHAR) AS split_value, y
  FROM (SELECT *, CASE WHEN Age IS NULL OR Age = '' OR Age = 'NA' THEN NULL ELSE CASE WHEN regexp_matches(regexp_replace(CAST(Age AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(Age AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS y FROM athlete_entries)
  WHERE Sport IS NOT NULL AND y IS NOT NULL),
top AS (SELECT x_value FROM rows GROUP BY x_value ORDER BY COUNT(*) DESC, x_value ASC LIMIT 12),
kept AS (SELECT * FROM rows WHERE x_value IN (SELECT x_value FROM top)),
q AS (
  SELECT x_value, split_value, COUNT(*) AS n, MIN(y) AS min_y, MAX(y) AS max_y,
         quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
  FROM kept GROUP BY x_value, split_value)
SELECT q.x_value, q.split_value, q.n, q.min_y AS min, q.q1, q.median, q.q3, q.max_y AS max,
       MIN(k.y) FILTER (WHERE k.y >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(k.y) FILTER (WHERE k.y <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q JOIN kept k ON k.x_value = q.x_value AND k.split_value IS NOT DISTINCT FROM q.split_value
GROUP BY q.x_value, q.split_value, q.n, q.min_y, q.q1, q.median, q.q3, q.max_y
