WITH v AS (SELECT x FROM (SELECT CASE WHEN regexp_matches(regexp_replace(CAST(Age AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(Age AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x FROM athlete_entries) WHERE x IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM v),
bw AS (SELECT lo, hi, CASE WHEN hi = lo THEN 0.0 ELSE (hi - lo) / 30.0 END AS w FROM b WHERE lo IS NOT NULL),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 30.0)) AS INTEGER) + 1, 30) END AS bin, COUNT(*) AS n FROM v CROSS JOIN bw GROUP BY 1),
spine AS (
  SELECT CAST(g AS INTEGER) AS bin, lo, hi, w
  FROM bw, generate_series(1, CASE WHEN hi = lo THEN 1 ELSE 30 END) AS t(g))
SELECT s.bin, s.lo + (s.bin - 1) * s.w AS bin_low,
       CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + s.bin * s.w END AS bin_high,
       CAST(COALESCE(binned.n, 0) AS BIGINT) AS entries
FROM spine s LEFT JOIN binned USING (bin)
