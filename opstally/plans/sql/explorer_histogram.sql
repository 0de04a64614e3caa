WITH v AS (SELECT CAST(Year AS DOUBLE) AS x, CAST(Season AS VARCHAR) AS split_value
           FROM athlete_entries WHERE Year IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM v),
bw AS (SELECT lo, hi, CASE WHEN hi = lo THEN 0.0 ELSE (hi - lo) / 30.0 END AS w FROM b WHERE lo IS NOT NULL),
binned AS (SELECT split_value, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 30.0)) AS INTEGER) + 1, 30) END AS bin, lo, hi, w, COUNT(*) AS n
           FROM v CROSS JOIN bw GROUP BY split_value, 2, lo, hi, w)
SELECT split_value, bin, lo + (bin - 1) * w AS bin_low,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * w END AS bin_high, n AS entries
FROM binned
