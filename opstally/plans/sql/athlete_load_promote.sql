SELECT 'ID' AS column_name, 1 AS position, false AS promoted,
       CASE WHEN MIN("ID") >= -128 AND MAX("ID") < 128 THEN 'tinyint' WHEN MIN("ID") >= -32768 AND MAX("ID") < 32768 THEN 'smallint' WHEN MIN("ID") >= -2147483648 AND MAX("ID") < 2147483648 THEN 'int' ELSE 'bigint' END AS result_type
FROM athlete_entries
UNION ALL
SELECT 'Name' AS column_name, 2 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Name" IS NULL OR "Name" = '' OR "Name" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Name" IS NULL OR "Name" = '' OR "Name" = 'NA') AND regexp_matches("Name", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Name" IS NULL OR "Name" = '' OR "Name" = 'NA') AND regexp_matches("Name", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Name" IS NULL OR "Name" = '' OR "Name" = 'NA') AND regexp_matches("Name", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Name", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Name" IS NULL OR "Name" = '' OR "Name" = 'NA') AND regexp_matches("Name", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Name", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Sex' AS column_name, 3 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Sex" IS NULL OR "Sex" = '' OR "Sex" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Sex" IS NULL OR "Sex" = '' OR "Sex" = 'NA') AND regexp_matches("Sex", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Sex" IS NULL OR "Sex" = '' OR "Sex" = 'NA') AND regexp_matches("Sex", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Sex" IS NULL OR "Sex" = '' OR "Sex" = 'NA') AND regexp_matches("Sex", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Sex", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Sex" IS NULL OR "Sex" = '' OR "Sex" = 'NA') AND regexp_matches("Sex", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Sex", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Age' AS column_name, 4 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Age" IS NULL OR "Age" = '' OR "Age" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Age" IS NULL OR "Age" = '' OR "Age" = 'NA') AND regexp_matches("Age", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Age" IS NULL OR "Age" = '' OR "Age" = 'NA') AND regexp_matches("Age", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Age" IS NULL OR "Age" = '' OR "Age" = 'NA') AND regexp_matches("Age", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Age", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Age" IS NULL OR "Age" = '' OR "Age" = 'NA') AND regexp_matches("Age", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Age", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Height' AS column_name, 5 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Height" IS NULL OR "Height" = '' OR "Height" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Height" IS NULL OR "Height" = '' OR "Height" = 'NA') AND regexp_matches("Height", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Height" IS NULL OR "Height" = '' OR "Height" = 'NA') AND regexp_matches("Height", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Height" IS NULL OR "Height" = '' OR "Height" = 'NA') AND regexp_matches("Height", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Height", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Height" IS NULL OR "Height" = '' OR "Height" = 'NA') AND regexp_matches("Height", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Height", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Weight' AS column_name, 6 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Weight" IS NULL OR "Weight" = '' OR "Weight" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Weight" IS NULL OR "Weight" = '' OR "Weight" = 'NA') AND regexp_matches("Weight", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Weight" IS NULL OR "Weight" = '' OR "Weight" = 'NA') AND regexp_matches("Weight", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Weight" IS NULL OR "Weight" = '' OR "Weight" = 'NA') AND regexp_matches("Weight", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Weight", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Weight" IS NULL OR "Weight" = '' OR "Weight" = 'NA') AND regexp_matches("Weight", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Weight", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Team' AS column_name, 7 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Team" IS NULL OR "Team" = '' OR "Team" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Team" IS NULL OR "Team" = '' OR "Team" = 'NA') AND regexp_matches("Team", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Team" IS NULL OR "Team" = '' OR "Team" = 'NA') AND regexp_matches("Team", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Team" IS NULL OR "Team" = '' OR "Team" = 'NA') AND regexp_matches("Team", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Team", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Team" IS NULL OR "Team" = '' OR "Team" = 'NA') AND regexp_matches("Team", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Team", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'NOC' AS column_name, 8 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("NOC" IS NULL OR "NOC" = '' OR "NOC" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("NOC" IS NULL OR "NOC" = '' OR "NOC" = 'NA') AND regexp_matches("NOC", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("NOC" IS NULL OR "NOC" = '' OR "NOC" = 'NA') AND regexp_matches("NOC", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("NOC" IS NULL OR "NOC" = '' OR "NOC" = 'NA') AND regexp_matches("NOC", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("NOC", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("NOC" IS NULL OR "NOC" = '' OR "NOC" = 'NA') AND regexp_matches("NOC", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("NOC", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Games' AS column_name, 9 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Games" IS NULL OR "Games" = '' OR "Games" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Games" IS NULL OR "Games" = '' OR "Games" = 'NA') AND regexp_matches("Games", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Games" IS NULL OR "Games" = '' OR "Games" = 'NA') AND regexp_matches("Games", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Games" IS NULL OR "Games" = '' OR "Games" = 'NA') AND regexp_matches("Games", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Games", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Games" IS NULL OR "Games" = '' OR "Games" = 'NA') AND regexp_matches("Games", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Games", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Year' AS column_name, 10 AS position, false AS promoted,
       CASE WHEN MIN("Year") >= -128 AND MAX("Year") < 128 THEN 'tinyint' WHEN MIN("Year") >= -32768 AND MAX("Year") < 32768 THEN 'smallint' WHEN MIN("Year") >= -2147483648 AND MAX("Year") < 2147483648 THEN 'int' ELSE 'bigint' END AS result_type
FROM athlete_entries
UNION ALL
SELECT 'Season' AS column_name, 11 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Season" IS NULL OR "Season" = '' OR "Season" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Season" IS NULL OR "Season" = '' OR "Season" = 'NA') AND regexp_matches("Season", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Season" IS NULL OR "Season" = '' OR "Season" = 'NA') AND regexp_matches("Season", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Season" IS NULL OR "Season" = '' OR "Season" = 'NA') AND regexp_matches("Season", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Season", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Season" IS NULL OR "Season" = '' OR "Season" = 'NA') AND regexp_matches("Season", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Season", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'City' AS column_name, 12 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("City" IS NULL OR "City" = '' OR "City" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("City" IS NULL OR "City" = '' OR "City" = 'NA') AND regexp_matches("City", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("City" IS NULL OR "City" = '' OR "City" = 'NA') AND regexp_matches("City", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("City" IS NULL OR "City" = '' OR "City" = 'NA') AND regexp_matches("City", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("City", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("City" IS NULL OR "City" = '' OR "City" = 'NA') AND regexp_matches("City", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("City", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Sport' AS column_name, 13 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Sport" IS NULL OR "Sport" = '' OR "Sport" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Sport" IS NULL OR "Sport" = '' OR "Sport" = 'NA') AND regexp_matches("Sport", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Sport" IS NULL OR "Sport" = '' OR "Sport" = 'NA') AND regexp_matches("Sport", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Sport" IS NULL OR "Sport" = '' OR "Sport" = 'NA') AND regexp_matches("Sport", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Sport", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Sport" IS NULL OR "Sport" = '' OR "Sport" = 'NA') AND regexp_matches("Sport", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Sport", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Event' AS column_name, 14 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Event" IS NULL OR "Event" = '' OR "Event" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Event" IS NULL OR "Event" = '' OR "Event" = 'NA') AND regexp_matches("Event", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Event" IS NULL OR "Event" = '' OR "Event" = 'NA') AND regexp_matches("Event", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Event" IS NULL OR "Event" = '' OR "Event" = 'NA') AND regexp_matches("Event", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Event", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Event" IS NULL OR "Event" = '' OR "Event" = 'NA') AND regexp_matches("Event", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Event", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
UNION ALL
SELECT 'Medal' AS column_name, 15 AS position,
       CASE WHEN present > 0 AND ok = present THEN true
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN true ELSE false END AS promoted,
       CASE WHEN present > 0 AND ok = present THEN
              CASE WHEN present = n AND whole = n AND lo IS NOT NULL THEN CASE WHEN lo >= -128 AND hi < 128 THEN 'tinyint' WHEN lo >= -32768 AND hi < 32768 THEN 'smallint' WHEN lo >= -2147483648 AND hi < 2147483648 THEN 'int' ELSE 'bigint' END ELSE 'double' END
            WHEN ok >= CAST(floor(0.9 * greatest(n, 1)) AS BIGINT) THEN 'double' ELSE 'string' END AS result_type
FROM (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT ("Medal" IS NULL OR "Medal" = '' OR "Medal" = 'NA')) AS present,
             COUNT(*) FILTER (WHERE NOT ("Medal" IS NULL OR "Medal" = '' OR "Medal" = 'NA') AND regexp_matches("Medal", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok,
             COUNT(*) FILTER (WHERE NOT ("Medal" IS NULL OR "Medal" = '' OR "Medal" = 'NA') AND regexp_matches("Medal", '^[+-]?[0-9]+$')) AS whole,
             MIN(CASE WHEN NOT ("Medal" IS NULL OR "Medal" = '' OR "Medal" = 'NA') AND regexp_matches("Medal", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Medal", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS lo,
             MAX(CASE WHEN NOT ("Medal" IS NULL OR "Medal" = '' OR "Medal" = 'NA') AND regexp_matches("Medal", '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace("Medal", '^\s+|\s+$', '', 'g') AS BIGINT) END) AS hi
      FROM athlete_entries)
