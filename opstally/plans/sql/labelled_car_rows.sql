WITH lab AS (
  SELECT c.Manufacturer, c.Model, CASE WHEN regexp_matches(regexp_replace(CAST(c.Sales_in_thousands AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(c.Sales_in_thousands AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Sales_in_thousands,
         c.__year_resale_value, c.Vehicle_type, CASE WHEN regexp_matches(regexp_replace(CAST(c.Price_in_thousands AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(c.Price_in_thousands AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Price_in_thousands,
         c.Engine_size, CASE WHEN regexp_matches(regexp_replace(CAST(c.Horsepower AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(c.Horsepower AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Horsepower, c.Wheelbase, c.Width, c.Length,
         c.Curb_weight, c.Fuel_capacity, CASE WHEN regexp_matches(regexp_replace(CAST(c.Fuel_efficiency AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(c.Fuel_efficiency AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Fuel_efficiency,
         c.Latest_Launch, c.Power_perf_factor,
         c.Manufacturer AS Manufacturer_Abbrev,
         c.Manufacturer || ' ' || c.Model AS Model_Label
  FROM car_models c)
SELECT * FROM lab
