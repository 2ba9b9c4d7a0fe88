, rolled AS (
  SELECT brand_origin AS origin, brand, model, count(*) AS units, sum(net_units) AS s,
    grouping(brand_origin, brand, model) AS g
  FROM sales GROUP BY ROLLUP (brand_origin, brand, model)
)
SELECT CASE g WHEN 0 THEN 'model' WHEN 1 THEN 'brand' WHEN 3 THEN 'origin' ELSE 'total' END AS level,
  origin, brand, model, units,
  CAST(sign(s) * ((2 * abs(s) + 100000000) // 200000000) / 100 AS DECIMAL(38,2)) AS revenue
FROM rolled
