, per AS (SELECT brand, year, count(*) AS units FROM sales GROUP BY ALL)
SELECT a.brand, a.year, a.units, b.units AS units_prev,
  CASE WHEN b.units IS NOT NULL THEN 100.0 * (a.units - b.units) / b.units END AS growth_pct
FROM per a LEFT JOIN per b ON a.brand = b.brand AND b.year = a.year - 1
