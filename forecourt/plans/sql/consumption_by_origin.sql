, per AS (
  SELECT brand_origin AS origin, count(*) AS sales, count(gasoline_consumption) AS with_consumption,
    sum(CAST(gasoline_consumption * 100 AS HUGEINT)) AS s
  FROM sales GROUP BY brand_origin
)
SELECT origin, sales, with_consumption,
  CASE WHEN with_consumption > 0 THEN CAST(sign(s) * ((2 * abs(s) + with_consumption)
       // (2 * with_consumption)) / 100 AS DECIMAL(18,2)) END AS avg_consumption
FROM per
