SELECT year, count(*) AS sales, count(*) FILTER (WHERE gasoline_consumption IS NULL) AS no_consumption,
  100.0 * count(*) FILTER (WHERE gasoline_consumption IS NULL) / count(*) AS pct
FROM sales GROUP BY year
