, ranked AS (
  SELECT model, price, row_number() OVER (PARTITION BY model ORDER BY price) AS r,
         count(*) OVER (PARTITION BY model) AS n
  FROM sales
)
SELECT model, n,
  max(price) FILTER (WHERE r = greatest(1, ceil(0.5 * n))) AS p50,
  max(price) FILTER (WHERE r = greatest(1, ceil(0.9 * n))) AS p90
FROM ranked GROUP BY model, n
