, daily AS (SELECT model, date, sum(price_cents) AS c, count(*) AS n FROM sales GROUP BY ALL),
rolled AS (
  SELECT a.model, a.date AS sale_date, sum(b.c) AS c, sum(b.n) AS n
  FROM daily a JOIN daily b ON a.model = b.model AND b.date BETWEEN a.date - 27 AND a.date
  GROUP BY ALL
)
SELECT model, sale_date, n AS sales_28d,
  CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100 AS DECIMAL(18,2)) AS avg_price_28d
FROM rolled
