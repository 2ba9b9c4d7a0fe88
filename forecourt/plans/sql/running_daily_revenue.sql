, daily AS (
  SELECT date AS sale_date, count(*) AS units,
    coalesce(CAST(sign(sum(net_units)) * ((2 * abs(sum(net_units)) + 100000000) // 200000000) / 100
             AS DECIMAL(38,2)), 0) AS revenue
  FROM sales GROUP BY date
)
SELECT sale_date, units, revenue,
  CAST(sum(revenue) OVER (ORDER BY sale_date) AS DECIMAL(38,2)) AS running
FROM daily
