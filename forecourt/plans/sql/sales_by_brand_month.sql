, per AS (
  SELECT brand, date_trunc('month', date)::DATE AS month, count(*) AS units,
    sum(net_units) AS s, count(net_units) AS n
  FROM sales GROUP BY ALL
)
SELECT brand, month, units,
  CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + 100000000) // 200000000) / 100 AS DECIMAL(38,2)) END AS revenue,
  CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n * 100000000) // (2 * n * 100000000)) / 100
                            AS DECIMAL(18,2)) END AS avg_net
FROM per
