, totals AS (
  SELECT person_name, phone, sum(net_units) AS s FROM sales GROUP BY ALL HAVING count(net_units) > 0
),
ranked AS (SELECT *, rank() OVER (ORDER BY s DESC) AS rank FROM totals)
SELECT person_name, phone,
  CAST(sign(s) * ((2 * abs(s) + 100000000) // 200000000) / 100 AS DECIMAL(38,2)) AS total_net,
  CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 100
