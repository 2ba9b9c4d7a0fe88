, per AS (SELECT year, brand, count(*) AS units, sum(net_units) AS rev FROM sales GROUP BY ALL)
SELECT year, brand, units,
  units / sum(units) OVER (PARTITION BY year) AS unit_share,
  CASE WHEN sum(rev) OVER (PARTITION BY year) = 0 THEN NULL
       ELSE CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE) END AS revenue_share
FROM per
