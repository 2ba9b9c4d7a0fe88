, counts AS (SELECT model, year, price, count(*) AS c FROM sales GROUP BY ALL),
best AS (
  SELECT model, year, price AS list_price, c AS at_list FROM counts
  QUALIFY row_number() OVER (PARTITION BY model, year ORDER BY c DESC, price ASC) = 1
),
totals AS (SELECT model, year, count(*) AS sales FROM sales GROUP BY ALL)
SELECT model, year, list_price, sales, at_list, at_list / sales AS share
FROM totals JOIN best USING (model, year)
