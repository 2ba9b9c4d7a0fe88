, counts AS (SELECT model, year, price, count(*) AS c FROM sales GROUP BY ALL),
prices AS (
  SELECT model, year, CAST(first(price ORDER BY c DESC, price) AS DOUBLE) AS price, sum(c) AS units
  FROM counts GROUP BY model, year
),
placed AS (SELECT p.*, o.origin FROM prices p JOIN origin_b o ON p.model = o.brand_name),
years AS (
  SELECT n.origin, n.year, count(b.model) AS matched_models,
    sum(b.units * n.price) / nullif(sum(b.units * b.price), 0) AS link,
    sum(n.price * n.units) / sum(n.units) AS mean_price
  FROM placed n LEFT JOIN placed b ON n.model = b.model AND b.year = n.year - 1
  GROUP BY n.origin, n.year
),
chained AS (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY year) AS nth FROM years
)
SELECT origin, year, matched_models, link,
  CASE WHEN count(*) FILTER (nth > 1 AND link IS NULL) OVER w = 0
       THEN 100 * coalesce(product(link) FILTER (nth > 1) OVER w, 1) END AS price_index,
  mean_price
FROM chained
WINDOW w AS (PARTITION BY origin ORDER BY year)
