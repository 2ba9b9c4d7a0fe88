, banded AS (
  SELECT year, CASE WHEN discount IS NULL THEN 'none' WHEN discount < 0 THEN 'negative'
    WHEN discount = 0 THEN '0' WHEN discount <= 5 THEN '0-5' WHEN discount <= 10 THEN '5-10'
    WHEN discount <= 20 THEN '10-20' WHEN discount <= 30 THEN '20-30' WHEN discount < 100 THEN '30-100'
    WHEN discount = 100 THEN '100' ELSE 'over_100' END AS band
  FROM sales
),
per AS (SELECT year, band, count(*) AS sales FROM banded GROUP BY ALL)
SELECT year, band, sales, sales / sum(sales) OVER (PARTITION BY year) AS share FROM per
