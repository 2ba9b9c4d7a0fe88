, per AS (SELECT year, model, count(*) AS units FROM sales GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY units DESC) AS rank FROM per)
SELECT year, model, units, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
