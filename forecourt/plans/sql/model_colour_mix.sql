, per AS (SELECT model, color_name AS colour, count(*) AS units FROM sales GROUP BY ALL)
SELECT model, colour, units, units / sum(units) OVER (PARTITION BY model) AS share FROM per
