, cutoff AS (SELECT CAST(max(date) - INTERVAL 12 MONTH AS DATE) AS day FROM valid),
entries AS (
  SELECT 'car' AS kind, brand_model_b AS car_name, gasoline_consumption, price, NULL AS color_name,
    max(date) AS last_sale, count(*) AS sales
  FROM loaded_b GROUP BY brand_model_b, gasoline_consumption, price
  UNION ALL
  SELECT 'colour', NULL, NULL, NULL, color_name, max(date), count(*) FROM valid GROUP BY color_name
)
SELECT * FROM entries WHERE last_sale < (SELECT day FROM cutoff)
