SELECT id AS sale_id, brand_a AS brand_name, model_a AS model_name, gasoline_consumption,
  color_name, person_name, phone, price, date AS sale_date,
  CAST(round(discount / 100, 2) AS DECIMAL(10,2)) AS discount
FROM loaded_a
