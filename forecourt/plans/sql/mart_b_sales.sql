SELECT id AS sale_id, brand_model_b AS brand_name, gasoline_consumption, price, person_name, phone,
  date AS sale_date, CAST(round(discount, 2) AS DECIMAL(10,2)) AS discount
FROM loaded_b
