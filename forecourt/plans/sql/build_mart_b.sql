SELECT 'brands' AS table_name, (SELECT count(*) FROM origin_b) AS row_count
UNION ALL SELECT 'cars', (SELECT count(*) FROM (SELECT DISTINCT brand_model_b, gasoline_consumption, price FROM loaded_b))
UNION ALL SELECT 'colors', (SELECT count(*) FROM (SELECT DISTINCT color_name FROM valid))
UNION ALL SELECT 'customers', (SELECT count(*) FROM (SELECT DISTINCT person_name, phone FROM valid))
UNION ALL SELECT 'sales', (SELECT count(*) FROM loaded_b)
UNION ALL SELECT 'car_colors', (SELECT count(*) FROM (SELECT DISTINCT brand_model_b, gasoline_consumption, price, color_name FROM loaded_b))
