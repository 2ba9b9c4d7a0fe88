SELECT DISTINCT brand_model_b AS brand_name, gasoline_consumption, price, color_name FROM loaded_b
