SELECT id, brand_a, model_a, brand_model_b, color_raw, color_name
FROM parsed WHERE auto IS NOT NULL
