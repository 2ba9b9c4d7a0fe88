SELECT id, auto, gasoline_consumption, price, date, person_name, phone, discount, brand_origin, loaded_at
FROM cur
