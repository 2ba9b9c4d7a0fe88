SELECT id, auto, gasoline_consumption, price, date, person_name, phone, discount, brand_origin, loaded_at
FROM car_sales_raw
WHERE loaded_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
