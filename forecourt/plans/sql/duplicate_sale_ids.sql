, per_id AS (
  SELECT id, count(*) AS row_count, count(DISTINCT loaded_at) AS versions,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(DISTINCT auto) + CASE WHEN count(auto) > 0 AND count(auto) < count(*) THEN 1 ELSE 0 END AS d_auto,
    count(DISTINCT gasoline_consumption) + CASE WHEN count(gasoline_consumption) > 0 AND count(gasoline_consumption) < count(*) THEN 1 ELSE 0 END AS d_gc,
    count(DISTINCT price) + CASE WHEN count(price) > 0 AND count(price) < count(*) THEN 1 ELSE 0 END AS d_price,
    count(DISTINCT date) + CASE WHEN count(date) > 0 AND count(date) < count(*) THEN 1 ELSE 0 END AS d_date,
    count(DISTINCT person_name) + CASE WHEN count(person_name) > 0 AND count(person_name) < count(*) THEN 1 ELSE 0 END AS d_person_name,
    count(DISTINCT phone) + CASE WHEN count(phone) > 0 AND count(phone) < count(*) THEN 1 ELSE 0 END AS d_phone,
    count(DISTINCT discount) + CASE WHEN count(discount) > 0 AND count(discount) < count(*) THEN 1 ELSE 0 END AS d_discount,
    count(DISTINCT brand_origin) + CASE WHEN count(brand_origin) > 0 AND count(brand_origin) < count(*) THEN 1 ELSE 0 END AS d_brand_origin
  FROM car_sales_raw GROUP BY id HAVING count(*) >= 2
)
SELECT id, row_count, versions, first_loaded_at, last_loaded_at,
  list_filter([
    CASE WHEN d_auto > 1 THEN 'auto' END,
    CASE WHEN d_brand_origin > 1 THEN 'brand_origin' END,
    CASE WHEN d_date > 1 THEN 'date' END,
    CASE WHEN d_discount > 1 THEN 'discount' END,
    CASE WHEN d_gc > 1 THEN 'gasoline_consumption' END,
    CASE WHEN d_person_name > 1 THEN 'person_name' END,
    CASE WHEN d_phone > 1 THEN 'phone' END,
    CASE WHEN d_price > 1 THEN 'price' END
  ], lambda x: x IS NOT NULL) AS changed_columns
FROM per_id
