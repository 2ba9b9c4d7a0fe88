-- Shared steps: current rows (latest version per sale id), the parsed
-- description, valid rows (no rule broken) and sales with brand, model,
-- year and the exact net price scaled to an integer (net * 10^10).
cur AS (
  SELECT * FROM car_sales_raw
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
),
parsed AS (
  SELECT *,
    split_part(auto, ' ', 1) AS brand_a,
    CASE WHEN regexp_matches(auto, '^\S+\s+(.+?),\s*.*$', 's')
         THEN regexp_extract(auto, '^\S+\s+(.+?),\s*.*$', 1, 's') ELSE auto END AS model_a,
    split_part(auto, ',', 1) AS brand_model_b,
    split_part(auto, ',', 2) AS color_raw,
    regexp_replace(split_part(auto, ',', 2), '^\s+|\s+$', '', 'g') AS color_name
  FROM cur
),
rule_checks AS (
  SELECT id, unnest([
    CASE WHEN auto IS NULL THEN 'missing_auto' END,
    CASE WHEN price IS NULL THEN 'missing_price' END,
    CASE WHEN date IS NULL THEN 'missing_date' END,
    CASE WHEN person_name IS NULL THEN 'missing_person_name' END,
    CASE WHEN phone IS NULL THEN 'missing_phone' END,
    CASE WHEN auto IS NOT NULL AND NOT contains(auto, ',') THEN 'no_colour' END,
    CASE WHEN length(person_name) > 100 THEN 'long_person_name' END,
    CASE WHEN length(phone) > 50 THEN 'long_phone' END,
    CASE WHEN length(color_name) > 30 THEN 'long_colour' END,
    CASE WHEN length(brand_model_b) > 50 THEN 'long_brand_model' END,
    CASE WHEN abs(round(discount, 2)) >= 100000000 THEN 'discount_overflow' END
  ]) AS rule
  FROM parsed
),
violations AS (SELECT id, rule FROM rule_checks WHERE rule IS NOT NULL),
valid AS (SELECT * FROM parsed WHERE id NOT IN (SELECT id FROM violations)),
sales AS (
  SELECT *, brand_a AS brand, brand_model_b AS model, CAST(year(date) AS INTEGER) AS year,
    CAST(price * 100 AS HUGEINT) AS price_cents,
    CAST(price * 100 AS HUGEINT) * CAST((100 - discount) * 1000000 AS HUGEINT) AS net_units
  FROM valid
),
origin_a AS (
  SELECT brand_a AS brand_name, min(brand_origin) AS origin
  FROM valid GROUP BY brand_a HAVING count(DISTINCT brand_origin) <= 1
),
loaded_a AS (
  SELECT v.*, o.origin FROM valid v JOIN origin_a o ON v.brand_a = o.brand_name
),
origin_b AS (
  SELECT brand_model_b AS brand_name, min(brand_origin) AS origin
  FROM valid GROUP BY brand_model_b HAVING count(DISTINCT brand_origin) <= 1
),
loaded_b AS (
  SELECT v.*, o.origin FROM valid v JOIN origin_b o ON v.brand_model_b = o.brand_name
)
