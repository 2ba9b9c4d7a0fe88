, months AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM car_sales_raw WHERE date IS NOT NULL),
known AS (
  SELECT m.month, r.* FROM months m JOIN car_sales_raw r
    ON r.loaded_at < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY m.month, r.id ORDER BY r.loaded_at DESC) = 1
),
readings AS (
  SELECT month, date, price, discount, true AS at_close, auto, person_name, phone FROM known
  UNION ALL
  SELECT CAST(date_trunc('month', date) AS DATE), date, price, discount, false, auto, person_name, phone FROM cur
),
counted AS (
  SELECT month, at_close, CAST(price * 100 AS HUGEINT) * CAST((100 - discount) * 1000000 AS HUGEINT) AS net
  FROM readings
  WHERE date_trunc('month', date) = month AND price IS NOT NULL AND person_name IS NOT NULL AND phone IS NOT NULL
    AND contains(auto, ',') AND length(person_name) <= 100 AND length(phone) <= 50
    AND length(regexp_replace(split_part(auto, ',', 2), '^\s+|\s+$', '', 'g')) <= 30
    AND length(split_part(auto, ',', 1)) <= 50 AND coalesce(abs(round(discount, 2)), 0) < 100000000
),
sums AS (
  SELECT month, count(*) FILTER (at_close) AS units_at_close, coalesce(sum(net) FILTER (at_close), 0) AS close_net,
    count(*) FILTER (NOT at_close) AS units_now, coalesce(sum(net) FILTER (NOT at_close), 0) AS now_net
  FROM counted GROUP BY month
)
SELECT month, units_at_close,
  CAST(sign(close_net) * ((abs(close_net)::HUGEINT + 50000000) // 100000000) AS DECIMAL(38,2)) / 100 AS revenue_at_close,
  units_now, CAST(sign(now_net) * ((abs(now_net)::HUGEINT + 50000000) // 100000000) AS DECIMAL(38,2)) / 100 AS revenue_now
FROM sums
