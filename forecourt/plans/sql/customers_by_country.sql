, phones AS (SELECT DISTINCT phone FROM sales),
trimmed AS (SELECT phone, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS t FROM phones),
digits AS (SELECT phone, t, regexp_replace(t, '[^0-9]', '', 'g') AS d FROM trimmed),
keyed AS (
  SELECT phone, CASE WHEN starts_with(t, '+') THEN '+' || d
                     WHEN starts_with(d, '00') THEN '+' || substr(d, 3)
                     WHEN length(d) = 11 AND starts_with(d, '8') THEN '+7' || substr(d, 2)
                     ELSE phone END AS phone_key
  FROM digits
),
matched AS (
  SELECT k.phone, c.country_name FROM keyed k
  JOIN dial_codes c ON starts_with(k.phone_key, '+') AND starts_with(substr(k.phone_key, 2), c.dial_code)
  QUALIFY row_number() OVER (PARTITION BY k.phone ORDER BY length(c.dial_code) DESC) = 1
)
SELECT m.country_name, count(DISTINCT (s.person_name, s.phone)) AS customers, count(*) AS sales
FROM sales s LEFT JOIN matched m USING (phone) GROUP BY m.country_name
