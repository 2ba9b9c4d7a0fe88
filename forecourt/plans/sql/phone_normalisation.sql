, phones AS (SELECT DISTINCT phone FROM cur WHERE phone IS NOT NULL),
trimmed AS (SELECT phone, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS t FROM phones),
digits AS (SELECT phone, t, regexp_replace(t, '[^0-9]', '', 'g') AS d FROM trimmed),
keyed AS (
  SELECT phone, CASE WHEN starts_with(t, '+') THEN '+' || d
                     WHEN starts_with(d, '00') THEN '+' || substr(d, 3)
                     WHEN length(d) = 11 AND starts_with(d, '8') THEN '+7' || substr(d, 2)
                     ELSE phone END AS phone_key
  FROM digits
),
normalised AS (
  SELECT phone, CASE WHEN starts_with(phone_key, '+') THEN phone_key END AS normalised FROM keyed
),
matched AS (
  SELECT n.phone, c.dial_code, c.country_name FROM normalised n
  JOIN dial_codes c ON starts_with(substr(n.normalised, 2), c.dial_code)
  QUALIFY row_number() OVER (PARTITION BY n.phone ORDER BY length(c.dial_code) DESC) = 1
)
SELECT n.phone, n.normalised, m.dial_code, m.country_name
FROM normalised n LEFT JOIN matched m USING (phone)
