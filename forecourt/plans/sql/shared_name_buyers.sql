, trimmed AS (SELECT person_name, phone, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS t FROM sales),
digits AS (SELECT person_name, phone, t, regexp_replace(t, '[^0-9]', '', 'g') AS d FROM trimmed),
keyed AS (
  SELECT person_name, CASE WHEN starts_with(t, '+') THEN '+' || d
                     WHEN starts_with(d, '00') THEN '+' || substr(d, 3)
                     WHEN length(d) = 11 AND starts_with(d, '8') THEN '+7' || substr(d, 2)
                     ELSE phone END AS phone_key
  FROM digits
)
SELECT person_name, count(DISTINCT phone_key) AS phones, count(*) AS sales
FROM keyed GROUP BY person_name HAVING count(DISTINCT phone_key) >= 2
