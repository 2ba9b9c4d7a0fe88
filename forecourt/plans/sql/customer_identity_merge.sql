, trimmed AS (
  SELECT person_name, phone, date, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS t,
    lower(regexp_replace(regexp_replace(nfc_normalize(person_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key
  FROM sales
),
digits AS (SELECT *, regexp_replace(t, '[^0-9]', '', 'g') AS d FROM trimmed),
keyed AS (
  SELECT *, CASE WHEN starts_with(t, '+') THEN '+' || d
                 WHEN starts_with(d, '00') THEN '+' || substr(d, 3)
                 WHEN length(d) = 11 AND starts_with(d, '8') THEN '+7' || substr(d, 2)
                 ELSE phone END AS phone_key
  FROM digits
)
SELECT name_key, phone_key, count(DISTINCT (person_name, phone)) AS spellings, count(*) AS sales,
  min(date) AS first_sale, max(date) AS last_sale
FROM keyed GROUP BY name_key, phone_key
