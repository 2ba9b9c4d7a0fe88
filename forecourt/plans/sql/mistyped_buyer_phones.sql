, trimmed AS (
  SELECT phone, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS t,
    lower(regexp_replace(regexp_replace(nfc_normalize(person_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key
  FROM sales
),
digits AS (SELECT *, regexp_replace(t, '[^0-9]', '', 'g') AS d FROM trimmed),
buyers AS (
  SELECT name_key, CASE WHEN starts_with(t, '+') THEN '+' || d
                        WHEN starts_with(d, '00') THEN '+' || substr(d, 3)
                        WHEN length(d) = 11 AND starts_with(d, '8') THEN '+7' || substr(d, 2)
                        ELSE phone END AS phone_key, count(*) AS sales
  FROM digits GROUP BY ALL
)
SELECT a.name_key, a.phone_key AS phone_1, b.phone_key AS phone_2, a.sales AS sales_1, b.sales AS sales_2
FROM buyers a JOIN buyers b ON a.name_key = b.name_key AND a.phone_key < b.phone_key
WHERE damerau_levenshtein(a.phone_key, b.phone_key) = 1
