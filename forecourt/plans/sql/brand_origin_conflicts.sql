, per_brand AS (
  SELECT split_part(auto, ' ', 1) AS brand_name,
    list_sort(list_distinct(list(brand_origin) FILTER (WHERE brand_origin IS NOT NULL))) AS origins,
    count(*) FILTER (WHERE brand_origin IS NULL) AS null_rows,
    count(*) AS rows
  FROM cur WHERE auto IS NOT NULL GROUP BY 1
)
SELECT brand_name, origins, null_rows, rows FROM per_brand
WHERE len(origins) >= 2 OR (len(origins) = 1 AND null_rows > 0)
