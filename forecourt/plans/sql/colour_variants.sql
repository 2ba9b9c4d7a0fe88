SELECT lower(nfc_normalize(color_name)) AS colour_key, list_sort(list(DISTINCT color_name)) AS variants,
  count(*) AS sales
FROM sales GROUP BY 1
