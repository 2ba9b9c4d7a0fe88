SELECT brand_origin AS origin, year, grouping(brand_origin) = 1 AS all_origins,
  grouping(year) = 1 AS all_years, count(*) AS units
FROM sales GROUP BY CUBE (brand_origin, year)
