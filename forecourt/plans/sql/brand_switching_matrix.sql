, pairs AS (
  SELECT brand AS from_brand, lead(brand) OVER w AS to_brand, lead(id) OVER w AS nxt
  FROM sales WINDOW w AS (PARTITION BY person_name, phone ORDER BY date, id)
),
per AS (SELECT from_brand, to_brand, count(*) AS transitions FROM pairs WHERE nxt IS NOT NULL GROUP BY ALL)
SELECT from_brand, to_brand, transitions,
  transitions / sum(transitions) OVER (PARTITION BY from_brand) AS share
FROM per
