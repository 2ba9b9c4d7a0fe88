, active AS (SELECT DISTINCT person_name, phone, year FROM sales),
firsts AS (SELECT person_name, phone, min(year) AS cohort FROM active GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
last AS (SELECT max(year) AS y FROM active),
grid AS (
  SELECT cohort, cohort_size, unnest(range(0, (SELECT y FROM last) - cohort + 1)) AS years_after
  FROM sizes
),
per AS (
  SELECT f.cohort, a.year - f.cohort AS years_after, count(*) AS active
  FROM active a JOIN firsts f USING (person_name, phone) GROUP BY ALL
)
SELECT g.cohort, CAST(g.years_after AS INTEGER) AS years_after, g.cohort_size,
  coalesce(p.active, 0) AS active, coalesce(p.active, 0) / g.cohort_size AS share
FROM grid g LEFT JOIN per p USING (cohort, years_after)
