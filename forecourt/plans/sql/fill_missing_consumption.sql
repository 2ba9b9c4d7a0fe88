, counts AS (
  SELECT model, gasoline_consumption AS v, count(*) AS c FROM sales
  WHERE gasoline_consumption IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT model, v AS filled FROM counts
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY c DESC, v ASC) = 1
)
SELECT s.id, s.model, b.filled FROM sales s JOIN best b USING (model)
WHERE s.gasoline_consumption IS NULL
