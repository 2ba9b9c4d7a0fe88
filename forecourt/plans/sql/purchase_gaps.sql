, ordered AS (
  SELECT id, person_name, phone, date,
    lag(id) OVER w AS prev_id, lag(date) OVER w AS prev_date
  FROM sales WINDOW w AS (PARTITION BY person_name, phone ORDER BY date, id)
)
SELECT id, person_name, phone, prev_id, CAST(date - prev_date AS INTEGER) AS gap_days
FROM ordered WHERE prev_id IS NOT NULL
