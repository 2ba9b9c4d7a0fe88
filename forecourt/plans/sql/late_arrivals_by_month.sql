, d AS (
  SELECT date_trunc('month', date)::DATE AS month,
    date_diff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
  FROM cur WHERE date IS NOT NULL
)
SELECT month, count(*) AS records, count(*) FILTER (WHERE delay > 7) AS late,
  count(*) FILTER (WHERE delay > 7) / count(*) AS late_share, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY month
