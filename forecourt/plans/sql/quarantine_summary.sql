, dated AS (SELECT id, date_trunc('month', date)::DATE AS month FROM cur),
totals AS (SELECT month, count(*) AS n FROM dated GROUP BY month),
held AS (
  SELECT v.rule, d.month, count(*) AS held FROM violations v JOIN dated d USING (id) GROUP BY ALL
)
SELECT h.rule, h.month, h.held, h.held / t.n AS share
FROM held h JOIN totals t ON h.month IS NOT DISTINCT FROM t.month
