-- Recency, frequency and value at 2025-01-01 with a next-90-day giving label.
WITH active AS (
  SELECT DISTINCT donor_id FROM gift_records
  WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
)
SELECT a.donor_id,
  CAST(date_diff('day', max(g.payment_date) FILTER (WHERE g.payment_date < DATE '2025-01-01'), DATE '2025-01-01') AS INTEGER) AS days_since_last_gift,
  CAST(count(*) FILTER (WHERE g.payment_date < DATE '2025-01-01') AS BIGINT) AS lifetime_gift_count,
  sum(g.payment_amount) FILTER (WHERE g.payment_date < DATE '2025-01-01') AS lifetime_amount,
  coalesce(sum(g.payment_amount) FILTER (WHERE g.payment_date >= DATE '2024-01-01' AND g.payment_date < DATE '2025-01-01'), 0.0) AS gift_amount_12m,
  CAST(max(CASE WHEN g.payment_date >= DATE '2025-01-01' AND g.payment_date < DATE '2025-04-01' THEN 1 ELSE 0 END) AS INTEGER) AS label_will_give_next_90d
FROM active a JOIN gift_records g ON g.donor_id = a.donor_id
GROUP BY a.donor_id
