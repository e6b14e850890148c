-- Gave, count, amount and median gift in the 7 days from 2025-01-01, not imputed.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
a AS (SELECT donor_id, count(*) AS n, sum(payment_amount) AS s, median(payment_amount) AS m FROM f WHERE dd < 7 GROUP BY donor_id)
SELECT u.donor_id, CAST(CASE WHEN a.n > 0 THEN 1 ELSE 0 END AS INTEGER) AS gave_any_in_H, CAST(a.n AS BIGINT) AS gift_count_in_H,
  a.s AS gift_amount_in_H, a.m AS median_gift_amount_in_H
FROM u LEFT JOIN a ON a.donor_id = u.donor_id
