-- DAF, mid-level and large-gift labels for the year after 2025-01-01 on the donor universe.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
a AS (
  SELECT donor_id, coalesce(sum(payment_amount) FILTER (WHERE daf_payment = 1), 0.0) AS daf,
    max(CASE WHEN daf_payment = 1 THEN 1 ELSE 0 END) AS anydaf, sum(payment_amount) AS tot,
    max(CASE WHEN payment_amount >= 500 THEN 1 ELSE 0 END) AS large
  FROM f WHERE dd < 365 GROUP BY donor_id)
SELECT u.donor_id, coalesce(daf, 0.0) AS label_daf_revenue_next_365d, CAST(coalesce(anydaf, 0) AS INTEGER) AS label_will_make_daf_gift_next_365d,
  CAST(CASE WHEN tot <> 0 AND daf / tot >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label_will_shift_to_daf_heavy_next_12m,
  CAST(CASE WHEN tot >= 1000 THEN 1 ELSE 0 END AS INTEGER) AS label_will_be_midlevel_grand_next_12m,
  CAST(coalesce(large, 0) AS INTEGER) AS label_will_make_large_single_gift_next_365d
FROM u LEFT JOIN a ON a.donor_id = u.donor_id
